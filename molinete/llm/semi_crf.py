"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

Each line is segmented into entities of up to `MAX_TOKENS` tokens and single non-entity tokens. An
entity's score combines its segment-level features with a transition score from any immediately
preceding entity; non-entity tokens score zero. Dynamic programming jointly selects segment
boundaries and labels (`kinds`).
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from molinete.llm.segments import FEATURE_BITS, MAX_TOKENS, Tokens
from molinete.llm.spans import Span

# Cap scores so that the product of a line's potentials does not overflow.
_MAX_SCORE = 30.0
# Segment score before training. It is negative because few candidates are entities.
_PRIOR_SCORE = -7.0


class LabelledLine(NamedTuple):
    line: str
    spans: Sequence[Span]


class _Path(NamedTuple):
    score: float
    entity: tuple[int, int, int] | None = None
    before: _Path | None = None


@dataclass(frozen=True, eq=False)
class SemiCrf:
    """A semi-CRF with per-label weights for hashed features and a label transition matrix."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[LabelledLine],
        epochs: int = 2,
        batch_size: int = 24,
        lr: float = 0.7,
    ) -> SemiCrf:
        """Maximize the conditional likelihood of short labelled lines with AdaGrad.

        Spans that match no candidate segment cannot be learned and are treated as unlabelled text.
        """
        kinds = tuple(
            sorted({span.kind for example in examples for span in example.spans})
        )
        weights = np.zeros((2**FEATURE_BITS, len(kinds)), np.float32)
        model = cls(kinds, weights, np.zeros((len(kinds), len(kinds))))
        lattices = [
            _Lattice(examples[start : start + batch_size], kinds)
            for start in range(0, len(examples), batch_size)
        ]
        grad_sq_sum = np.ones_like(weights)
        transition_grad_sq_sum = np.ones_like(model.transitions)
        for lattice in lattices * epochs if kinds else []:
            gradient, transition_gradient = lattice.gradients(model)
            grad_sq_sum[lattice.used] += gradient**2
            weights[lattice.used] -= lr * gradient / np.sqrt(grad_sq_sum[lattice.used])
            transition_grad_sq_sum += transition_gradient**2
            model.transitions[:] -= (
                lr * transition_gradient / np.sqrt(transition_grad_sq_sum)
            )
        return model

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each (segment, label) pair."""
        return _PRIOR_SCORE + sum(
            self.weights.take(template, axis=0) for template in features
        )

    def decode(self, lines: Sequence[str], penalty: float = 0.0) -> list[list[Span]]:
        """Return the entities in each line's best segmentation, subtracting `penalty` per entity.

        Segments that cannot outscore non-entity tokens even with the best transitions are pruned.
        """
        tokens, entities = Tokens(lines), []
        prune_threshold = -2 * self.transitions.max(initial=0)
        for starts, lengths in tokens.candidates():
            scores = self.scores(tokens.features(starts, lengths)) - penalty
            rows, kinds = np.nonzero(scores > prune_threshold)
            columns = (
                starts[rows] + lengths[rows],
                starts[rows],
                kinds,
                scores[rows, kinds],
            )
            entities += zip(*(column.tolist() for column in columns))
        spans_by_line: list[list[Span]] = [[] for _ in lines]
        for start_token, stop_token, kind in sorted(self._best_path(sorted(entities))):
            line_idx = (
                np.searchsorted(tokens.line_starts, tokens.starts[start_token], "right")
                - 1
            )
            offset = tokens.line_starts[line_idx]
            start = tokens.starts[start_token] - offset
            end = tokens.ends[stop_token - 1] - offset
            spans_by_line[line_idx].append(Span(int(start), int(end), self.kinds[kind]))
        return spans_by_line

    def _best_path(
        self, entities: list[tuple[int, int, int, float]]
    ) -> Iterator[tuple]:
        """Run Viterbi over entities sorted by end position, using only entity ends as states."""
        stops, best_paths = [-1], [_Path(0.0)]
        paths_by_stop: dict[int, dict[int, _Path]] = defaultdict(dict)
        for stop, start, kind, score in entities:
            prev_path = best_paths[bisect_left(stops, start) - 1]
            path = _Path(prev_path.score + score, (start, stop, kind), prev_path)
            for prev_kind, adjacent_path in paths_by_stop.get(start, {}).items():
                total = adjacent_path.score + self.transitions[prev_kind, kind] + score
                if total > path.score:
                    path = _Path(total, path.entity, adjacent_path)
            if (
                kind not in paths_by_stop[stop]
                or path.score > paths_by_stop[stop][kind].score
            ):
                paths_by_stop[stop][kind] = path
            if path.score > best_paths[-1].score:
                stops.append(stop)
                best_paths.append(path)
        path = best_paths[-1]
        while path.entity:
            yield path.entity
            path = path.before


class _Lattice:
    """All candidate segments of a batch of labelled lines."""

    def __init__(self, examples: Sequence[LabelledLine], kinds: Sequence[str]) -> None:
        tokens = Tokens([example.line for example in examples])
        batches = [np.zeros((2, 0), np.int64), *map(np.stack, tokens.candidates())]
        starts, lengths = np.hstack(batches)
        self.features = tokens.features(starts, lengths).astype(np.int32)
        self.used = np.flatnonzero(np.bincount(self.features.ravel()))
        line_start_tokens = np.searchsorted(tokens.starts, tokens.line_starts[:-1])
        self.lines = np.searchsorted(line_start_tokens, starts, "right") - 1
        self.firsts = starts - line_start_tokens[self.lines]
        self.lengths = lengths
        self.shape = (
            int((self.firsts + lengths).max(initial=0)),
            len(examples),
            len(kinds),
        )
        char_starts = tokens.starts[starts]
        char_ends = tokens.ends[starts + lengths - 1]
        self.gold = [
            (segment, kinds.index(kind))
            for offset, example in zip(tokens.line_starts, examples)
            for start, end, kind in sorted(example.spans)
            for segment in np.flatnonzero(
                (char_starts == offset + start) & (char_ends == offset + end)
            )
        ]
        self.gold_transitions = np.zeros((len(kinds), len(kinds)))
        for (left, kind), (right, next_kind) in zip(self.gold, self.gold[1:]):
            self.gold_transitions[kind, next_kind] += (
                starts[left] + lengths[left] == starts[right]
            )

    def gradients(self, model: SemiCrf) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients (expected minus observed counts) for `used` features and transitions."""
        residuals, expected_transitions = self.marginals(model)
        for segment, kind in self.gold:
            residuals[segment, kind] -= 1
        active_segments = np.flatnonzero(np.abs(residuals).max(axis=1) > 1e-4)
        rows = np.searchsorted(self.used, self.features[:, active_segments]).ravel()
        tiled_residuals = np.tile(residuals[active_segments].T, len(self.features))
        gradient = np.column_stack(
            [np.bincount(rows, r, len(self.used)) for r in tiled_residuals]
        )
        return gradient, expected_transitions - self.gold_transitions

    def marginals(self, model: SemiCrf) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get (segment, label) marginals and expected transition counts."""
        n_tokens, n_lines, n_kinds = self.shape
        potentials = np.exp(np.minimum(model.scores(self.features), _MAX_SCORE))
        dense_potentials = np.zeros((n_tokens, MAX_TOKENS, n_lines, n_kinds))
        dense_potentials[self.firsts, self.lengths - 1, self.lines] = potentials
        exp_transitions = np.exp(model.transitions)
        # Forward (alpha) and backward (beta) sums per token boundary, indexed by the label of the
        # entity that ends there, or that starts there for the `_start` arrays.
        alpha, alpha_start, beta, beta_start = np.zeros(
            (4, n_tokens + MAX_TOKENS + 1, *self.shape[1:])
        )
        z = np.ones((n_lines, 1))
        for t in range(n_tokens):
            alpha_start[t] = z + alpha[t] @ exp_transitions
            alpha[t + 1 : t + 1 + MAX_TOKENS] += dense_potentials[t] * alpha_start[t]
            z = z + alpha[t].sum(axis=1, keepdims=True)
        beta[n_tokens], z = 1, np.ones((n_lines, 1))
        for t in reversed(range(n_tokens)):
            beta_start[t] = (
                dense_potentials[t] * beta[t + 1 : t + 1 + MAX_TOKENS]
            ).sum(axis=0)
            beta[t] = z + beta_start[t] @ exp_transitions.T
            z = z + beta_start[t].sum(axis=1, keepdims=True)
        alpha_beta = (
            alpha_start[self.firsts, self.lines]
            * beta[self.firsts + self.lengths, self.lines]
        )
        expected_transitions = exp_transitions * np.tensordot(
            alpha / z, beta_start, ((0, 1), (0, 1))
        )
        return alpha_beta * potentials / z[self.lines], expected_transitions
