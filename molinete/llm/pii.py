"""PII detection that combines regex rules with a semi-Markov conditional random field.

The rules detect email addresses, IPv4 addresses, card numbers and international phone numbers, and
their spans are always kept. The model adds entities that no single regex can detect: names, street
addresses, birth dates, ID and account numbers, local phone numbers and obfuscated email addresses.
It is weakly supervised by rule matches and synthetic entities embedded in corpus lines. Inference
is a single pass over full texts, with no shuffle.

Null text is treated as empty and has no spans; long text is not truncated. Rows are scanned
independently, so duplicate rows and null IDs are processed normally and empty input gives empty
output. Spans with the same start offset follow rule order. Other columns never affect detection.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.llm import arrays, spans, tasks
from molinete.llm.pii_examples import generate_synthetic_examples, passes_luhn
from molinete.llm.semi_crf import LabelledLine, SemiCrf
from molinete.llm.spans import SPANS, Finder, Rule, Span
from molinete.llm.tasks import DOC_ID, TEXT

_EXCERPT_CHARS = 400
_WORDS_PER_CARRIER = 8


def _extract_digits(match: re.Match[str]) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match[str]) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card_number(match: re.Match[str]) -> bool:
    return 12 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


# The first two patterns also consume prefixes that fail to form a full match. No later offset in
# such a prefix could match either, and retrying each one would take quadratic time.
RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        "@",
        lambda match: bool(match[1]),
    ),
    Rule("ip", r"[0-9]++((?:\.[0-9]++){3})?", r"[0-9]\.[0-9]+\.[0-9]", _is_ip_address),
    Rule("card", "[0-9](?:[ -]?[0-9])++", "[0-9]([ -]?[0-9]){11}", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda m: 9 <= len(_extract_digits(m)) <= 15,
    ),
)
RULE_KINDS = tuple(rule.kind for rule in RULES)


@dataclass(frozen=True)
class PiiFinder:
    """Rule and model PII detector. Model entities must outscore plain text by `penalty` log-odds."""

    model: SemiCrf
    penalty: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labelled: Sequence[LabelledLine] = (),
        max_excerpts: int = 1000,
        n_invented: int = 6000,
        seed: int = 0,
    ) -> PiiFinder:
        """Train on `labelled` lines, `n_invented` synthetic examples and a bounded document sample.

        Only the sample is collected to the driver: one 400-character excerpt from each of at most
        `max_excerpts` documents.
        """
        doc_hash = F.xxhash64(DOC_ID, F.lit(seed))
        max_start = F.greatest(F.octet_length(TEXT) - _EXCERPT_CHARS, F.lit(1))
        excerpt = F.substring(
            TEXT, (F.pmod(doc_hash, max_start) + 1).cast("int"), _EXCERPT_CHARS
        )
        sampled_ids = docs.select(DOC_ID).orderBy(doc_hash).limit(max_excerpts)
        sample = tasks.select_id_and_text(
            docs.join(F.broadcast(sampled_ids), DOC_ID, "left_semi")
        )
        excerpts = sample.select(excerpt.alias(TEXT)).orderBy(TEXT).limit(max_excerpts)
        rule_labelled = [
            line for row in excerpts.collect() for line in _label_with_rules(row.text)
        ]
        contexts = [example.line for example in rule_labelled if not example.spans]
        examples = [
            *labelled,
            *rule_labelled,
            *generate_synthetic_examples(contexts, n_invented, seed),
        ]
        random.Random(seed).shuffle(examples)
        return cls(SemiCrf.fit(examples))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `spans` (`start`, `end`, `kind`, `by_rule`) for each input row."""
        find_spans = self._shipped(docs)
        schema = (
            f"{SPANS} array<struct<start int, end int, kind string, by_rule boolean>>"
        )
        return tasks.compute_text_features(
            tasks.select_id_and_text(docs), lambda texts: [find_spans(texts)], schema
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Redact every detected span from `text`, preserving all rows and columns."""
        return spans.redact(docs, self._shipped(docs))

    def find(self, texts: pa.Array) -> list[list[tuple[int, int, str, bool]]]:
        """Return the spans in each text, dropping model spans that overlap a rule span."""
        by_rule = spans.find_all(RULES, texts)
        by_model = self._decode(texts)
        spans_by_row: list[list] = [[] for _ in range(len(texts))]
        for row in by_rule.keys() | by_model.keys():
            rule_spans = by_rule.get(row, [])
            starts = [span.start for span in rule_spans]
            running_max_end = [0, *accumulate((span.end for span in rule_spans), max)]
            model_spans = [
                (*span, False)
                for span in by_model.get(row, [])
                if running_max_end[bisect_left(starts, span.end)] <= span.start
            ]
            spans_by_row[row] = spans.sort_by_start(
                [*((*span, True) for span in rule_spans), *model_spans]
            )
        return spans_by_row

    def _decode(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return model spans by row. Lines are decoded separately, as entities never cross them."""
        lines_by_row = pc.split_pattern(texts, "\n")
        lines = lines_by_row.flatten()
        row_offsets = lines_by_row.offsets.to_numpy()
        line_starts = arrays.lengths_to_bounds(pc.utf8_length(lines).to_numpy() + 1)
        decoded = self.model.decode(lines.to_pylist(), self.penalty)
        spans_by_row: dict[int, list[Span]] = {}
        for line_index, entities in enumerate(decoded):
            for start, end, kind in entities:
                row = int(np.searchsorted(row_offsets, line_index, "right")) - 1
                offset = int(line_starts[line_index] - line_starts[row_offsets[row]])
                spans_by_row.setdefault(row, []).append(
                    Span(offset + start, offset + end, kind)
                )
        return spans_by_row

    def _shipped(self, docs: DataFrame) -> Finder:
        """Broadcast this finder and wrap `find` for executors. The model size is fixed at a few MB."""
        broadcast_finder = docs.sparkSession.sparkContext.broadcast(self)
        return lambda texts: broadcast_finder.value.find(texts)


def _label_with_rules(excerpt: str) -> Iterator[LabelledLine]:
    """Yield short training lines: rule matches with context, or leading words if none match."""
    for line in excerpt.partition(" ")[2].rpartition(" ")[0].split("\n"):
        matches = sorted(span for rule in RULES for span in rule.find(line))
        if matches:
            start, end = (
                max(matches[0].start - 24, 0),
                max(span.end for span in matches) + 24,
            )
            shifted = [
                Span(span.start - start, span.end - start, span.kind)
                for span in matches
            ]
            yield LabelledLine(line[start:end], shifted)
        elif words := line.split()[:_WORDS_PER_CARRIER]:
            yield LabelledLine(" ".join(word[:24] for word in words), [])
