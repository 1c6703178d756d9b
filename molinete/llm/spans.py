"""Rule-based detection, formatting and redaction of labelled text spans.

Offsets are zero-based code point indices, and end offsets are exclusive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.llm import tasks
from molinete.llm.tasks import ROW, TEXT, Columns

SPANS = "spans"
REDACTED = "[REDACTED]"


class Span(NamedTuple):
    start: int
    end: int
    kind: str


Finder = Callable[[pa.Array], Sequence[Sequence[tuple]]]


@dataclass(frozen=True)
class Rule:
    """A rule that finds leftmost non-overlapping matches of `pattern`, validated by `accepts`.

    `group` is the capture group used as the span. Texts are prefiltered, without backtracking,
    by `cue`: an RE2 pattern that must match every text containing an accepted match.
    """

    kind: str
    pattern: str
    cue: str
    accepts: Callable[[re.Match[str]], bool] = bool
    group: int = 0

    def find(self, text: str) -> Iterator[Span]:
        for match in filter(self.accepts, re.finditer(self.pattern, text, re.ASCII)):
            yield Span(*match.span(self.group), self.kind)


def find_all(rules: Iterable[Rule], texts: pa.Array) -> dict[int, list[Span]]:
    """Map the index of each matching text to its spans, sorted by start, then rule order."""
    spans_by_row = defaultdict(list)
    for rule in rules:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.cue)
        ).to_pylist():
            spans_by_row[row].extend(rule.find(texts[row].as_py()))
    return {row: sort_by_start(spans) for row, spans in spans_by_row.items() if spans}


def sort_by_start(spans: Iterable[tuple]) -> list:
    """Sort spans by start offset only, preserving the input order of ties."""
    return sorted(spans, key=lambda span: span[0])


def format_spans(spans: Column) -> Column:
    """Format an array of spans as a comma-separated string of `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def redact(docs: DataFrame, finder: Finder) -> DataFrame:
    """Replace detected spans in `text` with a redaction marker, merging overlapping spans.

    An integer `n_chars` column, if present, is recomputed for redacted rows. All other rows and
    columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        pairs = zip(texts, finder(texts))
        return [
            [
                _redact_text(text.as_py(), spans) if spans else None
                for text, spans in pairs
            ]
        ]

    df = tasks.compute_text_features(
        tasks.wrap_rows(docs), redact_batch, "redacted string"
    )
    updates = {TEXT: F.col("redacted")}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.char_length("redacted")
    row = F.col(ROW)
    for name, new_value in updates.items():
        row = row.withField(name, F.coalesce(new_value, F.col(ROW)[name]))
    return tasks.unwrap_rows(df.select(row.alias(ROW)))


def _redact_text(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for start, end, *_ in sort_by_start(spans):
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
