"""Secret scanning and linking of related credential parts.

A credential often has three parts: an identifier, a secret and an endpoint. Strong matches are
recognizable on their own and always reported. Weak matches, such as a user name, a host or a
high-entropy string, are reported only alongside a part with a complementary role. An interval join
assigns each part to a scope (a paragraph or a configuration file section), and parts are linked
across that whole scope. Scopes never span documents, so no shuffle is needed.

Null text is treated as empty and yields no spans. Long text is not truncated. Rows are scanned
independently, so duplicate rows and null ids need no special handling, and empty input gives empty
output. Spans with the same start are returned in rule order. Other columns do not affect the scan,
regardless of their names.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from molinete.llm import spans, tasks
from molinete.llm.spans import SPANS, Rule, Span

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTS = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}

_MIN_ENTROPY_BITS_PER_CHAR = 3.5
_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_NAMES = "password|passwd|passphrase|pass|pwd|secret|token|key|auth"
_ACCOUNT_NAMES = "user|username|user_?id|uid|login|account|account_?(?:name|id|sid)|(?:client|app|key)_?id"
_HOST_NAMES = "host|hostname|server|endpoint|(?:endpoint|api|base)_?url|url|uri|dsn"
_SERVICE_SCHEMES = (
    r"postgres|postgresql|mysql|mongodb|mongodb\+srv|rediss?|amqps?|s?ftp|ldaps?|s3"
)
_URL_REST = r"""[^\s"'<>;,)]*[A-Za-z0-9/]"""
_PLACEHOLDER = re.compile(
    r"(?i)[*x.]+|[<{$%\[].*|none|null|true|false|changeme|your[_-].*"
)
_SCOPE_START = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]{1,80}\][ \t\r]*\n|---)")


def _is_not_placeholder(match: re.Match[str]) -> bool:
    return not _PLACEHOLDER.fullmatch(match[1])


def _has_high_entropy(match: re.Match[str]) -> bool:
    value = match[0]
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_mixed_chars = all(
        re.search(pattern, value) for pattern in ("[0-9+/]", "[a-z]", "[A-Z].*[A-Z]")
    )
    return (
        has_mixed_chars
        and -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS_PER_CHAR
    )


def _build_assignment_rule(kind: str, key_pattern: str, value_pattern: str) -> Rule:
    pattern = f"(?i)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT_PATTERN}({value_pattern})"
    return Rule(
        kind,
        pattern,
        f"(?i)(?:{key_pattern}){_ASSIGNMENT_PATTERN}",
        _is_not_placeholder,
        group=1,
    )


# High-confidence rules, whose matches are reported regardless of context.
STRONG_RULES = (
    Rule(
        "assign",
        f"(?i)({_SECRET_NAMES}){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        f"(?i)({_SECRET_NAMES}){_ASSIGNMENT_PATTERN}",
        lambda match: len(match[2]) >= 8,
    ),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA", lambda match: len(match[0]) >= 16),
    Rule("hex", "[0-9a-f]{32,}", "[0-9a-f]{32}"),
)
WEAK_SECRET_RULES = (
    _build_assignment_rule("weak_secret", _WEAK_NAMES, r"""[^\s"',;&]{4,}"""),
    Rule(
        "url_password", r"://[^\s:/@]*:([^\s/@]+)@", "://", _is_not_placeholder, group=1
    ),
    Rule(
        "random_string",
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        "[A-Za-z0-9+/_-]{20}",
        _has_high_entropy,
    ),
)
COMPANION_RULES = (
    _build_assignment_rule(
        "account", _ACCOUNT_NAMES, "[A-Za-z0-9][A-Za-z0-9_.@-]*[A-Za-z0-9]"
    ),
    Rule("url_user", r"://([^\s:/@]+):[^\s/@]+@", "://", _is_not_placeholder, group=1),
    Rule("key_id", r"\b(?:ASIA|AIDA|AROA)[A-Z0-9]{16}\b", "ASIA|AIDA|AROA"),
    _build_assignment_rule("host", _HOST_NAMES, f"[A-Za-z0-9]{_URL_REST}"),
    Rule("service_url", rf"(?i)\b(?:{_SERVICE_SCHEMES})://{_URL_REST}", "://"),
    Rule(
        "api_url",
        rf"(?i)\bhttps?://(?:[\w-]+\.){{0,4}}(?:api|s3|auth)[.-]{_URL_REST}",
        "://",
    ),
    Rule("socket", r"(?<![\w./@-])[\w-]++(?:\.[\w-]++)++:[0-9]{2,5}\b", ":[0-9]{2}"),
)

ROLES = {
    **dict.fromkeys(
        ("assign", "hex", "weak_secret", "url_password", "random_string"), SECRET
    ),
    **dict.fromkeys(("access", "account", "url_user", "key_id"), IDENTIFIER),
    **dict.fromkeys(("host", "service_url", "api_url", "socket"), ENDPOINT),
}
STRONG_KINDS = tuple(rule.kind for rule in STRONG_RULES)


class CredentialPart(NamedTuple):
    start: int
    end: int
    kind: str
    role: str
    credential: int | None


@dataclass(frozen=True)
class SecretScanner:
    """Detects credential parts and links those in the same scope, regardless of distance."""

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the detected `spans` for each input row.

        Each span has `start`, `end`, `kind` and `role`. Linked spans in the same scope share a
        `credential` id, which is null for an unlinked strong match.
        """
        part_schema = (
            "struct<start int, end int, kind string, role string, credential int>"
        )
        return tasks.compute_text_features(
            tasks.select_id_and_text(docs),
            lambda texts: [self.find(texts)],
            f"{SPANS} array<{part_schema}>",
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Redact every reported span from `text`, preserving all rows and columns."""
        return spans.redact(docs, self.find)

    def find(self, texts: pa.Array) -> list[list[CredentialPart]]:
        """Return each text's credential parts. Companion rules run only on texts with a match."""
        spans_by_row = spans.find_all([*STRONG_RULES, *WEAK_SECRET_RULES], texts)
        matched_texts = texts.take(pa.array(list(spans_by_row), pa.int64()))
        companion_spans = spans.find_all(COMPANION_RULES, matched_texts)
        results: list[list[CredentialPart]] = [[] for _ in range(len(texts))]
        for i, (row, row_spans) in enumerate(spans_by_row.items()):
            candidates = _drop_redundant_spans(
                [*row_spans, *companion_spans.get(i, [])]
            )
            results[row] = self._link(matched_texts[i].as_py(), candidates)
        return results

    def _link(self, text: str, candidates: Sequence[Span]) -> list[CredentialPart]:
        scope_starts = [match.end() for match in _SCOPE_START.finditer(text)]
        scopes = [bisect_right(scope_starts, span.start) for span in candidates]
        scope_roles = {
            (scope, ROLES[span.kind]) for scope, span in zip(scopes, candidates)
        }
        parts, credential_ids = [], {}
        for scope, span in zip(scopes, candidates):
            role = ROLES[span.kind]
            if any(
                (scope, complement) in scope_roles for complement in COMPLEMENTS[role]
            ):
                parts.append(
                    CredentialPart(
                        *span,
                        role,
                        credential_ids.setdefault(scope, len(credential_ids)),
                    )
                )
            elif span.kind in STRONG_KINDS:
                parts.append(CredentialPart(*span, role, None))
        return parts


class _IntervalIndex:
    """Build side of an interval join, probed by binary search to avoid materializing pairs."""

    def __init__(self, intervals: Iterable[Span]) -> None:
        sorted_intervals = sorted(intervals)
        self._starts = [span.start for span in sorted_intervals]
        self._furthest = [
            -math.inf,
            *accumulate((span.end for span in sorted_intervals), max),
        ]

    def meets(self, start: int, end: int) -> bool:
        """Return whether any indexed interval overlaps or is adjacent to the given one."""
        return self._furthest[bisect_right(self._starts, end)] >= start


def _drop_redundant_spans(candidates: Sequence[Span]) -> list[Span]:
    """Drop weak spans that duplicate another span, so no match can act as its own complement.

    A weak span is dropped if it overlaps a span with the same role from an earlier rule. A
    `random_string` span is dropped if it overlaps a span of any role.
    """
    accepted = [span for span in candidates if span.kind in STRONG_KINDS]
    weak_kinds = {span.kind for span in candidates}.difference(STRONG_KINDS)
    for kind in sorted(
        filter(weak_kinds.__contains__, ROLES), key="random_string".__eq__
    ):
        roles = COMPLEMENTS if kind == "random_string" else [ROLES[kind]]
        accepted_index = _IntervalIndex(
            span for span in accepted if ROLES[span.kind] in roles
        )
        kind_spans = (span for span in candidates if span.kind == kind)
        accepted += [
            span
            for span in kind_spans
            if not accepted_index.meets(span.start + 1, span.end - 1)
        ]
    return spans.sort_by_start(accepted)
