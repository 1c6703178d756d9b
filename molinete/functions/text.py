"""Unicode-aware trimming, case conversion and regex replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property. Spark's `trim` removes only U+0020.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

_WORD_BREAK = "| "


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Convert each run of letters to title case, e.g. "O'Higgins 2A".

    `initcap` only starts a word after a space, so a temporary delimiter is inserted after each run
    of other non-letters. Pipes in the input get their own delimiter and are therefore preserved.
    """
    delimited = F.regexp_replace(text, r"[^\p{L} ]+", "$0" + _WORD_BREAK)
    return F.replace(F.initcap(delimited), F.lit(_WORD_BREAK), F.lit(""))


def sentence_case(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def rewrite(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply (pattern, replacement) rules in order, replacing all matches case-insensitively.

    A pattern that starts with `.*` can only match from the start of a line. Anchoring it there
    stops the regex engine from retrying at every position in long free text.
    """
    for pattern, replacement in rules:
        anchor = "(?m:^)" if pattern.startswith(".*") else ""
        text = F.regexp_replace(text, f"(?iud){anchor}{pattern}", replacement)
    return text
