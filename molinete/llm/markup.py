"""Single-pass, linear-time HTML tokenizer that tolerates malformed markup."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Elements that do not break the text flow. All others, including unknown ones, start a new block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES}
            (?:(?<=/)>|>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

TagEvent = tuple[str, bool, str, str]


def iter_tag_events(html: str) -> Iterator[TagEvent]:
    """Yield (name, is end tag, raw attributes, trailing text) for each tag.

    Comments and the start of the page have an empty name. An element whose content is not rendered
    as text, such as a script or the title, yields a single event named e.g. `#script`, with its
    content in place of the attributes.
    """
    parts = _MARKUP.split(html)
    yield "", False, "", parts[0]
    for raw_text_tag, content, slash, name, attributes, text in zip(
        *(parts[offset::6] for offset in range(1, 7))
    ):
        if name:
            yield name.lower(), bool(slash), attributes, text
        else:
            yield (
                f"#{raw_text_tag.lower()}" if raw_text_tag else ""
            ), False, content or "", text


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse an attribute string into a dict, keeping the first value for duplicate names."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): unescape_text(double_quoted + single_quoted + unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def unescape_text(text: str) -> str:
    """Decode HTML character references."""
    if "&" not in text:
        return text
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))


def collapsed(text: str) -> str:
    """Trim the text and collapse each run of whitespace, including non-breaking spaces, to one space."""
    return " ".join(text.split())
