"""Extract the text, title and links from the body of an archived HTTP response."""

from __future__ import annotations

import codecs
import io
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from molinete.llm import markup
from molinete.llm.warc import MalformedRecord

# Larger decompressed payloads are reported as undecodable; a Spark row cannot be much larger.
MAX_PAYLOAD_BYTES = 2**28

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHARSET_SNIFF_BYTES = 1024
# Maps each linking element to its URL attribute.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "form": "action",
}


@dataclass
class Content:
    """Content extracted from a payload. Each line of `text` is one block."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def read_content(body: bytes, headers: Mapping[str, str]) -> Content | None:
    """Parse an HTML or text payload; return None for other types. Header names must be lowercase."""
    content_type = headers.get("content-type", _HTML_TYPES[0])
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    text = _decode_text(
        _decompress_body(body, headers.get("content-encoding", "").lower()),
        content_type,
    )
    return _read_html(text) if media_type in _HTML_TYPES else Content(text)


def _read_html(html: str) -> Content:
    content, lines, buffer = Content(), [], []
    for tag, is_closing, raw, text in markup.iter_tag_events(html):
        if tag == "#title" and content.title is None:
            content.title = markup.collapsed(markup.unescape_text(raw))
        elif tag == "meta" and not is_closing:
            content.metas.append(markup.parse_attributes(raw))
        elif tag in _LINK_ATTRIBUTES and (
            url := markup.parse_attributes(raw).get(_LINK_ATTRIBUTES[tag])
        ):
            content.links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
        if buffer and tag and tag[0] != "#" and tag not in markup.INLINE_TAGS:
            lines.append("".join(buffer))
            buffer = []
        if text:
            buffer.append(markup.unescape_text(text))
    content.text = "\n".join(
        filter(None, map(markup.collapsed, [*lines, "".join(buffer)]))
    )
    return content


def _decode_chunked(body: bytes) -> bytes:
    """Dechunk the body if it has chunks. Crawlers often dechunk it but leave the header set."""
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})\s*(?:;.*)?\n", stream.readline()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    auto_header = zlib.MAX_WBITS | 32
    raw_deflate = -zlib.MAX_WBITS
    for wbits in (
        (auto_header, raw_deflate) if encoding in ("gzip", "x-gzip", "deflate") else ()
    ):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_PAYLOAD_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) <= MAX_PAYLOAD_BYTES:
            return decompressed
    raise MalformedRecord(f"cannot undo the content encoding {encoding}")


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset or in-page charset, falling back to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, _CHARSET_SNIFF_BYTES
    )
    if (
        charset
        and charset[1].lower() != b"utf-8"
        and not body.startswith(codecs.BOM_UTF8)
    ):
        try:
            return (
                body.decode(charset[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")
