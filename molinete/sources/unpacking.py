"""Decompress a CSV file of any size and split it into chunks that each repeat its header."""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from molinete.sources.csv_dialect import LATIN1, UTF8

# Openers by file extension. Files with any other extension are read as plain text.
OPENERS = {"gz": gzip.open, "bz2": bz2.open, "xz": lzma.open}

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^;\n]*+'
_LINE = rf'(?:[^"\n]*+\n|{_FIELD}(?:;{_FIELD})*+\n)'
_COMPLETE_LINES = re.compile(f"{_LINE}*+")
_HEADER = re.compile(rf"(?:\r?\n)*+({_LINE})")


def read_chunks(
    file_name: str, content: bytes, chunk_size: int
) -> Iterator[tuple[str | None, bytes | None]]:
    """Yield the file's source encoding with each UTF-8 chunk of about `chunk_size` characters.

    Always yields at least once. A corrupt archive yields a single `(None, None)`.
    """
    try:
        encoding = _detect_encoding(_open(file_name, content), chunk_size)
    except (EOFError, OSError, lzma.LZMAError, zlib.error):
        yield None, None
        return
    stream, header = _open(file_name, content), ""
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    for chunk in _split_at_line_boundaries(
        io.TextIOWrapper(stream, encoding, newline=""), chunk_size
    ):
        yield encoding, (header + chunk).encode("utf-8-sig")
        if not header and (header_match := _HEADER.match(chunk)):
            header = header_match[1]


def _open(file_name: str, content: bytes) -> BinaryIO:
    opener = OPENERS.get(file_name.rpartition(".")[2].lower())
    return opener(io.BytesIO(content)) if opener else io.BytesIO(content)


def _detect_encoding(stream: BinaryIO, block_size: int) -> str:
    """Detect UTF-8 or Latin-1, always reading to EOF to also verify archive integrity."""
    decoder = codecs.getincrementaldecoder(UTF8)()
    try:
        while block := stream.read(block_size):
            decoder.decode(block)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        while stream.read(block_size):
            pass
        return LATIN1
    return UTF8


def _split_at_line_boundaries(stream: io.TextIOBase, chunk_size: int) -> Iterator[str]:
    """Yield chunks of complete CSV lines, never splitting at a newline inside a quoted field."""
    buffer = stream.read(chunk_size)
    while next_block := stream.read(max(chunk_size, len(buffer) - chunk_size)):
        end = _COMPLETE_LINES.match(buffer).end()
        if end:
            yield buffer[:end]
        buffer = buffer[end:] + next_block
    yield buffer
