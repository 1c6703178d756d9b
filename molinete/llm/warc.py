"""Parse and build WARC records (ISO 28500), verify digests, and read and write WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molinete.errors import opening
from molinete.llm.tasks import CHUNK_BYTES, Batches, Columns, map_batches

RECORD = "record"
END_OF_RECORD = "\r\n\r\n"

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"


class MalformedRecord(ValueError):
    """Raised when the input is not a complete WARC record or its payload cannot be decoded."""


class Message(NamedTuple):
    """A start line, header fields and a body, as used by both WARC records and HTTP responses."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse a message, preserving header order, case and duplicates. Unfold folded lines."""
        header, body = [*_END_OF_HEADERS.split(data, 1), b""][:2]
        first_line, *lines = header.decode("utf-8", "replace").split("\n")
        fields: list[tuple[str, str]] = []
        for line in lines:
            name, colon, value = line.partition(":")
            if line.startswith((" ", "\t")) and fields:
                fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
            elif colon:
                fields.append((name.strip(), value.strip()))
        return cls(first_line.strip(), fields, body)

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming its body to the `Content-Length` bytes of the content block."""
    message = Message.parse(data)
    length = _parse_block_length(message)
    if length > len(message.body):
        raise MalformedRecord("the block is cut off")
    return message._replace(body=message.body[:length])


def build_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields. Line breaks in a value become spaces."""
    headers = {**fields, "Content-Length": str(len(block))}
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in headers.items()
        if value
    ]
    terminator = END_OF_RECORD.encode()
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), terminator, block, terminator]
    )


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Verify a base16 or base32 digest. Return None if the algorithm is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == _encode_base32(actual)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of `file`, `number` (zero-based) and `record`.

    A task holds one raw file in memory and decompresses it record by record. If a file is truncated
    or corrupt, its last row has a null record.
    """

    def split_records(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                n_emitted = 0
                for records in _batch_records(_iter_records(content.as_buffer())):
                    yield [
                        [file] * len(records),
                        range(n_emitted, n_emitted + len(records)),
                        records,
                    ]
                    n_emitted += len(records)

    with opening(path):
        files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(
        files, split_records, f"file string, number bigint, {RECORD} binary"
    )


def write_files(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write the non-null values of `record` to a new directory, one WARC file per partition."""
    without_terminator = F.substring(
        RECORD, 1, F.length(RECORD) - len(END_OF_RECORD)
    ).cast("string")
    output_df = records.filter(F.col(RECORD).isNotNull()).select(without_terminator)
    output_df.write.text(output_dir, compression=compression, lineSep=END_OF_RECORD)


def _iter_records(content: memoryview) -> Iterator[bytes | None]:
    stream: BinaryIO = io.BytesIO(content)
    if bytes(content[:2]) == _GZIP_MAGIC:
        stream = gzip.open(stream)
    header_lines: list[bytes] = []
    try:
        for line in iter(stream.readline, b""):
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                raw_header = b"".join([*header_lines, line])
                block = _read_exactly(
                    stream, _parse_block_length(Message.parse(raw_header))
                )
                yield raw_header + block + END_OF_RECORD.encode()
                header_lines = []
        if header_lines:
            raise MalformedRecord("the header is cut off")
    except (MalformedRecord, EOFError, OSError, zlib.error):
        yield None


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so that a corrupt length cannot cause a huge allocation."""
    block = bytearray()
    while len(block) < length:
        if not (chunk := stream.read(min(length - len(block), CHUNK_BYTES))):
            raise MalformedRecord("the block is cut off")
        block += chunk
    return bytes(block)


def _batch_records(records: Iterator[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record or b"")
        if n_bytes >= CHUNK_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _parse_block_length(message: Message) -> int:
    length = message.by_name().get("content-length", "")
    if not message.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", length
    ):
        raise MalformedRecord("no WARC header with a length")
    return int(length)


def _encode_base32(data: bytes) -> str:
    return base64.b32encode(data).decode().lower().rstrip("=")
