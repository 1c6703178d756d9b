"""Conversion of web archive (WARC) responses to metadata (WAT) and plain-text (WET) records.

Both derived records reference their response in `WARC-Refers-To` and each other in
`WARC-Concurrent-To`. The metadata keeps all WARC and HTTP headers of the source, including its
digests, which are verified. New record ids are derived deterministically from the source id, so a
retried task writes identical bytes.

Records are converted independently, without a shuffle. Every input row gets a `status`:

- `converted`: an HTML or text response. Produces both records.
- `not_text`, `undecodable`: a non-text payload, or one that fails to decode. Metadata only.
- `not_a_response`: another record type, or a record without an HTTP response. No derived records.
- `malformed`: null, truncated, or missing a record id. No derived records.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.llm import tasks, warc
from molinete.llm.payloads import Content, read_content
from molinete.llm.tasks import Batches, Columns
from molinete.llm.warc import RECORD, MalformedRecord, Message
from molinete.scratch import stage

_STATUS_LINE = re.compile(r"(HTTP/\S+) +([0-9]{3})\b *(.*)", re.DOTALL)
_SCHEMA = (
    "status string, refers_to string, target_uri string, http_status int, payload_digest string, "
    "digests_hold boolean, metadata_id string, metadata_record binary, conversion_id string, "
    "conversion_record binary"
)


class DerivedRecords(NamedTuple):
    status: str
    refers_to: str | None = None
    target_uri: str | None = None
    http_status: int | None = None
    payload_digest: str | None = None
    digests_hold: bool | None = None
    metadata_id: str | None = None
    metadata_record: bytes | None = None
    conversion_id: str | None = None
    conversion_record: bytes | None = None


def derive_records(records: DataFrame) -> DataFrame:
    """Return one `DerivedRecords` row per value of `record`. Other columns are ignored.

    `digests_hold` is null if the source declares no digest. Duplicates are preserved, and empty
    input gives empty output. An empty page has an empty conversion; long pages are not truncated.
    """

    def convert_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in tasks.iter_chunks(batches, RECORD):
            yield list(zip(*map(derive_record, chunk[RECORD].to_pylist())))

    return tasks.map_batches(
        records.select(F.col(RECORD).cast("binary")), convert_batches, _SCHEMA
    )


def write_derivatives(records: DataFrame, output_dir: str) -> DataFrame:
    """Write gzipped files to new `wat` and `wet` directories and return record counts by status."""
    derived = stage(derive_records(records))
    for subdir, column in (("wat", "metadata_record"), ("wet", "conversion_record")):
        warc.write_files(
            derived.select(F.col(column).alias(RECORD)), f"{output_dir}/{subdir}"
        )
    return derived.groupBy("status").count()


def derive_record(data: bytes | None) -> DerivedRecords:
    try:
        source = warc.parse_record(data or b"")
    except MalformedRecord:
        return DerivedRecords("malformed")
    headers = source.by_name()
    http = Message.parse(source.body)
    source_id = headers.get("warc-record-id")
    uri = headers.get("warc-target-uri")
    status_line = _STATUS_LINE.match(http.first_line)
    if not source_id:
        return DerivedRecords("malformed", target_uri=uri)
    if headers.get("warc-type") != "response" or not status_line:
        return DerivedRecords("not_a_response", source_id, uri)
    try:
        content = read_content(http.body, http.by_name())
        status = "converted" if content else "not_text"
    except MalformedRecord:
        content, status = None, "undecodable"

    metadata_id = _derive_record_id(source_id, "metadata")
    conversion_id = _derive_record_id(source_id, "conversion") if content else None
    envelope = json.dumps(
        _build_wat_envelope(source, http, status_line, content), ensure_ascii=False
    )
    metadata = _build_derived_record(
        headers, "metadata", metadata_id, conversion_id, envelope
    )
    conversion = content and _build_derived_record(
        headers, "conversion", conversion_id, metadata_id, content.text
    )
    payload_digest = headers.get("warc-payload-digest")
    digest_checks = {
        warc.verify_digest(payload_digest, http.body),
        warc.verify_digest(headers.get("warc-block-digest"), source.body),
    } - {None}
    response_fields = (
        int(status_line[2]),
        payload_digest,
        all(digest_checks) if digest_checks else None,
    )
    record_fields = (metadata_id, metadata, conversion_id, conversion)
    return DerivedRecords(status, source_id, uri, *response_fields, *record_fields)


def _derive_record_id(source_id: str, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>"


def _build_derived_record(
    source_headers: dict[str, str],
    record_type: str,
    record_id: str,
    concurrent_id: str | None,
    text: str,
) -> bytes:
    block = text.encode()
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source_headers.get("warc-date"),
        "WARC-Target-URI": source_headers.get("warc-target-uri"),
        "WARC-Refers-To": source_headers["warc-record-id"],
        "WARC-Concurrent-To": concurrent_id,
        "WARC-Source-Payload-Digest": source_headers.get("warc-payload-digest"),
        "WARC-Block-Digest": warc.digest(block),
        "Content-Type": (
            "application/json"
            if record_type == "metadata"
            else "text/plain; charset=utf-8"
        ),
    }
    return warc.build_record(headers, block)


def _build_wat_envelope(
    source: Message, http: Message, status_line: re.Match[str], content: Content | None
) -> dict[str, Any]:
    """Build the metadata envelope for a response, using the WAT format's key names."""
    response = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), status_line.groups())
        ),
        "Headers": _headers_to_dict(http),
        "Entity-Length": len(http.body),
    }
    if content:
        head = {"Title": content.title, "Metas": content.metas}
        response["HTML-Metadata"] = {"Head": head, "Links": content.links}
    payload = {
        "Actual-Content-Length": len(source.body),
        "HTTP-Response-Metadata": response,
    }
    header = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source),
    }
    return {"Envelope": {**header, "Payload-Metadata": payload}}


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Map header names to values. A repeated header maps to a list of its values."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in message.fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
