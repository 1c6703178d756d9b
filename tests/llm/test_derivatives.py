"""Tests for WARC files and WAT/WET derivatives. Records are synthetic, some deliberately corrupt."""

import gzip
import json

import pytest

from molinete.llm import warc
from molinete.llm.derivatives import derive_records, derive_record, write_derivatives
from tests.llm.corpus import with_extra_columns
from tests.support.rows import assert_same_rows, frame, get_physical_plan

PAGE = (
    '<title>A &amp; B</title><meta name="lang" content="es"><script>"<p>"</script>'
    '<h1>Año</h1><p>one <a href="/x?a=1&amp;b=2">link</a>\n here<br>two'
)
CHUNKED_BODY = b"3\r\n<p>\r\n%x\r\n%s\r\n0\r\n\r\n" % (
    len(PAGE.encode()),
    PAGE.encode(),
)
EXPECTED_TEXT = "Año\none link here\ntwo"


def make_response_record(
    body=PAGE.encode(), headers="Content-Type: text/html", **fields
):
    http_head = (
        f"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n c\r\n{headers}\r\n\r\n"
    )
    block = http_head.encode() + body
    defaults = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2025-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.org/",
        "WARC-Payload-Digest": warc.digest(body),
        "WARC-Block-Digest": warc.digest(block),
    }
    overrides = {name.replace("_", "-"): value for name, value in fields.items()}
    return warc.build_record(defaults | overrides, block)


def test_derivatives_reference_source_and_preserve_headers_and_digests():
    source = warc.parse_record(make_response_record())
    derived = derive_record(make_response_record())
    metadata, text = map(
        warc.parse_record, (derived.metadata_record, derived.conversion_record)
    )
    assert derived == derive_record(make_response_record()) and derived.digests_hold
    assert text.body.decode() == EXPECTED_TEXT
    for record, sibling, warc_type in (
        (metadata, text, "metadata"),
        (text, metadata, "conversion"),
    ):
        fields = record.by_name()
        assert (fields["warc-type"], fields["warc-refers-to"]) == (
            warc_type,
            "<urn:test:1>",
        )
        assert fields["warc-concurrent-to"] == sibling.by_name()["warc-record-id"]
        assert fields["warc-date"] == "2025-01-02T03:04:05Z"
        assert warc.verify_digest(fields["warc-block-digest"], record.body)
        assert warc.verify_digest(fields["warc-source-payload-digest"], PAGE.encode())
    envelope = json.loads(metadata.body)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(source.fields)
    assert http["Headers"] == {"Set-Cookie": ["a", "b c"], "Content-Type": "text/html"}
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "A & B", "Metas": [{"name": "lang", "content": "es"}]},
        "Links": [{"path": "A@/href", "url": "/x?a=1&b=2"}],
    }


@pytest.mark.parametrize(
    "body, headers",
    [
        (PAGE.encode("latin1"), "content-type: text/html; charset=ISO-8859-1"),
        (b"<meta charset=latin1>" + PAGE.encode("latin1"), "Server: x"),
        (PAGE.encode("utf-16"), "Content-Type: text/html"),
        (PAGE.encode(), "Content-Type: text/html; charset=base64"),
        (gzip.compress(PAGE.encode()), "Content-Encoding: gzip"),
        (CHUNKED_BODY, "Transfer-Encoding: chunked"),
        (
            EXPECTED_TEXT.encode(),
            "Content-Type: text/plain\r\nTransfer-Encoding: chunked",
        ),
    ],
    ids=range(7),
)
def test_decodes_payloads_using_declared_encoding(body, headers):
    converted = derive_record(make_response_record(body, headers)).conversion_record
    assert warc.parse_record(converted).body.decode() == EXPECTED_TEXT


def test_assigns_status_to_every_record_without_shuffle():
    cases = [
        *[(make_response_record(), "converted", True, 2)] * 2,
        (make_response_record(b""), "converted", True, 2),
        (make_response_record(b"word " * 500_000), "converted", True, 2),
        (make_response_record(WARC_Payload_Digest="sha1:AAAA"), "converted", False, 2),
        (
            make_response_record(WARC_Payload_Digest=None, WARC_Block_Digest="other:1"),
            "converted",
            None,
            2,
        ),
        (
            make_response_record(b"\xff\xd8", "Content-Type: image/jpeg"),
            "not_text",
            True,
            1,
        ),
        (
            make_response_record(b"\xff\xff", "Content-Encoding: gzip"),
            "undecodable",
            True,
            1,
        ),
        (make_response_record(WARC_Type="request"), "not_a_response", None, 0),
        *[
            (record, "malformed", None, 0)
            for record in (None, b"", b"\xff", make_response_record()[:-40])
        ],
        (make_response_record(WARC_Record_ID=None), "malformed", None, 0),
    ]
    records = with_extra_columns(
        frame("record binary", [case[:1] for case in cases]), "status"
    )
    derived = derive_records(records)
    assert "Exchange" not in get_physical_plan(derived)
    assert [
        (
            row.status,
            row.digests_hold,
            bool(row.metadata_record) + bool(row.conversion_record),
        )
        for row in derived.collect()
    ] == [case[1:] for case in cases]
    assert derive_records(frame("record binary", [])).collect() == []


def test_warc_and_derivative_files_round_trip(spark, tmp_path):
    body_with_delimiter = b"\xff\r\n\r\nWARC/1.1\r\n\r\n"
    records = [
        make_response_record(),
        make_response_record(
            body_with_delimiter, "Content-Type: image/png", WARC_Record_ID="<urn:t:2>"
        ),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-60])
    source_df = warc.read_files(spark, f"{tmp_path}/*.warc*")
    assert_same_rows(
        source_df.drop("file"), [*enumerate(records), (0, records[0]), (1, None)]
    )
    warc.write_files(source_df, str(tmp_path / "copy"))
    copied_df = warc.read_files(spark, str(tmp_path / "copy"))
    counts = write_derivatives(copied_df, str(tmp_path / "out"))
    assert_same_rows(counts, [("converted", 2), ("not_text", 1)])
    page, image = map(derive_record, records)
    expected = {
        "wet": [page.conversion_record] * 2,
        "wat": [derived.metadata_record for derived in (page, page, image)],
    }
    for name, expected_records in expected.items():
        actual = warc.read_files(spark, str(tmp_path / "out" / name)).select("record")
        assert_same_rows(actual, zip(expected_records))
