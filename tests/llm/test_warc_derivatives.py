"""All records in this module, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import json
import random

import pytest

from ludomart.llm import warc_format as warc
from ludomart.llm.__main__ import main
from ludomart.llm.warc_derivatives import (
    derive_from_record,
    derive_records,
    read_archives,
    write_archives,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

PAGE = (
    '<title>Café</title><meta name=a content="b"><script>x</script>'
    '<p>One &amp; <a href="/2">two</a><p>3'
)


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(body, *http_headers, number=1, kind="response", payload=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        "WARC-Target-URI: http://a.example/é\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
        f"X-Note: folded\r\n line\r\nWARC-Payload-Digest: {sha1(payload or body)}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def test_derived_records_are_linked_and_preserve_headers_and_digests():
    source = response(
        PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    rows = list(derive_from_record(source))
    conversion, metadata = records = [
        warc.parse_message(row.record, "WARC") for row in rows
    ]
    for row, record in zip(rows, records):
        assert row.problem is None and record.get("warc-type") == row.record_type
        assert record.get("warc-refers-to") == row.refers_to == "<urn:test:1>"
        assert record.get("warc-target-uri") == "http://a.example/é"
        assert record.get("warc-block-digest") == row.block_digest == sha1(record.body)
        assert record.get("warc-source-payload-digest") == sha1(PAGE.encode())
        assert record.get("content-length") == str(len(record.body))
    assert metadata.get("warc-concurrent-to") == rows[0].record_id != rows[1].record_id
    assert conversion.body.decode() == "Café\nOne & two\n3"

    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(
        warc.parse_message(source, "WARC").headers
    )
    assert envelope["WARC-Header-Metadata"]["X-Note"] == "folded line"
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "a", "content": "b"}]},
        "Links": [{"path": "A@/href", "url": "/2", "text": "two"}],
    }


GZIPPED_BODY = gzip.compress("é".encode())
CHUNKED_BODY = b"".join(
    b"%x\r\n%b\r\n" % (len(part), part)
    for part in (GZIPPED_BODY[:11], GZIPPED_BODY[11:], b"")
)
CASES = {
    "empty page": (response(b""), "", None),
    "long page": (response(b"word " * 200_000), ("word " * 200_000).strip(), None),
    "plain text": (response(b"a <b>\n", "Content-Type: text/plain"), "a <b>\n", None),
    "header charset": (
        response(b"\xe9", "content-type: text/html; charset=latin-1"),
        "é",
        None,
    ),
    "meta charset": (response(b"<meta charset='koi8-r'>\xc4"), "д", None),
    "unknown charset": (
        response(b"\xff", "Content-Type: text/html;charset=hex"),
        "\ufffd",
        None,
    ),
    "byte order mark": (response("é".encode("utf-16")), "é", None),
    "chunked and zipped": (
        response(
            CHUNKED_BODY,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
            payload=GZIPPED_BODY,
        ),
        "é",
        None,
    ),
    "image": (response(b"\x89PNG", "Content-Type: image/png"), None, None),
    "not zipped": (
        response(b"\xff\xff", "Content-Encoding: gzip"),
        None,
        "broken content encoding",
    ),
    "other payload": (response(b"a", payload=b"b"), "a", "payload digest differs"),
    "cut": (
        response(b"ab")[:-1],
        "a",
        "truncated; block digest differs; payload digest differs",
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_decodes_payloads_and_reports_errors(case):
    source, expected_text, expected_problem = CASES[case]
    *conversions, metadata = derive_from_record(source)
    texts = [
        warc.parse_message(row.record, "WARC").body.decode() for row in conversions
    ]
    assert texts == ([] if expected_text is None else [expected_text])
    assert (metadata.record_type, metadata.problem) == ("metadata", expected_problem)


def test_handles_malformed_duplicate_and_non_response_records(spark):
    page = response(b"a")
    sources = [None, b"", b"WARC/1.0\r\n\r\n", response(b"", kind="request")]
    records_df = make_df(
        spark,
        "path int, record binary",
        [*enumerate(sources), (None, page), (None, page)],
    )
    derived_rows = [(None, *row) for row in derive_from_record(page)] * 2
    problems = enumerate(["not WARC", "not WARC", "no content length"])
    error_rows = [(key, *[None] * 7, problem, None) for key, problem in problems]
    assert_rows_equal(
        derive_records(with_conflicting_columns(records_df)), derived_rows + error_rows
    )
    assert derive_records(records_df.limit(0)).isEmpty()


def test_archive_round_trip_is_lossless(spark, tmp_path):
    sources = [
        response(b"\r\n\r\nWARC/1.0\r\n\xff\0%d" % n, number=n) for n in range(6)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in sources[:3])
    )
    gzip_members = (gzip.compress(record + b"\r\n\r\n") for record in sources[3:])
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(gzip_members))
    records_df = read_archives(spark, str(tmp_path / "in"))
    combined_df = records_df.unionByName(
        derive_records(records_df).select(records_df.columns)
    )
    write_archives(combined_df, str(tmp_path / "out"))
    expected = sources + [
        row.record for source in sources for row in derive_from_record(source)
    ]
    assert_rows_equal(
        read_archives(spark, str(tmp_path / "out")).select("record"), zip(expected)
    )


def build_warc_archive(records):
    return b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)


def test_split_archive_is_independent_of_chunk_boundaries():
    sources = [response(b"\nWARC/" * n, number=n) for n in range(4)]
    for content in (
        build_warc_archive(sources),
        gzip.decompress(build_warc_archive(sources)),
    ):
        chunks = (chunk for byte in content for chunk in (b"", bytes([byte])))
        assert list(warc.split_archive(chunks)) == sources


def test_streams_gzipped_archive_without_loading_whole_file(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": 1000,
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    random_bytes = random.Random(0).randbytes
    sources = [
        response(b"\nWARC/\nWARC/".join([random_bytes(5000)] * n), number=n)
        for n in range(12)
    ]
    (tmp_path / "large.warc.gz").write_bytes(build_warc_archive(sources))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("record"), zip(sources)
    )


def test_cli_writes_derived_archives_and_index(spark, tmp_path, new_scratch_tables):
    sources = [response(b"a"), response(b"b", number=2, payload=b"other")]
    (tmp_path / "crawl.warc.gz").write_bytes(build_warc_archive(sources))
    main(["derive_archives", str(tmp_path / "crawl.warc.gz"), str(tmp_path / "out")])
    for subdir, derived_rows in zip(
        ("wet", "wat"), zip(*map(derive_from_record, sources))
    ):
        stored_df = read_archives(spark, str(tmp_path / "out" / subdir))
        assert_rows_equal(
            stored_df.select("record"), [(row.record,) for row in derived_rows]
        )
    index_df = spark.read.parquet(str(tmp_path / "out/index")).select(
        "refers_to", "problem"
    )
    assert_rows_equal(
        index_df,
        [("<urn:test:1>", None), ("<urn:test:2>", "payload digest differs")] * 2,
    )
    assert new_scratch_tables() == 0
