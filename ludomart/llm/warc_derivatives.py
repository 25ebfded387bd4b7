"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each record is a row with one binary column, so reading, deriving and writing need no shuffle.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ludomart.llm import warc_format as warc
from ludomart.llm.markup import (
    BLOCK_TAGS,
    normalize_block_text,
    parse_attributes,
    tokenize_html,
)
from ludomart.llm.tasks import Batches, map_batches, slice_batches
from ludomart.session import materialize, temporary_tables

_SLICE_BYTES = 1 << 22
_FOLDER_BY_RECORD_TYPE = {"metadata": "wat", "conversion": "wet"}
# Only used to bound row size when reading gzipped files. Record boundaries come from Content-Length.
_RECORD_DELIMITER = b"\nWARC/"
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}
_LINE_BREAK_TAGS = BLOCK_TAGS | {f"/{tag}" for tag in BLOCK_TAGS}


class DerivedRecord(NamedTuple):
    """A WAT or WET record, with the headers commonly used as lookup keys."""

    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    date: str | None = None
    block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def parse_html(html: str) -> tuple[str, dict]:
    """Extract a page's visible text (one line per block) and its title, meta tags and links."""
    lines, parts, metas, links = [], [], [], []
    title, anchor_parts = None, None
    for name, attributes, text in tokenize_html(html):
        if name in _LINE_BREAK_TAGS and parts:
            lines.append(normalize_block_text(parts))
            parts = []
        elif name == "#title" and title is None:
            title = normalize_block_text([attributes])
        elif name == "meta":
            metas.append(parse_attributes(attributes))
        elif name == "/a":
            anchor_parts = None
        elif attribute := _LINK_ATTRIBUTES.get(name):
            if (url := parse_attributes(attributes).get(attribute)) is not None:
                links.append(
                    {"path": f"{name.upper()}@/{attribute}", "url": url, "text": []}
                )
                anchor_parts = links[-1]["text"] if name == "a" else anchor_parts
        if text:
            parts.append(text)
            if anchor_parts is not None:
                anchor_parts.append(text)
    links = [link | {"text": normalize_block_text(link["text"])} for link in links]
    text = "\n".join(filter(None, [title, *lines, normalize_block_text(parts)]))
    return text, {"Head": {"Title": title, "Metas": metas}, "Links": links}


def _headers_to_dict(message: warc.Message) -> dict:
    """Convert headers to a JSON-serializable dict. A repeated header becomes a list."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in message.headers:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in values_by_name.items()
    }


def _parse_response(source: warc.Message, errors: list[str]) -> tuple[dict, str | None]:
    """Return the metadata and text (if any) of a record's HTTP response, appending to `errors`."""
    metadata, text = {}, None
    try:
        response = warc.parse_message(source.body, "HTTP")
        entity = warc.dechunk_body(response)
        status = zip(("Version", "Status", "Reason"), response.first_line.split(" ", 2))
        metadata = {
            "Response-Message": dict(status),
            "Headers": _headers_to_dict(response),
            "Entity-Length": len(entity),
            "Entity-Digest": warc.digest(entity),
        }
        declared_digest = source.get("warc-payload-digest")
        # Crawlers differ in whether they hash the body before or after dechunking it.
        if declared_digest != metadata["Entity-Digest"] and all(
            warc.digest_matches(declared_digest, body) is False
            for body in (entity, response.body)
        ):
            errors.append("payload digest differs")
        media_type = (
            (response.get("content-type") or "text/html").split(";")[0].strip().lower()
        )
        if media_type in _HTML_TYPES:
            text, metadata["HTML-Metadata"] = parse_html(
                warc.decode_text(response, entity)
            )
        elif media_type == "text/plain":
            text = warc.decode_text(response, entity)
    except warc.MalformedRecordError as error:
        errors.append(str(error))
    return metadata, text


def derive_from_record(content: bytes | None) -> Iterator[DerivedRecord]:
    """Yield the records derived from one WARC record; see `derive_records`."""
    try:
        source = warc.parse_message(content or b"", "WARC")
        length = warc.get_content_length(source)
        if (source.get("warc-type") or "").lower() != "response":
            return
        if not (source_id := source.get("warc-record-id")):
            raise warc.MalformedRecordError("no record id")
    except warc.MalformedRecordError as error:
        yield DerivedRecord(problem=str(error))
        return

    source = source._replace(body=source.body[:length])
    errors = ["truncated"] if len(source.body) < length else []
    declared_digest = source.get("warc-block-digest")
    block_digest = warc.digest(source.body)
    if (
        declared_digest != block_digest
        and warc.digest_matches(declared_digest, source.body) is False
    ):
        errors.append("block digest differs")
    http_metadata, text = _parse_response(source, errors)
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source),
        "Payload-Metadata": {
            "Actual-Content-Length": len(source.body),
            "Block-Digest": block_digest,
            "HTTP-Response-Metadata": http_metadata,
        },
    }
    uri = source.get("warc-target-uri")
    date = source.get("warc-date")
    payload_digest = source.get("warc-payload-digest") or http_metadata.get(
        "Entity-Digest"
    )

    def build_record(
        record_type: str, media_type: str, block: bytes, concurrent_to: str | None
    ) -> DerivedRecord:
        record_id = (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}')}>"
        )
        derived_digest = warc.digest(block)
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Target-URI": uri,
            "WARC-Date": date,
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": derived_digest,
            "Content-Type": media_type,
            "Content-Length": str(len(block)),
        }
        non_null_headers = [
            (name, value) for name, value in headers.items() if value is not None
        ]
        record = warc.Message("WARC/1.1", non_null_headers, block).to_bytes()
        error_message = "; ".join(errors) or None
        return DerivedRecord(
            record_type,
            record_id,
            source_id,
            uri,
            date,
            derived_digest,
            payload_digest,
            error_message,
            record,
        )

    conversion = DerivedRecord()
    if text is not None:
        yield (
            conversion := build_record("conversion", "text/plain", text.encode(), None)
        )
    metadata = json.dumps({"Envelope": envelope}).encode()
    yield build_record("metadata", "application/json", metadata, conversion.record_id)


def derive_records(
    records: DataFrame, key: str = "path", record_col: str = "record"
) -> DataFrame:
    """Derive a `metadata` record per response, plus a `conversion` record for HTML or plain text.

    Output rows have the source key and the fields of `DerivedRecord`. Both records refer to the
    response and include its URI, date and payload digest, and the metadata record also references
    the conversion record. Its JSON contains all WARC and HTTP headers, the title, meta tags and
    links. IDs are derived from the source ID, so reruns and duplicate rows produce identical bytes.

    Other record types are skipped. A digest mismatch, truncated block or unreadable payload is
    reported in `problem`, and the records are still derived on a best-effort basis. A null or
    unparseable record produces one row with only the key and `problem` set. An empty page produces
    an empty conversion record, and long pages are not truncated.
    """
    input_df = records.select(key, record_col).toDF("key", "record")
    column_types = {
        name: "binary" if name == "record" else "string"
        for name in DerivedRecord._fields
    }

    def derive(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "record", _SLICE_BYTES):
            sources = enumerate(batch["record"].to_pylist())
            if rows := [
                (i, *derived)
                for i, content in sources
                for derived in derive_from_record(content)
            ]:
                row_indices, *columns = zip(*rows)
                arrays = map(pa.array, columns, column_types.values())
                yield pa.record_batch(
                    [batch["key"].take(row_indices), *arrays], ["key", *column_types]
                )

    schema = ", ".join(
        [f"key {input_df.dtypes[0][1]}", *map(" ".join, column_types.items())]
    )
    return map_batches(input_df, derive, schema).withColumnRenamed("key", key)


def _restore_delimiters(chunks: Iterable[bytes]) -> Iterator[bytes]:
    for index, chunk in enumerate(chunks):
        yield _RECORD_DELIMITER + chunk if index else chunk


def _split_warc_files(batches: Batches) -> Batches:
    """Split files into records. Each file's chunks must be contiguous and ordered, as in a scan."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["piece"])
    )
    for path, chunks in groupby(rows, itemgetter(0)):
        buffer, buffered_bytes = [], 0
        for record in warc.split_archive(
            _restore_delimiters(chunk.as_py() for _, chunk in chunks)
        ):
            if buffered_bytes > _SLICE_BYTES:
                yield pa.record_batch({"path": [path] * len(buffer), "record": buffer})
                buffer, buffered_bytes = [], 0
            buffer.append(record)
            buffered_bytes += len(record)
        if buffer:
            yield pa.record_batch({"path": [path] * len(buffer), "record": buffer})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per `record`, with its source file's `path`.

    A `.gz` file of any size is streamed through one task, a batch of records at a time. Any other
    file is loaded fully into memory, which Spark limits to 2 GB. An empty file produces no rows,
    and a file that cannot be split into records fails the job.
    """
    file_path = col("_metadata.file_path")
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    gzip_df = spark.read.text(path, lineSep=_RECORD_DELIMITER.decode()).where(
        is_gzipped
    )
    binary_df = spark.read.format("binaryFile").load(path).where(~is_gzipped)
    chunks_df = binary_df.select(file_path, "content").union(
        gzip_df.select(file_path, expr("binary(value)"))
    )
    return map_batches(
        chunks_df.toDF("path", "piece"), _split_warc_files, "path string, record binary"
    )


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null `record`s to a new directory of WARC files, using Spark's output committer."""
    lines = records.where("record IS NOT NULL").select(col("record").cast("string"))
    lines.write.text(path, compression=compression, lineSep=warc.RECORD_END)


@temporary_tables()
def derive_archives(spark: SparkSession, source: str, target: str) -> None:
    """Convert WARC files to `wat` and `wet` archives and an `index` of IDs, digests and errors."""
    derived_df = materialize(derive_records(read_archives(spark, source)))
    for record_type, folder in _FOLDER_BY_RECORD_TYPE.items():
        write_archives(
            derived_df.where(col("record_type") == record_type), f"{target}/{folder}"
        )
    derived_df.drop("record").write.parquet(f"{target}/index")
