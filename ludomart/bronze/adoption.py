"""Import flat files written by a single-machine collector, without modifying them.

All jobs are incremental and idempotent: a rerun loads only new data and never creates duplicates.
"""

from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from ludomart import schemas
from ludomart.functions.documents import (
    get_member,
    parse_object,
    parse_as_type,
    unmark_json,
)
from ludomart.operators.dedupe import keep_last
from ludomart.operators.series import collect_distinct_days
from ludomart.operators.shaping import with_pushdown_barrier
from ludomart.session import materialize, temporary_tables
from ludomart.sources import flat_files
from ludomart.sources.arrival import assign_ingest_seq
from ludomart.sources.locations import Location
from ludomart.sources.logs import CsvLog
from ludomart.sources.records import (
    CSV_ROW_NESTING,
    split_records,
    get_complete_byte_counts,
)
from ludomart.sources.snapshots import (
    JsonSnapshotStore,
    MinuteDocumentStore,
    ParquetSnapshotStore,
)
from ludomart.sources.warehouse import Warehouse


def ingest_csv_log(files: Location, log: CsvLog, schema: schemas.Schema) -> None:
    """Incrementally append new records from a growing CSV file or a directory of such files.

    Records are ordered by file name, then by position in the file. A final record with no trailing
    newline is deferred to the next run. Per-file byte offsets are committed in the same rename as
    the rows, and files that have not grown are not opened.
    """
    offsets = log.progress()
    file_sizes = {
        file: file.file_size() for file in flat_files.list_visible_files(files)
    }
    for file, size in file_sizes.items():
        if size < offsets.get(file.name, 0):
            raise ValueError(f"{file} is shorter than what has been loaded from it")
    pending_files = [
        file for file, size in file_sizes.items() if size > offsets.get(file.name, 0)
    ]
    if pending_files:
        start_offsets = {
            file.name: offsets[file.name]
            for file in pending_files
            if file.name in offsets
        }
        records = split_records(pending_files, CSV_ROW_NESTING, start_offsets)
        rows = flat_files.read_csv_rows(
            records, schemas.omit_columns(schema, "ingest_seq")
        )
        log.append(
            rows,
            flat_files.FILE_ORDER_COLUMNS,
            offsets | get_complete_byte_counts(records),
        )


def import_json_snapshots(
    files: Location, snapshots: JsonSnapshotStore, schema: schemas.Schema
) -> None:
    """Import the elements of dated JSON array files as a raw `payload` plus typed columns.

    Elements are typed the same way as API responses. They are keyed by `snapshot_date`,
    `source_file` and `record_no`, so if the collector extends a file, only its new elements load.
    """
    elements = flat_files.read_array_elements(files)
    key_columns = ["snapshot_date", "source_file", "record_no"]
    existing_keys = snapshots.read_days(
        collect_distinct_days(elements, "snapshot_date")
    ).select(*key_columns)
    new_elements = elements
    if existing_keys.inputFiles():
        new_elements = materialize(
            elements.join(existing_keys.dropna(), key_columns, "left_anti"),
            compression="zstd",
        )
    sequenced = assign_ingest_seq(
        snapshots, new_elements, flat_files.FILE_ORDER_COLUMNS, stored=True
    )
    if sequenced is not None:
        payload_schema = schemas.omit_columns(schema, "ingest_seq", "snapshot_date")
        parsed = with_pushdown_barrier(
            sequenced,
            typed=parse_as_type(col("marked"), schemas.to_ddl(payload_schema)),
        )
        payload = unmark_json(col("marked")).alias("payload")
        snapshots.append(parsed.select("ingest_seq", *key_columns, payload, "typed.*"))


def import_featured_files(files: Location, store: MinuteDocumentStore) -> None:
    """Import one JSON object per minute from files named like `featured_20260201_1805.json`.

    Existing minute partitions are left unchanged. A file that is not a JSON object fails the job.
    """
    pages = flat_files.read_minute_files(files)
    pages = pages.join(
        store.read_or_empty().select("minute_key"), "minute_key", "left_anti"
    )
    parsed = with_pushdown_barrier(pages, doc=parse_object(col("payload")))
    parse_error = raise_error(concat(col("file"), lit(" is not a JSON object")))
    timestamp = get_member(
        coalesce("doc", parse_error), "extracted_timestamp", "string"
    )
    records = parsed.select(
        "minute_key", "file", "payload", timestamp.alias("extracted_timestamp")
    )
    store.replace_partitions(keep_last(records, ["minute_key"], ["file"]))


def import_catalog_files(files: Location, catalog: ParquetSnapshotStore) -> None:
    """Import dated Parquet files as catalog snapshots, skipping days that already have one."""
    source_df = flat_files.read_dated_parquet(files, schemas.CATALOG)
    existing_days = catalog.days() if catalog.exists() else []
    catalog.replace_partitions(
        source_df.where(~col("snapshot_date").isin(*existing_days))
    )


@temporary_tables()
def adopt_files(files: Location, warehouse: Warehouse, table: str) -> None:
    """Incrementally load one raw table from a file or a directory of files."""
    match getattr(warehouse.raw, table):
        case CsvLog() as log:
            ingest_csv_log(files, log, schemas.RAW_TABLES[table])
        case JsonSnapshotStore() as snapshots:
            import_json_snapshots(files, snapshots, schemas.RAW_TABLES[table])
        case MinuteDocumentStore() as store:
            import_featured_files(files, store)
        case catalog:
            import_catalog_files(files, catalog)
