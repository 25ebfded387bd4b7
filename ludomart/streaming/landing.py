"""Read landing directories as streams and replay stored rows through them."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    percentile_approx,
    posexplode,
    raise_error,
    substring_index,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from ludomart import schemas
from ludomart.functions.delimited import (
    parse_csv_fields,
    normalize_csv_header,
    split_csv_records,
    strip_carriage_return,
)
from ludomart.operators.shaping import with_pushdown_barrier
from ludomart.sources.locations import Location
from ludomart.sources.logs import CSV_WRITE_OPTIONS

ROWS_PER_LANDING_FILE = 250_000
_MIN_ROWS_PER_TASK = 10_000

# Supported poll files: logs with `ingest_seq`, warehouse raw log part files, and collector output.
_HEADER_WITH_SEQ = ",".join(schemas.PLAYER_COUNT_LOG)
_RAW_LOG_HEADER = f"{_HEADER_WITH_SEQ},response_seq"
_HEADER_WITHOUT_SEQ = _HEADER_WITH_SEQ.removeprefix("ingest_seq,")

# A missing `ingest_seq` is derived from the file's mtime (ms since 2025) and the row's position.
_EPOCH_MILLIS = 1_735_689_600_000
_MAX_POSITIONS_PER_FILE = 2**22


class Feed(NamedTuple):
    """The schema, format, stream reader and write options for one type of landing file."""

    schema: schemas.Schema
    file_format: str
    read: Callable[[DataStreamReader, str], DataFrame]
    write_options: dict[str, object]


def _read_polls(reader: DataStreamReader, folder: str) -> DataFrame:
    """Parse each file using its own header and line endings. An unknown header fails the stream.

    Spark's CSV source applies one layout to all files and silently misparses those that differ.
    """
    header = normalize_csv_header(substring_index("value", "\n", 1))
    error_message = concat(
        lit("Unknown header in "), "_metadata.file_path", lit(": "), header
    )
    mtime_ms = unix_millis("_metadata.file_modification_time") - _EPOCH_MILLIS
    base_seq = when(
        header == _HEADER_WITHOUT_SEQ, mtime_ms * _MAX_POSITIONS_PER_FILE
    ).when(~header.isin(_HEADER_WITH_SEQ, _RAW_LOG_HEADER), raise_error(error_message))
    files = reader.text(folder, wholetext=True).select(
        "value", base_seq.alias("first_number")
    )
    records = files.select("first_number", posexplode(split_csv_records(col("value"))))
    data_rows = records.where(
        (col("pos") > 0) & (strip_carriage_return(col("col")) != "")
    )
    record_with_seq = concat_ws(",", col("first_number") + col("pos"), "col")
    return with_pushdown_barrier(
        data_rows, row=parse_csv_fields(record_with_seq, schemas.PLAYER_COUNT_LOG)
    ).select(
        *(
            col("row")[name].try_cast(dtype).alias(name)
            for name, dtype in schemas.PLAYER_COUNT_LOG.items()
        )
    )


def _read_responses(reader: DataStreamReader, folder: str) -> DataFrame:
    return reader.schema(schemas.to_ddl(schemas.API_RESPONSES)).parquet(folder)


POLL_FEED = Feed(schemas.PLAYER_COUNT_LOG, "csv", _read_polls, CSV_WRITE_OPTIONS)
RESPONSE_FEED = Feed(schemas.API_RESPONSES, "parquet", _read_responses, {})


def read_landing(
    feed: Feed, folder: Location, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream existing and new files under a landing directory using the feed's schema.

    Files must land atomically, and each poll file must fit in a single task. For a log that is
    still growing, tail it into the raw layer and stream that layer's `player_counts` directory.
    """
    reader = folder.spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return feed.read(reader, str(folder))


def _write_batches(
    df: DataFrame, feed: Feed, folder: Location, num_batches: int
) -> list[str]:
    """Write roughly equal batches split by `ingest_seq`. Return their directory names in order."""
    quantiles = [n / num_batches for n in range(1, num_batches + 1)]
    row_count, upper_bounds = df.agg(
        count("*"), percentile_approx("ingest_seq", quantiles, 100)
    ).first()
    batch_id = sum(
        (
            (col("ingest_seq") > bound).cast("int")
            for bound in (upper_bounds or [])[:-1]
        ),
        lit(0),
    )
    # Each file is read by a single task, so a batch needs one file per core for full parallelism.
    num_files = num_batches * folder.spark.sparkContext.defaultParallelism
    rows_per_file = min(
        max(row_count // num_files, _MIN_ROWS_PER_TASK), ROWS_PER_LANDING_FILE
    )
    writer = df.select(*feed.schema, batch_id.alias("batch")).write.format(
        feed.file_format
    )
    writer = writer.options(**feed.write_options).option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("batch").mode("append").save(str(folder))
    return [
        f"batch={n}" for n in range(num_batches) if (folder / f"batch={n}").exists()
    ]


def replay(
    df: DataFrame,
    feed: Feed,
    folder: Location,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Backfill a live table using the same streaming job that maintains it.

    While the job runs, the rows are published to the landing directory unchanged, one batch at a
    time in ingestion order.
    """
    staging_dir = folder.new_folder("_waiting")
    batch_names = _write_batches(df, feed, staging_dir, num_batches)
    query = job(read_landing(feed, folder)).start()
    try:
        for batch_name in batch_names:
            staging_dir.publish(folder / f"replay-{uuid.uuid4().hex}", batch_name)
            query.processAllAvailable()
    finally:
        query.stop()
        staging_dir.discard()
