"""Read and write single-machine collector files: plain CSV logs and one dated file per snapshot.

These files have no sequence column, so ingestion order is derived from the file name and then
the position within the file.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    forall,
    lit,
    min_by,
    pmod,
    posexplode,
    raise_error,
    regexp_extract,
    replace,
    struct,
    to_json,
    try_to_date,
    when,
    xxhash64,
)

from ludomart.functions.delimited import (
    parse_csv_fields,
    normalize_csv_header,
    strip_carriage_return,
)
from ludomart.functions.documents import is_object, parse_values, parse_as_type
from ludomart.operators.numbering import number_rows
from ludomart.operators.shaping import with_pushdown_barrier
from ludomart.schemas import Schema, to_ddl, omit_columns
from ludomart.session import materialize
from ludomart.sources.locations import Location, MissingSourceError
from ludomart.sources.logs import CSV_WRITE_OPTIONS
from ludomart.sources.records import JSON_ARRAY_NESTING, CSV_ROW_NESTING, split_records

RECORDS_PER_JSON_ARRAY = 2_000
ROWS_PER_SORT_TASK = 500_000
FILE_ORDER_COLUMNS = ("file_place",)

# Matches the date in ".../snapshot_date=2026-02-01/part.json" or ".../name_20260201.json".
_PATH_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2}(?=/[^/]*$)|\d{8}(?=\.\w+$))"
_PATH_MINUTE_PATTERN = r"(\d{8}_\d{4})\.\w+$"


def _require_exists(location: Location) -> None:
    if not location.exists():
        raise MissingSourceError(f"There are no files at {location}")


def _raise_path_error(message: str, path: Column) -> Column:
    return raise_error(concat(lit(f"{message} "), path))


def _parse_snapshot_date(path: Column) -> Column:
    digits = replace(regexp_extract(path, _PATH_DATE_PATTERN, 1), lit("-"))
    return coalesce(
        try_to_date(digits, "yyyyMMdd"), _raise_path_error("No snapshot date in", path)
    )


def list_visible_files(location: Location) -> list[Location]:
    """List a directory's non-hidden files by name, or return just `location` if it is a file."""
    _require_exists(location)
    if location.is_file():
        return [location]
    return [
        location / name for name in location.names() if not name.startswith(("_", "."))
    ]


def read_csv_rows(records_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse the complete CSV records from `split_records` and add `FILE_ORDER_COLUMNS`.

    Accepts LF and CRLF line endings. Raises `ValueError` if a header does not match the schema.
    """
    records_df = records_df.where("whole")
    expected_header = ",".join(schema)
    headers_df = with_pushdown_barrier(
        records_df.where("is_first"), header=normalize_csv_header(col("text"))
    )
    if (
        mismatch := headers_df.select("file", "header")
        .where(col("header") != expected_header)
        .first()
    ):
        raise ValueError(
            f"The header of {mismatch.file} is {mismatch.header!r}, not {expected_header!r}"
        )
    data_df = records_df.where(
        ~col("is_first") & (strip_carriage_return(col("text")) != "")
    )
    return with_pushdown_barrier(
        data_df, fields=parse_csv_fields(col("text"), schema)
    ).select(
        *(
            col("fields")[name].try_cast(dtype).alias(name)
            for name, dtype in schema.items()
        ),
        col("place").alias("file_place"),
    )


def read_plain_csv(location: Location, schema: Schema, number: str) -> DataFrame:
    """Read a CSV file or directory, numbering rows 1 to N in file order in the column `number`.

    Large files are read in parallel by multiple tasks.
    """
    _require_exists(location)
    df = read_csv_rows(split_records([location], CSV_ROW_NESTING), schema)
    return number_rows(df, FILE_ORDER_COLUMNS, number, stored=True).drop(
        *FILE_ORDER_COLUMNS
    )


def estimate_sort_partitions(log_df: DataFrame) -> int:
    """Return a sort partition count that keeps the rows per task bounded as the log grows."""
    parallelism = log_df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(log_df.count() / ROWS_PER_SORT_TASK))


def write_plain_csv(log_df: DataFrame, location: Location) -> None:
    """Write a log to a new directory as CSV files sorted by `ingest_seq`, omitting that column."""
    partitioned_df = log_df.repartitionByRange(
        estimate_sort_partitions(log_df), "ingest_seq"
    )
    sorted_df = partitioned_df.sortWithinPartitions("ingest_seq").drop("ingest_seq")
    sorted_df.write.options(**CSV_WRITE_OPTIONS).csv(str(location))


def read_dated_parquet(location: Location, schema: Schema) -> DataFrame:
    """Read dated Parquet files, deriving `snapshot_date` from each file or directory name."""
    _require_exists(location)
    reader = location.spark.read.schema(to_ddl(omit_columns(schema, "snapshot_date")))
    df = reader.option("recursiveFileLookup", True).parquet(str(location))
    return df.withColumn(
        "snapshot_date", _parse_snapshot_date(col("_metadata.file_path"))
    )


def read_minute_files(location: Location) -> DataFrame:
    """Read each small `file` into one `payload` row, with `minute_key` parsed from its name."""
    _require_exists(location)
    df = location.spark.read.text(
        str(location), wholetext=True, recursiveFileLookup=True
    )
    path = col("_metadata.file_path")
    minute_key = regexp_extract(path, _PATH_MINUTE_PATTERN, 1)
    minute_key = when(minute_key != "", minute_key).otherwise(
        _raise_path_error("No minute in", path)
    )
    return df.select(path, minute_key, "value").toDF("file", "minute_key", "payload")


def _parse_array_elements(location: Location) -> DataFrame:
    """Explode dated JSON array files into `marked` objects, keyed by `file`, `place` and `index`.

    A malformed file fails the read, since skipping it would silently drop all of its records.
    """
    _require_exists(location)
    text = col("text")
    chunks_df = split_records([location], JSON_ARRAY_NESTING).where(text.rlike(r"\S"))
    file_checks_df = chunks_df.groupBy("file").agg(
        (min_by(text.rlike(r"^\s*\["), "place") & (F.max("file_depth") == 0)).alias(
            "is_array"
        )
    )
    if malformed := file_checks_df.where("NOT is_array").first():
        raise ValueError(f"There is no whole JSON array in {malformed.file}")
    trimmed_df = chunks_df.withColumn("text", btrim(text, lit("[], \t\r\n"))).where(
        text != ""
    )
    values = col("values")
    valid_values = when(forall(values, is_object), values)
    objects = valid_values.otherwise(
        _raise_path_error("There is no whole JSON array of objects in", col("file"))
    )
    return with_pushdown_barrier(trimmed_df, values=parse_values(text)).select(
        *("file", col("name").alias("source_file"), "place"),
        _parse_snapshot_date(col("file")).alias("snapshot_date"),
        posexplode(objects).alias("index", "marked"),
    )


def read_array_elements(location: Location) -> DataFrame:
    """Read JSON arrays as `marked` objects with `snapshot_date`, `source_file` and `record_no`.

    Sorting by `FILE_ORDER_COLUMNS` orders rows by those three columns. A multi-line array is read
    in parallel, and its elements are numbered without being repartitioned.
    """
    elements_df = materialize(_parse_array_elements(location), compression="zstd")
    max_chunk_size = (elements_df.agg(F.max("index")).first()[0] or 0) + 1
    positioned_df = elements_df.withColumn(
        "place", col("place") * max_chunk_size + col("index")
    )
    numbered_df = number_rows(positioned_df, ["place"], "n", stored=True)
    sort_keys = ("snapshot_date", "source_file", "file")
    file_stats_df = numbered_df.groupBy(*sort_keys).agg(
        F.min("n").alias("first"), count("*").alias("records")
    )
    file_offset = F.sum("records").over(Window.orderBy(*sort_keys)) - col("records")
    offsets_df = materialize(
        file_stats_df.select("file", "first", file_offset.alias("before"))
    )
    return numbered_df.join(broadcast(offsets_df), "file").selectExpr(
        *("snapshot_date", "source_file", "n - first + 1 AS record_no", "marked"),
        "before + n - first AS file_place",
    )


def read_json_arrays(location: Location, schema: Schema) -> DataFrame:
    """Read dated files that each hold one JSON array. Fields of the wrong type become null."""
    parsed = parse_as_type(col("marked"), to_ddl(omit_columns(schema, "snapshot_date")))
    return with_pushdown_barrier(_parse_array_elements(location), typed=parsed).select(
        "typed.*", "snapshot_date"
    )


def write_json_arrays(
    snapshots_df: DataFrame,
    location: Location,
    records_per_file: int = RECORDS_PER_JSON_ARRAY,
) -> None:
    """Write snapshots to a new directory as JSON arrays, partitioned by day.

    Each array is built and read as a single value, so days are hash-bucketed to bound file size.
    """
    max_daily_count = (
        snapshots_df.groupBy("snapshot_date").count().agg(F.max("count")).first()[0]
    )
    files_per_day = math.ceil((max_daily_count or 1) / records_per_file)
    record_json = to_json(struct(*snapshots_df.drop("snapshot_date").columns))
    bucket = pmod(xxhash64("ingest_seq"), lit(files_per_day))
    arrays_df = (
        snapshots_df.groupBy("snapshot_date", bucket)
        .agg(array_join(collect_list(record_json), ",").alias("records"))
        .select("snapshot_date", concat(lit("["), "records", lit("]")).alias("array"))
    )
    arrays_df.write.option("maxRecordsPerFile", 1).partitionBy("snapshot_date").text(
        str(location)
    )
