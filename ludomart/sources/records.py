"""Split text files into records that may span lines, reading large files in parallel.

Spark's multi-line readers use a single task per file, because a line alone does not show whether
it starts a record. This module reads lines in blocks and materializes them once, so a file can
keep growing during the job. Prefix sums over the blocks give each block's starting line and
nesting depth. Most lines are complete records and need no shuffle; only the remaining lines are
shuffled and concatenated.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    url_decode,
    when,
)

from ludomart.session import materialize
from ludomart.sources.locations import Location

_BYTE_ORDER_MARK_SIZE = 3

# Lines that need concatenating are indexed in pages of 4,096 lines.
_PAGE_BITS = 12
# Broadcast limits for that index (about 50 MB). Above them, all lines are shuffled instead.
MOST_LISTED_LINES = 16_000_000
MOST_LISTED_PAGES = 250_000


class NestingRule(NamedTuple):
    """Defines a line's change in nesting depth and the depths at which no record is open."""

    step: Callable[[Column], Column]
    is_outside: Callable[[Column], Column]


def _count_occurrences(text: Column, chars: str) -> Column:
    return sum(octet_length(text) - octet_length(replace(text, lit(c))) for c in chars)


def _bracket_depth_delta(line: Column) -> Column:
    brackets = regexp_replace(line, r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', "")
    return _count_occurrences(brackets, "[{") - _count_occurrences(brackets, "]}")


CSV_ROW_NESTING = NestingRule(
    lambda line: _count_occurrences(line, '"') % 2, lambda quotes: quotes % 2 == 0
)
JSON_ARRAY_NESTING = NestingRule(_bracket_depth_delta, lambda depth: depth <= 1)


def _concat_line_aggregates() -> list[Column]:
    sorted_texts = sort_array(collect_list(struct("end", "text")))["text"]
    return [
        array_join(sorted_texts, "\n").alias("text"),
        F.max("end").alias("end"),
        max_by("depth", "end").alias("depth"),
    ]


def _extract_file_name(path_col: str) -> Column:
    return url_decode(replace(substring_index(path_col, "/", -1), lit("+"), lit("%2B")))


def _read_lines(
    files: Sequence[Location], nesting: NestingRule, offsets: Mapping[str, int]
) -> DataFrame:
    """Read all lines with a `line` id, consecutive per block. Skipped blocks have null `text`."""
    offset_map = from_json(lit(json.dumps(offsets)), "map<string,long>")
    file_offset = try_element_at(offset_map, _extract_file_name("_metadata.file_path"))
    start_offset = coalesce(file_offset, lit(0)) if offsets else lit(0)
    block_start = col("_metadata.file_block_start")
    is_block_needed = block_start + col("_metadata.file_block_length") >= start_offset
    reader = files[0].spark.read.option("recursiveFileLookup", True)
    return reader.text([str(file) for file in files], lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("size"),
        start_offset.alias("skipped"),
        block_start.alias("block"),
        monotonically_increasing_id().alias("line"),
        when(is_block_needed, col("value")).alias("text"),
        (octet_length("value") + 1).alias("bytes"),
        nesting.step(col("value")).alias("step"),
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute offsets for blocks with unread lines. `shift` maps a line id to a global position."""
    file_window = Window.partitionBy("file")

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return (F.sum(column).over(window) - col(column)).alias(f"{column}_before")

    block_totals_df = lines_df.groupBy("file", "size", "skipped", "block").agg(
        *(F.sum(column).alias(column) for column in ("bytes", "step")),
        count("*").alias("lines"),
        F.min("line").alias("first"),
        F.max("line").alias("last"),
    )
    offsets_df = block_totals_df.withColumn("name", _extract_file_name("file")).select(
        "*",
        sum_preceding("lines", Window.orderBy("name", "file", "block")),
        *(
            sum_preceding(column, file_window.orderBy("block"))
            for column in ("bytes", "step")
        ),
        F.sum("bytes").over(file_window).alias("file_bytes"),
        F.sum("step").over(file_window).alias("file_depth"),
    )
    # The reader strips a byte order mark, so the line bytes can sum to less than the file size.
    bom_bytes = when(col("file_bytes") < col("size"), _BYTE_ORDER_MARK_SIZE).otherwise(
        0
    )
    is_truncated = col("file_bytes") > col("size") - bom_bytes
    return offsets_df.select(
        *(
            "file",
            "block",
            "name",
            "first",
            "last",
            "file_bytes",
            "file_depth",
            "step_before",
        ),
        (col("skipped") - col("bytes_before")).alias("to_skip"),
        col("bytes").alias("block_bytes"),
        (col("lines_before") - col("first")).alias("shift"),
        F.min("lines_before").over(file_window).alias("file_start"),
        when(
            is_truncated, F.max(expr("lines_before + lines - 1")).over(file_window)
        ).alias("cut_line"),
    ).where("block_bytes > to_skip")


def _running_depth() -> Column:
    block_window = Window.partitionBy("file", "block").orderBy("line")
    return col("step_before") + F.sum("step").over(block_window)


def _with_single_line_records(lines_df: DataFrame, nesting: NestingRule) -> DataFrame:
    """Add the `plain` flag, which is only true for unread lines that are complete records.

    Depth is known at block boundaries and changes only on the few lines with a nonzero `step`.
    """
    line = col("line")
    boundaries_df = lines_df.where("step != 0 OR line = first OR line = last")
    next_boundary = lead(line).over(Window.partitionBy("file", "block").orderBy(line))
    span_end = coalesce(
        when(~nesting.is_outside(_running_depth()), next_boundary - 1), line
    )
    spans_df = boundaries_df.select(line, span_end.alias("until"))
    page = shiftright(line, _PAGE_BITS).alias("page")
    page_offset = line.bitwiseAND(2**_PAGE_BITS - 1).cast("smallint")
    index_df = materialize(
        spans_df.select(explode(sequence(line, "until")).alias("line"))
        .groupBy(page)
        .agg(collect_list(page_offset).alias("listed"))
    )
    line_count, page_count = index_df.agg(F.sum(size("listed")), count("*")).first()
    if (line_count or 0) > MOST_LISTED_LINES or page_count > MOST_LISTED_PAGES:
        return lines_df.withColumn("plain", lit(False))
    is_indexed = array_contains("listed", page_offset).eqNullSafe(True)
    joined_df = lines_df.select("*", page).join(broadcast(index_df), "page", "left")
    return joined_df.select(
        *lines_df.columns, (~is_indexed & (col("to_skip") <= 0)).alias("plain")
    )


def split_records(
    files: Sequence[Location],
    nesting: NestingRule,
    offsets: Mapping[str, int] | None = None,
) -> DataFrame:
    """Split files or directories into the shortest line sequences that leave no record open.

    Each row has the record's `text`, its `place` (line position across all files, ordered by file
    name), `is_first` (first record in its file) and `whole` (closed and terminated by a line feed
    within the size the file had when it was listed). The file-level columns are `file`, `name`,
    `file_bytes` (total bytes of all lines) and `file_depth` (nesting depth after the last line).

    `offsets` maps file names to the byte offsets to resume from; see `get_complete_byte_counts`.
    """
    raw_lines_df = materialize(
        _read_lines(files, nesting, offsets or {}), compression="zstd"
    )
    blocks_df = broadcast(materialize(_compute_block_offsets(raw_lines_df)))
    lines_df = _with_single_line_records(
        raw_lines_df.join(blocks_df, ["file", "block"]), nesting
    )
    lines_df = lines_df.withColumn("end", col("line") + col("shift"))

    file_columns = [
        "file",
        "name",
        "file_bytes",
        "file_depth",
        "file_start",
        "cut_line",
    ]
    block_window = Window.partitionBy("file", "block").orderBy("line")
    is_record_start = nesting.is_outside(col("depth") - col("step"))
    fragments_df = materialize(
        lines_df.where("NOT plain")
        .withColumns(
            {"depth": _running_depth(), "reached": F.sum("bytes").over(block_window)}
        )
        .where("reached > to_skip")
        .withColumn(
            "place", F.max(when(is_record_start, col("end"))).over(block_window)
        )
        .groupBy(*file_columns, "block", "place")
        .agg(*_concat_line_aggregates()),
        compression="zstd",
    )

    # At most two fragments per block belong to records that cross a block boundary.
    is_closed = nesting.is_outside(col("depth"))
    is_within_block = col("place").isNotNull() & is_closed
    cross_block_df = (
        fragments_df.where(~is_within_block)
        .withColumn(
            "place", F.max("place").over(Window.partitionBy("file").orderBy("end"))
        )
        .groupBy(*file_columns, "place")
        .agg(*_concat_line_aggregates())
    )
    assembled_df = (
        fragments_df.where(is_within_block).drop("block").unionByName(cross_block_df)
    )
    is_complete = is_closed & ~col("end").eqNullSafe(col("cut_line"))
    records_df = assembled_df.select(
        *file_columns, "place", "text", is_complete.alias("whole")
    ).union(lines_df.where("plain").select(*file_columns, "end", "text", lit(True)))
    is_first = col("place") == col("file_start")
    return records_df.withColumn("is_first", is_first).drop("file_start", "cut_line")


def get_complete_byte_counts(records_df: DataFrame) -> dict[str, int]:
    """Return the byte offset at which the last complete record ends, keyed by file name."""
    incomplete_bytes = when(col("whole"), 0).otherwise(octet_length("text") + 1)
    return dict(
        records_df.groupBy("name")
        .agg(F.max("file_bytes") - F.sum(incomplete_bytes))
        .collect()
    )
