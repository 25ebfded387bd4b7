"""Deduplicate to one row per key using an explicit sort order.

These operators use aggregations rather than windows. Each task partially aggregates before the
shuffle, so even a hot key holding a third of the table shuffles only one row per task. Spark also
prunes unused columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, struct, when

SortOrder = Sequence[Column | str]

DEDUPE_COUNT_COLUMNS = ("copies", "valid_copies")


def _rank(order: SortOrder) -> Column:
    # A single fixed-width column allows hash aggregation; a struct forces sort aggregation.
    columns = [col(column) if isinstance(column, str) else column for column in order]
    return columns[0] if len(columns) == 1 else struct(*columns)


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    rank: Column,
    agg_func: str,
    extra: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in key]
    agg_exprs = {
        name: expr(f"{agg_func}(`{name}`, _rank)") for name in value_columns
    } | extra
    if not agg_exprs:
        return rows.distinct()
    aggregates = [column.alias(name) for name, column in agg_exprs.items()]
    deduped_df = rows.withColumn("_rank", rank).groupBy(*key).agg(*aggregates)
    return deduped_df.selectExpr(
        *(f"`{name}`" for name in dict.fromkeys([*rows.columns, *extra]))
    )


def keep_last(
    rows: DataFrame, key: Sequence[str], order: SortOrder, **extra: Column
) -> DataFrame:
    """Return the last row per key by `order`, plus any `extra` aggregates over the key's rows.

    Nulls sort first. The final order column should be non-null and break every tie.
    """
    return _select_row_per_key(rows, key, _rank(order), "max_by", extra)


def keep_first(
    rows: DataFrame, key: Sequence[str], order: SortOrder, **extra: Column
) -> DataFrame:
    """Return the first row per key by `order`; see `keep_last`."""
    return _select_row_per_key(rows, key, _rank(order), "min_by", extra)


def tally(
    rows: DataFrame, key: Sequence[str], order: SortOrder, valid: Column
) -> DataFrame:
    """Return the last valid row per key, with the row counts `copies` and `valid_copies`.

    An invalid row never supersedes a valid one. Keys with no valid row are kept with null values,
    so a single pass both cleans the table and accounts for every input row.
    """
    counts = {"copies": count("*"), "valid_copies": count("_rank")}
    return _select_row_per_key(rows, key, when(valid, _rank(order)), "max_by", counts)


def get_valid_rows(tally_df: DataFrame) -> DataFrame:
    """Return the valid rows of a `tally` result, without the count columns."""
    return tally_df.where(col("valid_copies") > 0).drop(*DEDUPE_COUNT_COLUMNS)
