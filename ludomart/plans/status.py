"""Per-table load results and summary metrics for the stored tables."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from ludomart.operators.shaping import create_literal_df, conform_to_schema, union_all
from ludomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_LOAD_SCHEMA = {
    "layer": "string",
    "table_name": "string",
    "status": "string",
    "rows_read": "bigint",
    "rows_invalid": "bigint",
    "rows_duplicate": "bigint",
    "rows_written": "bigint",
}

# Metric name -> (source column, column type, aggregate function).
_TABLE_METRICS = {
    "apps": ("appid", "bigint", count_distinct),
    "dates": ("date_id", "int", count_distinct),
    "timestamps": ("fetched_at", "timestamp", count_distinct),
    "with_reviews": ("has_reviews", "boolean", count_if),
}


class TableLoadResult(NamedTuple):
    """The outcome for one table: "built" or "skipped". Only silver drops rows and counts them."""

    layer: str
    table_name: str
    status: str
    rows_read: int | None = None
    rows_invalid: int | None = None
    rows_duplicate: int | None = None
    rows_written: int | None = None


def skipped(layer: str, table_name: str, reason: Exception) -> TableLoadResult:
    """Log a warning and return a "skipped" result for a table that was left unchanged."""
    logger.warning("Skipped %s: %s", table_name, reason)
    return TableLoadResult(layer, table_name, "skipped")


def summarize_loads(
    warehouse: Warehouse,
    load_results: Sequence[TableLoadResult],
    metric_names: Iterable[str] = (),
) -> DataFrame:
    """Return one row per load result, with the stored table's `row_count` and requested metrics.

    `metric_names` may include apps, dates, timestamps and with_reviews. A metric is null if the
    table does not exist or lacks the source column. One aggregation covers all tables.
    """
    metrics = {name: _TABLE_METRICS[name] for name in metric_names}
    input_schema = {"table_name": "string"} | {
        column: dtype for column, dtype, _ in metrics.values()
    }
    stored_dfs = {
        result.table_name: warehouse[result.table_name].withColumn(
            "table_name", lit(result.table_name)
        )
        for result in load_results
        if warehouse.table(result.table_name).exists()
    }
    metrics["row_count"] = ("table_name", "string", count)
    empty_df = create_literal_df(warehouse.spark, [], input_schema)
    metrics_df = (
        union_all(
            [
                empty_df,
                *(conform_to_schema(df, input_schema) for df in stored_dfs.values()),
            ]
        )
        .groupBy("table_name")
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (column, _, agg_func) in metrics.items()
            )
        )
    )

    def table_has_column(column: str):
        return col("table_name").isin(
            [n for n, df in stored_dfs.items() if column in df.columns]
        )

    metric_cols = {
        n: when(table_has_column(c), coalesce(n, lit(0)))
        for n, (c, _, _) in metrics.items()
    }
    results_df = create_literal_df(warehouse.spark, load_results, _LOAD_SCHEMA)
    return results_df.join(metrics_df, "table_name", "left").withColumns(metric_cols)
