"""Time series operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, max_by, min_by, struct
from pyspark.sql.window import WindowSpec

from ludomart.functions.times import utc_day


def collect_distinct_days(df: DataFrame, day_column: Column | str) -> list:
    """Collect the sorted distinct values of a date or date-key column.

    This is safe to collect because there is at most one value per calendar day.
    """
    return sorted(row[0] for row in df.select(day_column).distinct().collect())


def differs_from_previous(columns: Sequence[str], window: WindowSpec) -> Column:
    """Check if any column differs from the previous row (null-safe); null for the first row."""
    values = struct(*columns)
    return values != lag(values).over(window)


def summarize_deltas(
    df: DataFrame, key: Sequence[str], timestamp_column: str, value_column: str
) -> DataFrame:
    """Compute the `observations` count, `first` and `last` values and `largest_step` per series.

    No task processes a whole series. Each day is aggregated separately, and the deltas across day
    boundaries are then computed from one row per day.
    """
    intraday_window = Window.partitionBy(*key, "_day").orderBy(timestamp_column)
    daily_df = (
        df.withColumn("_day", utc_day(col(timestamp_column)))
        .withColumn(
            "_step", F.abs(col(value_column) - lag(value_column).over(intraday_window))
        )
        .groupBy(*key, "_day")
        .agg(
            count("*").alias("observations"),
            min_by(value_column, timestamp_column).alias("first"),
            max_by(value_column, timestamp_column).alias("last"),
            F.max("_step").alias("_step"),
        )
    )
    interday_window = Window.partitionBy(*key).orderBy("_day")
    interday_delta = F.abs(col("first") - lag("last").over(interday_window))
    return (
        daily_df.withColumn("_step", greatest("_step", interday_delta))
        .groupBy(*key)
        .agg(
            F.sum("observations").alias("observations"),
            min_by("first", "_day").alias("first"),
            max_by("last", "_day").alias("last"),
            F.max("_step").alias("largest_step"),
        )
    )
