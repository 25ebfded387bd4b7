"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, median, percentile_approx, struct

from ludomart.functions.numbers import clip
from ludomart.session import checkpoint, materialize

LARGE_GROUP_ROWS = 100_000

# These quantiles bracket the median of a large group, even at the sketch's worst-case rank error
# of 1 / accuracy.
_MEDIAN_QUANTILE_BOUNDS = [0.4998, 0.5002]
_PERCENTILE_ACCURACY = 10_000


def aggregate_with_median(
    df: DataFrame,
    key: Sequence[str],
    value_column: str,
    output_column: str,
    *aggregates: Column,
) -> DataFrame:
    """Group by `key` and compute the exact median of `value_column` along with `aggregates`.

    Spark's median holds every distinct value of a group in memory, so large groups are first
    clipped to a narrow range around the median, found with approximate percentiles. This preserves
    the median while collapsing all but about 1/2,000 of the values onto the two bounds.
    """
    df = checkpoint(df).withColumn("_group", struct(*key))
    value = col(value_column).cast("double")
    median_bounds = (
        df.groupBy("_group")
        .agg(
            count(value).alias("_values"),
            percentile_approx(
                value, _MEDIAN_QUANTILE_BOUNDS, _PERCENTILE_ACCURACY
            ).alias("_band"),
        )
        .where(col("_values") > LARGE_GROUP_ROWS)
    )
    clipped_value = clip(value, col("_band")[0], col("_band")[1])
    return (
        df.join(materialize(median_bounds), "_group", "left")
        .groupBy(*key)
        .agg(median(clipped_value).alias(output_column), *aggregates)
    )
