"""Top-N selection and exact-size sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5

from ludomart.operators.numbering import number_rows

# Up to this N, each task keeps its local top N and a single task merges the results.
TOP_N_LIMIT_THRESHOLD = 10_000


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows by `order`, which must be unique, numbered from 1 in `pos`."""
    if n > TOP_N_LIMIT_THRESHOLD:
        ranked_df = number_rows(df, order, "pos").where(col("pos") <= n)
    else:
        top_df = df.orderBy(*order).limit(n)
        ranked_df = top_df.withColumn(
            "pos", F.row_number().over(Window.orderBy(*order))
        )
    return ranked_df.select(col("pos").cast("int"), *df.columns)


def top_n_per_group(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `pos`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the group limit
    within each task before the shuffle, so very large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("pos", row_number).where(col("pos") <= n)


def sample_exact(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Uniformly sample exactly `n` rows, or all if there are fewer, numbered from 1 in `pos`.

    Rows are selected by a hash of the seed and the unique `key`, so the sample does not depend on
    row order or partitioning and stays mostly stable as the table grows.
    """
    sample_hash = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return top_n(df.withColumn("_draw", sample_hash), ["_draw", key], n).drop("_draw")
