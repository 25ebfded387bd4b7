"""Joins that handle skew in the output rather than the input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ludomart.session import materialize

BLOCK_ROWS = 500


def join_in_blocks(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, limiting each task to about `BLOCK_ROWS` squared row pairs per key.

    Adaptive query execution detects skew by input size, so it misses a key with a few thousand
    rows on each side. Such keys are split into a grid of blocks: each side is hashed into salt
    buckets, and every row is replicated across all buckets of the other side.
    """
    tagged_keys = left.select(key, lit(True).alias("left")).union(
        right.select(key, lit(False))
    )
    bucket_counts = tagged_keys.groupBy(key).agg(
        ceil(count_if("left") / BLOCK_ROWS).alias("_left_lanes"),
        ceil(count_if(~col("left")) / BLOCK_ROWS).alias("_right_lanes"),
    )
    skewed_keys = materialize(bucket_counts.where("_left_lanes * _right_lanes > 1"))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_key = [key, "_left_lane", "_right_lane"]

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            coalesce(f"_{side}_lanes", lit(1)) for side in (this_side, other_side)
        )
        salted_df = df.join(skewed_keys, key, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_buckets).alias(f"_{this_side}_lane"),
            explode(sequence(lit(0), num_other_buckets - 1)).alias(
                f"_{other_side}_lane"
            ),
        )
        return salted_df.repartition(num_partitions, *block_key)

    return (
        salt_and_replicate(left, "left", "right")
        .join(salt_and_replicate(right, "right", "left"), block_key)
        .drop(*block_key[1:])
    )
