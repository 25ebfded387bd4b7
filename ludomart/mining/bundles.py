"""Frequent itemset mining over the store categories of games."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    try_divide,
)

from ludomart.operators.shaping import create_literal_df
from ludomart.session import materialize


def find_frequent_category_sets(
    game_category: DataFrame,
    min_support: Fraction = Fraction(2, 100),
    min_games: int = 3,
) -> DataFrame:
    """Find all frequent itemsets of two or more categories with FP-growth.

    An itemset is frequent if it occurs in at least `min_games` games and in at least `min_support`
    of the games that have any category.
    """
    spark = game_category.sparkSession
    baskets = materialize(
        game_category.dropna()
        .groupBy("appid")
        .agg(collect_set("category_id").alias("items"))
    )
    num_games = baskets.count()
    min_count = max(min_games, math.ceil(min_support * num_games))
    if num_games < min_count:
        itemsets = create_literal_df(
            spark, [], {"items": "array<bigint>", "freq": "bigint"}
        )
    else:
        # FP-growth uses ceil(minSupport * num_games). Subtracting 0.5 makes that exactly min_count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / num_games,
            numPartitions=spark.sparkContext.defaultParallelism,
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.where(size("items") > 1).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias(
            "category_ids"
        ),
        size("items").alias("set_size"),
        col("freq").alias("games"),
        try_divide("freq", lit(num_games)).alias("support"),
    )
