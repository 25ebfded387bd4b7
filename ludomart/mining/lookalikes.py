"""Similarity joins on game tags and fuzzy matching of developer names."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from ludomart.functions.text import lower_ascii
from ludomart.operators.dimensions import explode_names
from ludomart.operators.similarity import find_similar_sets, find_pairs_within_one_edit


def find_similar_games(
    owner_estimates: DataFrame, threshold: Fraction = Fraction(4, 5), min_tags: int = 5
) -> DataFrame:
    """Find all pairs of apps whose tag sets have a Jaccard similarity of at least `threshold`."""
    app_tags = owner_estimates.select("appid", "tags").toDF("item", "value")
    pairs = find_similar_sets(app_tags, threshold, min_tags)
    return pairs.toDF("appid_a", "appid_b", "shared_tags", "jaccard")


def find_developer_name_variants(games: DataFrame) -> DataFrame:
    """Find all pairs of developer names within edit distance 1, ignoring ASCII case.

    The game counts help identify which spelling is the typo.
    """
    developer_counts = (
        explode_names(games, "appid", "developers", "name").groupBy("name").count()
    )
    items = developer_counts.select(
        struct("name", "count").alias("item"), lower_ascii(col("name")).alias("value")
    )
    return find_pairs_within_one_edit(items).select(
        col("item_a.name").alias("name_a"),
        col("item_b.name").alias("name_b"),
        "distance",
        col("item_a.count").alias("games_a"),
        col("item_b.count").alias("games_b"),
    )
