"""Data mining jobs that run on a warehouse or an export."""

from pyspark.sql import DataFrame, SparkSession

from ludomart.mining import bundles, lookalikes, studios
from ludomart.plans.tables import open_raw, open_tables
from ludomart.silver.owners import clean_owner_estimates


def studio_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group developers and publishers into connected components linked by shared games."""
    return studios.find_studio_components(open_tables(spark, data_dir)["games"])


def studio_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each developer and publisher in the graph of shared games."""
    return studios.compute_studio_pagerank(open_tables(spark, data_dir)["games"])


def developer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of developer names that are likely spelling variants of the same company."""
    return lookalikes.find_developer_name_variants(
        open_tables(spark, data_dir)["games"]
    )


def similar_games_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of apps with near-identical user tags, such as close competitors or sequels."""
    estimates = clean_owner_estimates(open_raw(spark, data_dir).owners.latest())
    return lookalikes.find_similar_games(estimates)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of store categories that co-occur in at least 2% of games."""
    return bundles.find_frequent_category_sets(
        open_tables(spark, data_dir)["game_category"]
    )
