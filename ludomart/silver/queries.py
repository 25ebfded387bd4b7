"""Silver jobs. Each writes its table to a temporary warehouse and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from ludomart.plans.tables import open_raw
from ludomart.silver import owners, reviews
from ludomart.silver.load import build_silver_table
from ludomart.sources.warehouse import Warehouse


def _build_and_read_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    warehouse = Warehouse(spark)
    build_silver_table(open_raw(spark, data_dir), warehouse, table_name)
    return warehouse[table_name]


def silver_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened, typed row per game from the latest store-page snapshot."""
    return _build_and_read_table(spark, data_dir, "games")


def silver_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid player count per app and poll from the full log."""
    return _build_and_read_table(spark, data_dir, "player_counts")


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime review totals and the positive ratio from the latest review snapshot."""
    return _build_and_read_table(spark, data_dir, "reviews")


def silver_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one completion rate (0 to 100) per app, achievement and run from the full log."""
    return _build_and_read_table(spark, data_dir, "achievements")


def silver_owner_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric owner ranges and playtime per app from the latest estimates snapshot."""
    estimates_df = owners.clean_owner_estimates(
        open_raw(spark, data_dir).owners.latest()
    )
    return Warehouse(spark).store("owner_estimates", estimates_df)


def review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review sampled in any snapshot."""
    texts_df = reviews.review_texts(open_raw(spark, data_dir).reviews.read())
    return Warehouse(spark).store("review_texts", texts_df)
