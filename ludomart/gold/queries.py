"""Gold jobs. Each builds its table in a temporary warehouse and returns the stored result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ludomart.gold import measures
from ludomart.gold.load import load_gold, select_gold_steps
from ludomart.plans.tables import REPORTING_DAY, open_featured, open_raw, open_tables
from ludomart.silver.load import build_silver_table
from ludomart.sources.warehouse import Warehouse


def _build_gold_table(
    spark: SparkSession, data_dir: str, table_name: str, today: date = REPORTING_DAY
) -> DataFrame:
    warehouse = Warehouse(spark)
    [step] = select_gold_steps(today, [table_name])
    build_silver_table(open_raw(spark, data_dir), warehouse, step.source)
    load_gold(warehouse, today, [table_name])
    return warehouse[table_name]


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the game dimension with the scalar attributes of each game."""
    return _build_gold_table(spark, data_dir, "dim_game")


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre dimension, using the most frequent localized label for each id."""
    return _build_gold_table(spark, data_dir, "dim_genre")


def game_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between games and genres."""
    return _build_gold_table(spark, data_dir, "game_genre")


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category (store feature) dimension, using each id's most frequent localized label."""
    return _build_gold_table(spark, data_dir, "dim_category")


def game_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between games and categories (store features)."""
    return _build_gold_table(spark, data_dir, "game_category")


def dim_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the developer dimension, with surrogate keys 1 to N in name order."""
    return _build_gold_table(spark, data_dir, "dim_developer")


def game_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between games and developers."""
    return _build_gold_table(spark, data_dir, "game_developer")


def dim_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the publisher dimension, with surrogate keys 1 to N in name order."""
    return _build_gold_table(spark, data_dir, "dim_publisher")


def game_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between games and publishers."""
    return _build_gold_table(spark, data_dir, "game_publisher")


def dim_date(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Build the date dimension from the earliest release date through today."""
    return _build_gold_table(spark, data_dir, "dim_date", today)


def fact_player_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of cleaned player count polls with date keys."""
    return _build_gold_table(spark, data_dir, "fact_player_count")


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of the latest snapshot's review totals with date keys."""
    return _build_gold_table(spark, data_dir, "fact_reviews")


def fact_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of cleaned achievement completion rates with date keys."""
    return _build_gold_table(spark, data_dir, "fact_achievements")


def fact_game_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per game with its player, review and achievement measures."""
    tables = open_tables(spark, data_dir)
    metrics_df = measures.game_metrics(
        tables["dim_game"],
        tables["fact_player_count"],
        tables["fact_reviews"],
        tables["fact_achievements"],
    )
    return Warehouse(spark).store("fact_game_metrics", metrics_df)


def daily_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up player count polls to one row per app and day."""
    daily_df = measures.daily_player_stats(
        open_tables(spark, data_dir)["fact_player_count"]
    )
    return Warehouse(spark).store("daily_player_stats", daily_df)


def fact_featured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of featured page placements with position, time, price and discount."""
    return Warehouse(spark).store("fact_featured", open_featured(spark, data_dir))
