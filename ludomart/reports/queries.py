"""Entry points that run reports against a warehouse or an export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ludomart.plans.tables import REPORTING_DAY, open_featured, open_raw, open_tables
from ludomart.reports import (
    achievements,
    activity,
    audience,
    catalog,
    ratings,
    sketches,
)
from ludomart.reports.promotions import summarize_featured_genres
from ludomart.silver.games import get_latest_game_pages
from ludomart.silver.owners import clean_owner_estimates
from ludomart.silver.reviews import review_texts


def report_top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 games by peak concurrent players."""
    tables = open_tables(spark, data_dir)
    return audience.rank_top_games(
        tables["dim_game"], tables["fact_player_count"], tables["fact_reviews"]
    )


def report_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by current player count."""
    tables = open_tables(spark, data_dir)
    return audience.rank_genres_by_players(
        tables["dim_genre"], tables["game_genre"], tables["fact_player_count"]
    )


def report_featured_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly genre shares and discounts for each section of the featured page."""
    tables = open_tables(spark, data_dir)
    fact_featured = open_featured(spark, data_dir)
    return summarize_featured_genres(
        fact_featured, tables["dim_genre"], tables["game_genre"]
    )


def report_genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare genres by game count, review volume and pooled positive ratio."""
    tables = open_tables(spark, data_dir)
    return ratings.compute_review_performance(
        tables["dim_genre"], tables["game_genre"], tables["fact_reviews"], "genre_id"
    )


def report_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare store categories by game count, review volume and pooled positive ratio."""
    tables = open_tables(spark, data_dir)
    return ratings.compute_review_performance(
        tables["dim_category"],
        tables["game_category"],
        tables["fact_reviews"],
        "category_id",
    )


def report_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release counts per genre and year, with the year-over-year change."""
    tables = open_tables(spark, data_dir)
    return catalog.compute_genre_trends(
        tables["dim_game"], tables["dim_genre"], tables["game_genre"]
    )


def report_top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 publishers by total review count."""
    tables = open_tables(spark, data_dir)
    return ratings.rank_top_companies(
        tables["dim_publisher"],
        tables["game_publisher"],
        tables["fact_reviews"],
        "publisher_id",
    )


def report_top_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 developers by total review count."""
    tables = open_tables(spark, data_dir)
    return ratings.rank_top_companies(
        tables["dim_developer"],
        tables["game_developer"],
        tables["fact_reviews"],
        "developer_id",
    )


def report_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app counts and review totals per review score."""
    return ratings.summarize_reviews(open_tables(spark, data_dir)["fact_reviews"])


def report_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and median of current prices per release year and currency."""
    return catalog.compute_price_trends(open_tables(spark, data_dir)["dim_game"])


def report_release_trends(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return monthly release counts, including months with none, and a running total."""
    tables = open_tables(spark, data_dir, today)
    return catalog.compute_release_trends(tables["dim_game"], tables["dim_date"])


def report_platform_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each year's releases that run on Windows, macOS and Linux."""
    return catalog.compute_platform_support(open_tables(spark, data_dir)["dim_game"])


def genre_best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-rated games per genre, adjusting for small review counts."""
    tables = open_tables(spark, data_dir)
    return ratings.rank_best_rated_by_genre(
        tables["dim_game"], tables["game_genre"], tables["fact_reviews"]
    )


def genre_weekly_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly player counts and the top game for each genre."""
    tables = open_tables(spark, data_dir)
    return audience.compute_genre_weekly_players(
        tables["game_genre"], tables["fact_player_count"]
    )


def discount_player_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's player counts during discounts with those at full price."""
    pages = get_latest_game_pages(open_raw(spark, data_dir).details.read())
    return audience.compute_discount_lift(
        pages, open_tables(spark, data_dir)["fact_player_count"]
    )


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game and review totals for every combination of genre, release year and free flag."""
    tables = open_tables(spark, data_dir)
    return catalog.build_catalog_cube(
        tables["dim_game"], tables["game_genre"], tables["fact_reviews"]
    )


def tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated owners and median playtime per user-defined tag."""
    return catalog.compute_tag_reach(
        clean_owner_estimates(open_raw(spark, data_dir).owners.latest())
    )


def daily_players_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled daily player counts per game, with a seven-day moving average."""
    tables = open_tables(spark, data_dir)
    return activity.forward_fill_daily_players(
        tables["dim_game"], tables["fact_player_count"]
    )


def player_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when an app had at least three times its prior week's player count."""
    return activity.detect_player_spikes(
        open_tables(spark, data_dir)["fact_player_count"]
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's polling gaps longer than 36 hours."""
    return activity.find_collection_gaps(
        open_tables(spark, data_dir)["fact_player_count"]
    )


def achievement_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return achievement difficulty statistics and the rarest achievement for each app."""
    return achievements.compute_achievement_difficulty(
        open_tables(spark, data_dir)["fact_achievements"]
    )


def achievement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each achievement's completion rate across collection runs."""
    return achievements.drift(open_tables(spark, data_dir)["fact_achievements"])


def approx_log_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct apps, timestamps and polls in the raw player log, weekly and overall."""
    return sketches.estimate_log_cardinality(
        open_raw(spark, data_dir).player_counts.read()
    )


def approx_player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 player counts per genre across all polls."""
    tables = open_tables(spark, data_dir)
    return sketches.estimate_player_quantiles(
        tables["game_genre"], tables["fact_player_count"]
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reviewers shared by each pair of genres."""
    reviews = review_texts(open_raw(spark, data_dir).reviews.read())
    return sketches.estimate_audience_overlap(
        open_tables(spark, data_dir)["game_genre"], reviews
    )
