"""Model training and scoring jobs that run on a warehouse or an export."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ludomart.models import forecast, market, recommend, texts
from ludomart.plans.tables import REPORTING_DAY, open_raw, open_tables
from ludomart.silver.owners import clean_owner_estimates
from ludomart.silver.reviews import review_texts

# Forecast the last full week before the reporting day, so actuals are available for evaluation.
BACKTEST_ORIGIN = REPORTING_DAY - timedelta(days=8)


def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from its text the probability that each review recommends its game."""
    return texts.predict_review_sentiment(
        review_texts(open_raw(spark, data_dir).reviews.read())
    )


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each game from its store description."""
    tables = open_tables(spark, data_dir)
    return texts.suggest_genres(tables["dim_game"], tables["game_genre"])


def forecast_daily_players(
    spark: SparkSession, data_dir: str, origin: date = BACKTEST_ORIGIN
) -> DataFrame:
    """Return each app's predicted and actual daily peaks for the week after `origin`."""
    return forecast.forecast_daily_peaks(
        open_tables(spark, data_dir)["fact_player_count"], origin
    )


def estimate_owners_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's owner count from player and review metrics."""
    tables = open_tables(spark, data_dir)
    estimates = clean_owner_estimates(open_raw(spark, data_dir).owners.latest())
    return market.estimate_owners(
        tables["dim_game"],
        tables["fact_player_count"],
        tables["fact_reviews"],
        estimates,
    )


def segment_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster games into six market segments by audience size, burstiness and review volume."""
    tables = open_tables(spark, data_dir)
    return market.segment_games(
        tables["dim_game"], tables["fact_player_count"], tables["fact_reviews"]
    )


def recommend_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten games to each review author using collaborative filtering on review votes."""
    reviews = review_texts(open_raw(spark, data_dir).reviews.read())
    return recommend.recommend_games(open_tables(spark, data_dir)["games"], reviews)
