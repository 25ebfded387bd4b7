"""Aggregate fact tables to one row per app, or per app and day.

Facts are snapshots, so they are never summed over time. They are aggregated before being joined
to a bridge table so that frequently polled apps are not overweighted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, unix_micros

from ludomart import schemas
from ludomart.functions.times import utc_day
from ludomart.operators.dedupe import keep_last
from ludomart.operators.spreading import repartition_by_input_size

_MICROS_UPPER_BOUND = 10**18


def aggregate_player_counts(fact_player_count: DataFrame, *key: str) -> DataFrame:
    """Compute the poll count and the minimum, peak, mean and latest player count per key.

    `peak_at` is the time the peak was first reached.
    """
    # Pack count and time into one decimal ordering key. A struct key would force a sort-based
    # aggregation over the whole fact table.
    scaled_count = col("player_count").cast("decimal(19,0)") * _MICROS_UPPER_BOUND
    peak_order_key = scaled_count - unix_micros("fetched_at")
    return fact_player_count.groupBy(*key).agg(
        count("*").alias("polls"),
        F.min("player_count").alias("min_players"),
        F.max("player_count").alias("peak_players"),
        avg("player_count").alias("mean_players"),
        max_by("fetched_at", peak_order_key).alias("peak_at"),
        max_by("player_count", "fetched_at").alias("latest_players"),
    )


def daily_player_stats(fact_player_count: DataFrame) -> DataFrame:
    """Aggregate polls per app and day, the grain at which dashboards join to the date dimension."""
    key = ("appid", "date_id")
    daily_df = aggregate_player_counts(
        repartition_by_input_size(fact_player_count, *key), *key
    )
    return daily_df.withColumnRenamed("latest_players", "last_players")


def daily_peaks(fact_player_count: DataFrame) -> DataFrame:
    """Compute `peak_players` for each app and UTC day (`stat_date`) that has polls."""
    dated_df = fact_player_count.withColumn("stat_date", utc_day(col("fetched_at")))
    grouped = repartition_by_input_size(dated_df, "appid", "stat_date").groupBy(
        "appid", "stat_date"
    )
    return grouped.agg(F.max("player_count").alias("peak_players"))


def get_latest_reviews(fact_reviews: DataFrame) -> DataFrame:
    """Return the most recently fetched review totals for each app, even if they are null."""
    return keep_last(fact_reviews, ["appid"], ["fetched_at"])


def aggregate_latest_achievements(fact_achievements: DataFrame) -> DataFrame:
    """Compute the achievement count and mean completion rate from each app's latest fetch."""
    per_fetch_df = fact_achievements.groupBy("appid", "fetched_at").agg(
        count("*").alias("achievements"), avg("percent").alias("mean_percent")
    )
    return keep_last(per_fetch_df, ["appid"], ["fetched_at"])


def game_metrics(
    dim_game: DataFrame,
    fact_player_count: DataFrame,
    fact_reviews: DataFrame,
    fact_achievements: DataFrame,
) -> DataFrame:
    """Build one wide row per game. Missing facts yield zero row counts and null measures."""
    return (
        dim_game.join(
            aggregate_player_counts(fact_player_count, "appid"), "appid", "left"
        )
        .join(get_latest_reviews(fact_reviews), "appid", "left")
        .join(aggregate_latest_achievements(fact_achievements), "appid", "left")
        .select(*schemas.FACT_GAME_METRICS)
        .fillna(0, ["polls", "achievements"])
    )
