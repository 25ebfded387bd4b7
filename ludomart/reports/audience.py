"""Reports on player counts by game and genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    last,
    lit,
    min_by,
    rank,
    struct,
    unix_date,
    when,
)

from ludomart.functions.numbers import safe_ratio, total
from ludomart.functions.times import utc_day, week_start
from ludomart.gold.measures import get_latest_reviews, aggregate_player_counts
from ludomart.operators.ranking import top_n


def rank_top_games(
    dim_game: DataFrame,
    fact_player_count: DataFrame,
    fact_reviews: DataFrame,
    limit: int = 100,
) -> DataFrame:
    """Return the top games by peak concurrent players, with their latest review metrics."""
    polled_games_df = dim_game.join(
        aggregate_player_counts(fact_player_count, "appid"), "appid"
    )
    games_df = polled_games_df.join(
        get_latest_reviews(fact_reviews), "appid", "left"
    ).select(
        "appid",
        "name",
        "peak_players",
        "peak_at",
        "latest_players",
        "total_reviews",
        "positive_ratio",
    )
    return top_n(games_df, [desc("peak_players"), "appid"], limit)


def rank_genres_by_players(
    dim_genre: DataFrame, game_genre: DataFrame, fact_player_count: DataFrame
) -> DataFrame:
    """Rank genres by the sum of their games' latest player counts."""
    genre_totals_df = (
        game_genre.join(aggregate_player_counts(fact_player_count, "appid"), "appid")
        .groupBy("genre_id")
        .agg(
            count("*").alias("tracked_games"),
            total("latest_players").alias("current_players"),
        )
    )
    # A null total means the sum overflowed 64 bits, so it ranks first.
    rank_window = Window.orderBy(desc_nulls_first("current_players"))
    return dim_genre.join(genre_totals_df, "genre_id").withColumn(
        "players_rank", rank().over(rank_window)
    )


def compute_genre_weekly_players(
    game_genre: DataFrame, fact_player_count: DataFrame
) -> DataFrame:
    """Sum games' weekly peaks per genre and week, with the top game and week-over-week growth."""
    week = week_start(utc_day(col("fetched_at"))).alias("week_start")
    peaks_df = fact_player_count.groupBy("appid", week).agg(
        F.max("player_count").alias("peak")
    )
    weekly_df = (
        peaks_df.join(game_genre.dropna(subset="genre_id"), "appid")
        .groupBy("genre_id", "week_start")
        .agg(
            count("*").alias("games"),
            total("peak").alias("players"),
            min_by("appid", struct(-col("peak"), "appid")).alias("top_appid"),
        )
    )
    genre_window = Window.partitionBy("genre_id").orderBy(unix_date("week_start"))
    prior_week_players = F.max("players").over(genre_window.rangeBetween(-7, -7))
    return weekly_df.withColumn(
        "growth", safe_ratio(col("players"), prior_week_players)
    )


def compute_discount_lift(
    game_pages: DataFrame, fact_player_count: DataFrame
) -> DataFrame:
    """Compare each game's mean player count while discounted with its mean at full price.

    Each poll takes the discount from the game's latest snapshot on or before its day. This as-of
    join aggregates polls per day, unions them with the snapshots and forward-fills the discount,
    which avoids joining each poll to every snapshot.
    """
    prices_df = game_pages.select(
        col("source_appid").alias("appid"),
        col("snapshot_date").alias("day"),
        # Use -1 for an unknown discount so the previous one is not forward-filled past it.
        coalesce("price_overview.discount_percent", lit(-1)).alias("discount"),
    )
    daily_df = fact_player_count.groupBy(
        "appid", utc_day(col("fetched_at")).alias("day")
    ).agg(
        count("*").alias("polls"),
        F.sum(col("player_count").cast("double")).alias("players"),
    )
    as_of_window = Window.partitionBy("appid").orderBy("day", asc_nulls_first("polls"))
    timeline_df = prices_df.unionByName(daily_df, allowMissingColumns=True).withColumn(
        "discount", last("discount", ignorenulls=True).over(as_of_window)
    )
    segments = {"discounted": col("discount") > 0, "regular": col("discount") == 0}
    poll_counts = {
        segment: F.sum(when(condition, col("polls")))
        for segment, condition in segments.items()
    }
    player_sums = {
        segment: F.sum(when(condition, col("players")))
        for segment, condition in segments.items()
    }
    games_df = timeline_df.groupBy("appid").agg(
        *(poll_counts[segment].alias(f"{segment}_polls") for segment in segments),
        *(
            safe_ratio(player_sums[segment], poll_counts[segment]).alias(
                f"{segment}_mean"
            )
            for segment in segments
        ),
    )
    return games_df.dropna().withColumn(
        "lift", safe_ratio(col("discounted_mean"), col("regular_mean"))
    )
