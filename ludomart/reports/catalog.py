"""Catalog reports: releases, platforms, prices, tags and the dashboard cube."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    grouping,
    lit,
    posexplode,
    size,
    when,
    year,
)

from ludomart.functions.numbers import total, widen_to_decimal
from ludomart.gold.measures import get_latest_reviews
from ludomart.operators.medians import aggregate_with_median


def _with_release_year(dim_game: DataFrame) -> DataFrame:
    return dim_game.withColumn("release_year", year("release_date"))


def compute_genre_trends(
    dim_game: DataFrame, dim_genre: DataFrame, game_genre: DataFrame
) -> DataFrame:
    """Count releases per genre and year, with the change from the previous calendar year."""
    dated_games = _with_release_year(dim_game).dropna(subset="release_year")
    yearly_releases = (
        dated_games.join(game_genre, "appid")
        .groupBy("genre_id", "release_year")
        .agg(count("*").alias("releases"))
    )
    prev_year_window = (
        Window.partitionBy("genre_id").orderBy("release_year").rangeBetween(-1, -1)
    )
    prev_releases = coalesce(F.sum("releases").over(prev_year_window), lit(0))
    yoy_cols = {
        "previous_releases": prev_releases,
        "release_change": col("releases") - prev_releases,
    }
    return dim_genre.join(yearly_releases.withColumns(yoy_cols), "genre_id")


def compute_release_trends(dim_game: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count releases per calendar month, including months with none, and add a running total."""
    daily_releases = dim_game.groupBy(col("release_date").alias("date")).agg(
        count("*").alias("releases"), count_if("is_free").alias("free_releases")
    )
    monthly_releases = (
        dim_date.join(daily_releases, "date", "left")
        .groupBy("year", "month")
        .agg(
            total("releases").alias("releases"),
            total("free_releases").alias("free_releases"),
        )
    )
    month_window = Window.orderBy("year", "month")
    return monthly_releases.withColumn(
        "releases_to_date", F.sum("releases").over(month_window)
    )


def compute_platform_support(dim_game: DataFrame) -> DataFrame:
    """Compute the share of games on each platform per release year, ignoring null flags."""
    share_aggs = [
        avg(col(f"on_{platform}").cast("int")).alias(f"{platform}_share")
        for platform in ("windows", "mac", "linux")
    ]
    games_by_year = _with_release_year(dim_game).groupBy("release_year")
    return games_by_year.agg(count("*").alias("games"), *share_aggs)


def compute_price_trends(dim_game: DataFrame) -> DataFrame:
    """Compute the minimum, median and maximum price per release year and currency."""
    group_cols = ["release_year", "currency"]
    priced_games = (
        _with_release_year(dim_game)
        .select(*group_cols, "price_final")
        .dropna(subset="price_final")
    )
    return aggregate_with_median(
        priced_games,
        group_cols,
        "price_final",
        "median_price",
        count("*").alias("priced_games"),
        F.min("price_final").alias("min_price"),
        F.max("price_final").alias("max_price"),
    ).select(*group_cols, "priced_games", "min_price", "median_price", "max_price")


def compute_tag_reach(owner_estimates: DataFrame) -> DataFrame:
    """Compute the app count, summed owner range and median playtime per user-defined tag."""
    app_tags = owner_estimates.select(
        explode("tags").alias("tag"), "owners_low", "owners_high", "median_playtime"
    )
    return aggregate_with_median(
        app_tags,
        ["tag"],
        "median_playtime",
        "median_playtime",
        count("*").alias("apps"),
        total("owners_low").alias("owners_low"),
        total("owners_high").alias("owners_high"),
    ).select("tag", "apps", "owners_low", "owners_high", "median_playtime")


def build_catalog_cube(
    dim_game: DataFrame, game_genre: DataFrame, fact_reviews: DataFrame
) -> DataFrame:
    """Aggregate games and reviews for every combination of genre, release year and free flag.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for genre, 2 for year and 1 for the
    flag. A plain cube would double-count multi-genre games in the all-genre totals. Instead, each
    game is exploded to one row per genre plus one row at level 4, and only the year and the flag
    are cubed.
    """
    review_count = when(
        col("total_reviews") > 0, widen_to_decimal(col("total_reviews"))
    )
    games = _with_release_year(dim_game).join(
        get_latest_reviews(fact_reviews), "appid", "left"
    )
    genres_by_game = game_genre.groupBy("appid").agg(
        collect_list("genre_id").alias("genres")
    )
    null_genre = array(lit(None).cast("string"))
    genre_ids = when(size("genres") > 0, col("genres")).otherwise(null_genre)
    exploded_genres = posexplode(concat(null_genre, genre_ids)).alias(
        "entry", "genre_id"
    )
    preaggregated = (
        games.join(genres_by_game, "appid", "left")
        .select(
            "release_year", "is_free", review_count.alias("reviews"), exploded_genres
        )
        .withColumn("level", when(col("entry") == 0, 4).otherwise(0))
        .groupBy("level", "genre_id", "release_year", "is_free")
        .agg(count("*").alias("games"), F.sum("reviews").alias("reviews"))
    )
    base_cols = ["level", "genre_id"]
    year_col = "release_year"
    free_col = "is_free"
    rollup_level = col("level") + 2 * grouping(year_col) + grouping(free_col)
    grouping_sets = [
        [*base_cols, year_col, free_col],
        [*base_cols, year_col],
        [*base_cols, free_col],
        base_cols,
    ]
    return (
        preaggregated.groupingSets(grouping_sets, *base_cols, year_col, free_col)
        .agg(
            rollup_level.alias("rollup_level"),
            total("games").alias("games"),
            total("reviews").alias("total_reviews"),
        )
        .select(
            "rollup_level", "genre_id", year_col, free_col, "games", "total_reviews"
        )
    )
