"""Reports on the store's featured games and discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr, when

from ludomart.functions.times import utc_day, week_start


def summarize_featured_genres(
    fact_featured: DataFrame, dim_genre: DataFrame, game_genre: DataFrame
) -> DataFrame:
    """Aggregate featured appearances and discounts per week, section and genre.

    `sightings` counts appearances: one per app, section and page snapshot. An appearance counts in
    full toward each of the app's genres, so shares can sum to more than 1. Apps without a genre
    are grouped under a null `genre_id`.
    """
    discount = col("discount")
    appearances = fact_featured.groupBy(
        week_start(utc_day(col("extracted_at"))).alias("week_start"),
        *("section", "minute_key", "appid"),
    ).agg(F.max("discount_percent").alias("discount"))
    section_totals = (
        appearances.groupBy("week_start", "section")
        .count()
        .toDF("week", "shelf", "total")
    )
    genre_stats = (
        appearances.join(game_genre.dropna(subset="genre_id"), "appid", "left")
        .groupBy("week_start", "section", "genre_id")
        .agg(
            count("*").alias("sightings"),
            count_distinct("appid").alias("apps"),
            count_if(discount > 0).alias("discounted"),
            avg(when(discount > 0, discount)).alias("mean_discount"),
        )
    )
    return (
        genre_stats.join(
            section_totals, expr("week_start <=> week AND section = shelf")
        )
        .join(dim_genre, "genre_id", "left")
        .select(
            *("week_start", "section", "genre_id", "genre_name", "sightings", "apps"),
            (col("sightings") / col("total")).alias("share"),
            *("discounted", "mean_discount"),
        )
    )
