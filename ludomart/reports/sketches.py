"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    xxhash64,
)

from ludomart.functions.times import utc_day, week_start
from ludomart.operators.numbering import number_rows
from ludomart.session import materialize
from ludomart.silver.player_counts import parse_valid_polls

# A theta sketch retains the 2^14 smallest hashes. It is exact up to that cardinality, has a 0.8%
# standard error above it, and is unaffected by row order or duplicates.
THETA_PRECISION = 14
# This size keeps the quantile rank error within about 0.1%.
KLL_SIZE = 4_096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return coalesce(theta_sketch_estimate(sketch), lit(0))


def estimate_log_cardinality(player_count_log: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct apps, timestamps and polls, per week and overall.

    The raw log is scanned once and only sketches are shuffled. The overall row (period "all") is
    computed by merging the weekly sketches.
    """
    fetched_micros = unix_micros("fetched_at")
    sketch_cols = {
        "apps": col("appid"),
        "instants": fetched_micros,
        "grains": xxhash64("appid", fetched_micros),
    }
    weekly = (
        parse_valid_polls(player_count_log)
        .groupBy(week_start(utc_day(col("fetched_at"))).alias("period"))
        .agg(
            count("*").alias("valid_rows"),
            *(
                theta_sketch_agg(sketch_cols[name], THETA_PRECISION).alias(name)
                for name in sketch_cols
            ),
        )
        .withColumn("period", col("period").cast("string"))
    )
    overall = weekly.agg(
        lit("all").alias("period"),
        coalesce(F.sum("valid_rows"), lit(0)).alias("valid_rows"),
        *(theta_union_agg(name, THETA_PRECISION).alias(name) for name in sketch_cols),
    )
    return weekly.unionByName(overall).withColumns(
        {name: _estimate_distinct_count(name) for name in sketch_cols}
    )


def estimate_player_quantiles(
    game_genre: DataFrame, fact_player_count: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 player counts per genre across all polls."""
    genre_sketches = (
        fact_player_count.join(
            materialize(game_genre.dropna(subset="genre_id")), "appid"
        )
        .groupBy("genre_id")
        .agg(
            count("*").alias("polls"),
            kll_sketch_agg_bigint("player_count", KLL_SIZE).alias("sketch"),
        )
    )
    quantile_cols = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return genre_sketches.withColumns(quantile_cols).drop("sketch")


def estimate_audience_overlap(
    game_genre: DataFrame, review_texts: DataFrame
) -> DataFrame:
    """Estimate, for each genre pair, the distinct reviewers of each genre and of both.

    Each genre is aggregated to one sketch before pairing, which avoids an author-level self-join
    and generates only the pairs in the result. Pairs are partitioned by their second genre to
    distribute the work across tasks.
    """
    authors = review_texts.select("appid", "author_id").dropna()
    genre_sketches = (
        authors.join(materialize(game_genre.dropna(subset="genre_id")), "appid")
        .groupBy("genre_id")
        .agg(theta_sketch_agg("author_id", THETA_PRECISION).alias("sketch"))
    )
    indexed_sketches = materialize(number_rows(genre_sketches, ["genre_id"], "no"))
    num_partitions = int(
        indexed_sketches.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sketches_b = (
        indexed_sketches.toDF("no_b", "genre_b", "b")
        .where(col("no_b") > 1)
        .repartition(num_partitions, "no_b")
    )
    genre_pairs = sketches_b.withColumn(
        "no_a", explode(sequence(lit(1), col("no_b") - 1))
    ).join(indexed_sketches.toDF("no_a", "genre_a", "a"), "no_a")
    return genre_pairs.select(
        "genre_a",
        "genre_b",
        _estimate_distinct_count("a").alias("reviewers_a"),
        _estimate_distinct_count("b").alias("reviewers_b"),
        _estimate_distinct_count(theta_intersection("a", "b")).alias(
            "shared_reviewers"
        ),
    )
