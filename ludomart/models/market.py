"""Owner count estimation and market segmentation for games."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expm1,
    greatest,
    isnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from ludomart.functions.numbers import clip
from ludomart.gold.measures import get_latest_reviews, aggregate_player_counts
from ludomart.models.features import is_held_out
from ludomart.session import checkpoint, materialize, run_concurrently

SEGMENT_FEATURES = ("audience", "burst", "attention")
_POINTS_PER_TASK = 50_000

# Linear spline knots for the owner model, on the ln(1 + x) scale.
_SPLINE_KNOTS = (1.5, 3.0, 4.5)


def _safe_log1p(name: str) -> Column:
    """Return ln(1 + x), treating a null or negative x as 0."""
    return log1p(greatest(name, lit(0)))


def estimate_owners(
    dim_game: DataFrame,
    fact_player_count: DataFrame,
    fact_reviews: DataFrame,
    owner_estimates: DataFrame,
) -> DataFrame:
    """Return `predicted_owners` for each game, trained on the games with an external estimate.

    The model is a ridge regression on a log scale, solved in one pass regardless of row order.
    The estimates have a floor, so the main features get linear spline terms that let their slope
    change at each knot, and predictions are clipped to the range of the training labels.
    """
    numeric_cols = ["mean_players", "peak_players", "total_reviews", "price_final"]
    spline_terms = [
        greatest(_safe_log1p(name) - knot, lit(0))
        for name in ("mean_players", "total_reviews")
        for knot in _SPLINE_KNOTS
    ]
    flags = [isnull("polls"), isnull("total_reviews"), col("is_free").eqNullSafe(True)]
    features = array(
        *map(_safe_log1p, numeric_cols),
        *spline_terms,
        *(flag.cast("double") for flag in flags),
    )
    games = materialize(
        dim_game.join(
            aggregate_player_counts(fact_player_count, "appid"), "appid", "left"
        )
        .join(get_latest_reviews(fact_reviews), "appid", "left")
        .join(owner_estimates, "appid", "left")
        .select(
            "appid",
            is_held_out("appid").alias("held_out"),
            "owners_mid",
            features.alias("x"),
        )
    ).withColumns({"features": array_to_vector(col("x")), "label": log1p("owners_mid")})
    train_df = games.where(~col("held_out") & col("owners_mid").isNotNull())
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predictions = games.withColumn("prediction", lit(min_label or 0.0))
    else:
        model = LinearRegression(solver="normal", regParam=0.02).fit(train_df)
        predictions = model.transform(games)
    owners = expm1(clip(col("prediction"), lit(min_label), lit(max_label)))
    return predictions.select(
        "appid", "held_out", "owners_mid", owners.alias("predicted_owners")
    )


def _standardize_features(games: DataFrame) -> Column:
    """Return the segment features as a vector of z-scores. Constant features become 0."""
    moments = games.agg(
        *(struct(avg(n), stddev_pop(n)) for n in SEGMENT_FEATURES)
    ).first()
    scaled = [
        (
            lit(0.0)
            if math.isclose(stddev, 0, abs_tol=1e-12)
            else (col(name) - mean) / stddev
        )
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, moments, strict=True)
    ]
    return array_to_vector(array(*scaled))


def segment_games(
    dim_game: DataFrame,
    fact_player_count: DataFrame,
    fact_reviews: DataFrame,
    num_segments: int = 6,
    num_runs: int = 4,
) -> DataFrame:
    """Cluster polled games into `num_segments` segments by audience, burstiness and review volume.

    k-means can converge to a poor local optimum, so the best of `num_runs` initializations is kept.
    Segments are numbered in ascending order of audience. With at most `num_segments` distinct
    feature vectors, each becomes its own segment.
    """
    audience = log1p("mean_players")
    games = materialize(
        dim_game.join(aggregate_player_counts(fact_player_count, "appid"), "appid")
        .join(get_latest_reviews(fact_reviews), "appid", "left")
        .select(
            "appid",
            audience.alias("audience"),
            (log1p("peak_players") - audience).alias("burst"),
            _safe_log1p("total_reviews").alias("attention"),
        )
    )
    distinct_points = games.select(*SEGMENT_FEATURES).distinct().take(num_segments + 1)
    if len(distinct_points) <= num_segments:
        sorted_points = lit(sorted(map(list, distinct_points))).cast(
            "array<array<double>>"
        )
        segment = array_position(sorted_points, array(*SEGMENT_FEATURES)) - 1
        return games.withColumn("segment", segment.cast("int"))
    # k-means initialization depends on partitioning and row order, so pin both for reproducibility.
    num_partitions = math.ceil(games.count() / _POINTS_PER_TASK)
    partitioned_df = checkpoint(
        games.repartition(num_partitions, "appid").sortWithinPartitions("appid")
    )
    points = partitioned_df.withColumn("features", _standardize_features(games))
    fit_jobs = [
        partial(KMeans(k=num_segments, seed=seed, tol=0.01).fit, points)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(games.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment = lit([sorted(centroids).index(centroid) for centroid in centroids])[
        col("prediction")
    ]
    return best_model.transform(points).select(*games.columns, segment.alias("segment"))
