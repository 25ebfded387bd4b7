"""Reports on achievement difficulty and completion rate drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from ludomart.operators.medians import aggregate_with_median
from ludomart.operators.series import summarize_deltas
from ludomart.session import materialize


def compute_achievement_difficulty(
    fact_achievements: DataFrame, rare_threshold: float = 5
) -> DataFrame:
    """Return the median completion rate, rare count and rarest achievement in each app's latest run."""
    run_key = ["appid", "fetched_at"]
    latest_runs_df = fact_achievements.groupBy("appid").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    latest_df = fact_achievements.join(
        materialize(latest_runs_df), run_key, "left_semi"
    )
    return aggregate_with_median(
        latest_df.select(*run_key, "achievement_name", "percent"),
        run_key,
        "percent",
        "median_percent",
        count("*").alias("achievements"),
        count_if(col("percent") < rare_threshold).alias("rare_achievements"),
        F.min(struct("percent", "achievement_name")).alias("rarest"),
    ).select(
        *run_key,
        "achievements",
        "median_percent",
        "rare_achievements",
        col("rarest.achievement_name").alias("rarest_name"),
        col("rarest.percent").alias("rarest_percent"),
    )


def drift(fact_achievements: DataFrame) -> DataFrame:
    """Return the first and last rate and largest single change per achievement seen at least twice."""
    key = ["appid", "achievement_name"]
    deltas_df = summarize_deltas(fact_achievements, key, "fetched_at", "percent")
    return deltas_df.where(col("observations") > 1).select(
        *key,
        "observations",
        col("first").alias("first_percent"),
        col("last").alias("last_percent"),
        (col("last") - col("first")).alias("drift"),
        "largest_step",
    )
