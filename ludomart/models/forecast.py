"""Forecast daily peak player counts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, expm1, greatest, lit, log1p

from ludomart.functions.times import explode_date_range
from ludomart.gold.measures import daily_peaks
from ludomart.session import materialize

# Half-life of an observation's weight in the exponentially weighted mean of an app's level.
HALF_LIFE_DAYS = 3


def _estimate_weekday_effect(history: DataFrame) -> Column:
    """Return the weekday effect for `stat_date`: the pooled mean deviation from per-app means."""
    deviation = col("log_peak") - avg("log_peak").over(Window.partitionBy("appid"))
    by_weekday = history.withColumn("above_mean", deviation).groupBy(
        F.weekday("stat_date")
    )
    effects = dict(by_weekday.avg("above_mean").collect())
    return lit([effects.get(weekday, 0.0) for weekday in range(7)])[
        F.weekday("stat_date")
    ]


def forecast_daily_peaks(
    fact_player_count: DataFrame, origin: date, days: int = 7
) -> DataFrame:
    """Forecast each app's daily peak for the `days` after `origin`, with actuals where available.

    The log peak is modeled as a per-app level plus a weekday effect shared by all apps. The level
    is an exponentially weighted mean, so every app is fitted by the same few aggregations. Data
    after `origin` is excluded from training.
    """
    peaks = materialize(daily_peaks(fact_player_count))
    history = peaks.where(col("stat_date") <= origin).withColumn(
        "log_peak", log1p("peak_players")
    )
    weekday_effect = _estimate_weekday_effect(history)
    age_days = datediff(
        F.max("stat_date").over(Window.partitionBy("appid")), "stat_date"
    )
    level = F.sum(col("weight") * (col("log_peak") - weekday_effect)) / F.sum("weight")
    forecast_dates = explode_date_range(
        lit(origin + timedelta(days=1)), lit(origin + timedelta(days=days))
    )
    return (
        history.withColumn("weight", F.pow(0.5, age_days / HALF_LIFE_DAYS))
        .groupBy("appid")
        .agg(level.alias("level"))
        .withColumn("stat_date", forecast_dates)
        .join(peaks.where(col("stat_date") > origin), ["appid", "stat_date"], "left")
        .select(
            "appid",
            col("stat_date").alias("forecast_date"),
            expm1(greatest(col("level") + weekday_effect, lit(0))).alias(
                "predicted_peak"
            ),
            col("peak_players").alias("actual_peak"),
        )
    )
