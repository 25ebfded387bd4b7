"""Time series reports on player counts.

Polls are first aggregated to one row per app and day. This bounds each app's window partition by
the number of calendar days, regardless of polling frequency.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    get,
    lag,
    lead,
    lit,
    shiftright,
    size,
    sort_array,
    unix_date,
)

from ludomart.functions.times import explode_date_range, hours_between, utc_day
from ludomart.gold.measures import daily_peaks
from ludomart.session import materialize


def forward_fill_daily_players(
    dim_game: DataFrame, fact_player_count: DataFrame
) -> DataFrame:
    """Return a continuous daily series for every game over the fact table's full date range.

    Days without polls are forward-filled with the last known peak, whose age is in `days_stale`.
    Each polled day is expanded up to the next one, which avoids a cross join with a calendar.
    """
    peaks_df = materialize(daily_peaks(fact_player_count))
    date_bounds = peaks_df.agg(F.min("stat_date"), F.max("stat_date")).first()
    first_day, last_day = (lit(day).cast("date") for day in date_bounds)
    games_df = dim_game.select("appid")
    # A placeholder row with a null date covers the period before a game's first poll.
    observations_df = games_df.join(peaks_df, "appid").unionByName(
        games_df, allowMissingColumns=True
    )
    observations_df = observations_df.withColumnRenamed("stat_date", "polled_on")
    next_poll = lead("polled_on").over(Window.partitionBy("appid").orderBy("polled_on"))
    daily_df = observations_df.withColumn(
        "until", coalesce(date_sub(next_poll, 1), last_day)
    ).withColumn(
        "stat_date", explode_date_range(coalesce("polled_on", first_day), col("until"))
    )
    rolling_7d_window = (
        Window.partitionBy("appid").orderBy("stat_date").rowsBetween(-6, 0)
    )
    return daily_df.select(
        "appid",
        "stat_date",
        "peak_players",
        datediff("stat_date", "polled_on").alias("days_stale"),
        avg("peak_players").over(rolling_7d_window).alias("mean_7d"),
    )


def detect_player_spikes(
    fact_player_count: DataFrame,
    factor: float = 3,
    min_players: int = 20,
    min_days: int = 4,
) -> DataFrame:
    """Return the days whose peak is at least `factor` times the median peak of the prior 7 days."""
    app_window = Window.partitionBy("appid").orderBy(unix_date("stat_date"))
    prior_peaks = collect_list("peak_players").over(app_window.rangeBetween(-7, -1))
    daily_df = daily_peaks(fact_player_count).withColumn(
        "before", sort_array(prior_peaks)
    )
    day_count = size("before")
    median_low, median_high = (
        get("before", shiftright(n, 1)).cast("double")
        for n in (day_count - 1, day_count)
    )
    baseline_df = daily_df.withColumns(
        {"baseline": (median_low + median_high) / 2, "baseline_days": day_count}
    )
    return baseline_df.drop("before").where(
        (col("baseline_days") >= min_days)
        & (col("peak_players") >= min_players)
        & (col("peak_players") >= factor * col("baseline"))
    )


def find_collection_gaps(
    fact_player_count: DataFrame, max_hours: float = 36
) -> DataFrame:
    """Return the pairs of consecutive polls of an app that are more than `max_hours` apart.

    A gap of a day or more always runs from one day's last poll to a later day's first.
    """
    if max_hours < 24:
        raise ValueError(
            "Gaps are only found between days; max_hours must be at least 24"
        )
    daily_df = fact_player_count.groupBy("appid", utc_day(col("fetched_at"))).agg(
        F.min("fetched_at").alias("gap_end"), F.max("fetched_at").alias("last_poll")
    )
    gap_start = lag("last_poll").over(Window.partitionBy("appid").orderBy("gap_end"))
    return (
        daily_df.select("appid", gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_hours", hours_between(col("gap_start"), col("gap_end")))
        .where(col("gap_hours") > max_hours)
    )
