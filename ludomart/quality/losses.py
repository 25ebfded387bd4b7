"""Account for data that never reaches silver: rejected rows, bad responses, interrupted runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from ludomart import schemas
from ludomart.bronze.load import get_stored_apps
from ludomart.bronze.responses import with_outcome
from ludomart.functions.numbers import safe_ratio
from ludomart.session import materialize
from ludomart.silver.achievements import ACHIEVEMENT_KEY, parse_achievements
from ludomart.silver.player_counts import POLL_KEY, parse_polls


def _find_rejected_rows(
    log_name: str,
    log_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> DataFrame:
    """Return the invalid and superseded rows of a log. Only duplicate keys are joined back."""
    parsed_df = parse(log_df.withColumn("raw", struct(*log_df.columns)))
    duplicate_keys_df = (
        parsed_df.where(col("fault").isNull())
        .groupBy(*key)
        .agg(F.max("ingest_seq").alias("winner"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    is_superseded = col("fault").isNull() & (col("ingest_seq") < col("winner"))
    rejected_df = parsed_df.join(
        materialize(duplicate_keys_df), list(key), "left"
    ).where(col("fault").isNotNull() | is_superseded)
    quarantine_cols = {
        "log_name": lit(log_name),
        "reason": coalesce("fault", lit("superseded")),
        "superseded_by": when(is_superseded, col("winner")),
        "raw_row": to_json("raw"),
    }
    return rejected_df.withColumns(quarantine_cols).select(*schemas.QUARANTINE)


def find_quarantined_rows(
    player_count_log: DataFrame, achievement_log: DataFrame
) -> DataFrame:
    """Return every log row that silver drops, with the reason and its raw values as JSON."""
    return _find_rejected_rows(
        "player_counts", player_count_log, parse_polls, POLL_KEY
    ).unionByName(
        _find_rejected_rows(
            "achievements", achievement_log, parse_achievements, ACHIEVEMENT_KEY
        )
    )


def compute_snapshot_completeness(snapshots_df: DataFrame) -> DataFrame:
    """Count each snapshot's apps and how many of the previous snapshot's apps are missing from it.

    Silver reads only the latest snapshot, so apps that an interrupted run did not reach are
    silently dropped from the warehouse.
    """
    snapshot_apps_df = get_stored_apps(snapshots_df).dropna().distinct()
    previous_seen_date = lag("snapshot_date").over(
        Window.partitionBy("appid").orderBy("snapshot_date")
    )
    daily_df = (
        snapshot_apps_df.withColumn("seen_before", previous_seen_date)
        .groupBy("snapshot_date", "seen_before")
        .count()
        .groupBy("snapshot_date")
        .agg(
            F.sum("count").alias("apps"),
            F.max("seen_before").alias("closest_day"),
            max_by("count", "seen_before").alias("from_closest_day"),
        )
    )
    snapshot_window = Window.orderBy("snapshot_date")
    previous_apps = lag("apps").over(snapshot_window)
    overlaps_previous = col("closest_day") == lag("snapshot_date").over(snapshot_window)
    retained_apps = when(overlaps_previous, col("from_closest_day")).otherwise(0)
    return daily_df.select(
        "snapshot_date",
        "apps",
        (previous_apps - retained_apps).alias("missing_apps"),
        safe_ratio(retained_apps, previous_apps).alias("completeness"),
    )


def summarize_response_outcomes(responses_df: DataFrame) -> DataFrame:
    """Count responses and distinct apps per source and outcome, with the share of source responses."""
    counts_df = (
        with_outcome(responses_df)
        .groupBy("source", "outcome")
        .agg(count("*").alias("responses"), count_distinct("appid").alias("apps"))
    )
    source_total = F.sum("responses").over(Window.partitionBy("source"))
    return counts_df.withColumn("share", col("responses") / source_total)
