"""Change detection between consecutive snapshots, top lists and featured pages."""

from collections.abc import Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    inline,
    lag,
    lit,
    row_number,
    stack,
    when,
)

from ludomart import schemas
from ludomart.bronze.decode import decode_top_lists, filter_valid_top_lists
from ludomart.bronze.targets import filter_named_apps
from ludomart.functions.documents import mark_json, get_member, members
from ludomart.functions.numbers import safe_ratio
from ludomart.functions.times import utc_day
from ludomart.gold.star import to_fact_table
from ludomart.operators.dedupe import keep_last, get_valid_rows
from ludomart.operators.numbering import number_rows
from ludomart.operators.shaping import create_literal_df
from ludomart.silver.reviews import tally_reviews


def catalog_changes(catalog_df: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return the apps added, removed or renamed between consecutive `snapshot_dates`.

    Each row is emitted twice, as the new value for its own snapshot and the old value for the next,
    so a single aggregation compares all snapshots without a self-join.
    """
    date_pairs_df = create_literal_df(
        catalog_df.sparkSession,
        zip_longest(snapshot_dates, snapshot_dates[1:]),
        {"snapshot_date": "date", "next": "date"},
    )
    null_name = lit(None).cast("string")
    stacked_names = stack(
        lit(2), "snapshot_date", null_name, "name", "next", "name", null_name
    )
    comparison_df = (
        filter_named_apps(catalog_df)
        .join(date_pairs_df, "snapshot_date")
        .select("appid", stacked_names.alias("day", "old_name", "new_name"))
        .where(col("day") > min(snapshot_dates, default=None))
        .groupBy(col("day").alias("snapshot_date"), "appid")
        .agg(F.min("old_name").alias("old_name"), F.min("new_name").alias("new_name"))
    )
    old_name = col("old_name")
    new_name = col("new_name")
    change_type = (
        when(old_name.isNull(), "added")
        .when(new_name.isNull(), "removed")
        .otherwise("renamed")
    )
    return comparison_df.where(~old_name.eqNullSafe(new_name)).select(
        "snapshot_date", "appid", change_type.alias("change_type"), old_name, new_name
    )


def top_list_moves(list_responses_df: DataFrame) -> DataFrame:
    """Return daily ranks on both top lists, with the rank change since each list's previous date."""
    dated_df = filter_valid_top_lists(list_responses_df).withColumn(
        "list_date", utc_day(col("fetched_at"))
    )
    daily_lists_df = keep_last(
        dated_df, ["source", "list_date"], ["ingest_seq"]
    ).withColumn(
        "previous_date",
        lag("list_date").over(Window.partitionBy("source").orderBy("list_date")),
    )
    app_window = Window.partitionBy("source", "appid").orderBy("list_date")
    was_listed = lag("list_date").over(app_window) == col("previous_date")
    previous_pos = when(was_listed, lag("pos").over(app_window))
    return decode_top_lists(daily_lists_df).select(
        "source",
        "list_date",
        "appid",
        "name",
        "pos",
        previous_pos.alias("previous_pos"),
        (previous_pos - col("pos")).alias("places_gained"),
    )


def featured_spells(pages_df: DataFrame) -> DataFrame:
    """Return each streak of consecutive featured pages on which an app appeared in a section.

    Uses the gaps-and-islands technique: the page number minus the app's row number is constant
    within a streak, so it serves as the grouping key.
    """
    numbered_df = number_rows(
        pages_df.select("extracted_at", "payload"), ["extracted_at"], "page_no"
    )
    items = get_member(
        col("value"), "items", "array<struct<id:bigint,discount_percent:bigint>>"
    )
    appearances_df = (
        numbered_df.select(
            "page_no", "extracted_at", inline(members(mark_json(col("payload"))))
        )
        .select("page_no", "extracted_at", col("key").alias("section"), inline(items))
        .where(col("id").isNotNull())
        .groupBy("section", col("id").alias("appid"), "page_no", "extracted_at")
        .agg(F.max("discount_percent").alias("discount"))
    )
    app_window = Window.partitionBy("section", "appid").orderBy("page_no")
    return (
        appearances_df.withColumn(
            "spell", col("page_no") - row_number().over(app_window)
        )
        .groupBy("section", "appid", "spell")
        .agg(
            F.min("extracted_at").alias("first_at"),
            F.max("extracted_at").alias("last_at"),
            count("*").alias("sightings"),
            F.max("discount").alias("max_discount"),
        )
        .drop("spell")
    )


def review_history(records_df: DataFrame) -> DataFrame:
    """Return cumulative review totals for every fetch across all snapshots."""
    return to_fact_table(
        get_valid_rows(tally_reviews(records_df)), schemas.REVIEW_HISTORY
    )


def review_velocity(history_df: DataFrame) -> DataFrame:
    """Compute each app's change in review counts between successive days with valid totals."""
    valid_df = history_df.where(
        (col("total_reviews") >= 0) & (col("total_positive") >= 0)
    )
    dated_df = valid_df.withColumn("to_day", utc_day(col("fetched_at")))
    app_window = Window.partitionBy("appid").orderBy("to_day")
    deltas_df = keep_last(dated_df, ["appid", "to_day"], ["fetched_at"]).select(
        "appid",
        lag("to_day").over(app_window).alias("from_day"),
        "to_day",
        (col("total_reviews") - lag("total_reviews").over(app_window)).alias(
            "new_reviews"
        ),
        (col("total_positive") - lag("total_positive").over(app_window)).alias(
            "new_positive"
        ),
    )
    return deltas_df.where(col("from_day").isNotNull()).withColumns(
        {
            "reviews_per_day": safe_ratio(
                col("new_reviews"), datediff("to_day", "from_day")
            ),
            "new_positive_ratio": safe_ratio(col("new_positive"), col("new_reviews")),
        }
    )
