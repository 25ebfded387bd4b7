"""Streaming jobs that upsert each micro-batch into a table in the warehouse's live layer.

There is no watermark because corrections can arrive days late. Merges select rows by `fetched_at`
and `ingest_seq` rather than by processing time. Results are therefore independent of batch
boundaries and batch order, and replaying a batch after a restart is idempotent.

Each job returns a writer with its checkpoint location set. The caller sets a trigger and starts it.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from ludomart import schemas
from ludomart.bronze.decode import decode_reviews, to_snapshot_records
from ludomart.bronze.responses import (
    HTTP_TOO_MANY_REQUESTS,
    PROBLEM_OUTCOMES,
    with_outcome,
)
from ludomart.functions.numbers import total
from ludomart.functions.times import utc_day
from ludomart.history.increments import merge_polls
from ludomart.operators.dedupe import keep_last
from ludomart.silver.player_counts import parse_valid_polls
from ludomart.silver.reviews import with_review_measures
from ludomart.sources.tables import Transform, Table
from ludomart.sources.warehouse import Warehouse
from ludomart.streaming.landing import POLL_FEED, RESPONSE_FEED

_LATEST_ORDER_COLUMNS = ["fetched_at", "ingest_seq"]


def _build_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    process_batch: Callable[[DataFrame, Table], object],
) -> DataStreamWriter:
    table = warehouse.table(table_name)
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", str(warehouse.root / "checkpoints" / table_name))
        .foreachBatch(lambda batch_df, _: process_batch(batch_df, table))
    )


def _build_merge_writer(
    stream: DataFrame, warehouse: Warehouse, table_name: str, merge_fn: Transform
) -> DataStreamWriter:
    return _build_batch_writer(
        stream, warehouse, table_name, lambda df, table: table.merge(df, merge_fn)
    )


def player_count_fact(log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `live_player_count`: the player-count fact table over all data landed so far."""
    return _build_batch_writer(log, warehouse, "live_player_count", merge_polls)


def current_players(log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `current_players`: each app's latest player count and first poll time."""
    polls = parse_valid_polls(log).withColumn("first_seen_at", col("fetched_at"))
    merge_fn = partial(
        keep_last,
        key=["appid"],
        order=_LATEST_ORDER_COLUMNS,
        first_seen_at=F.min("first_seen_at"),
    )
    return _build_merge_writer(polls, warehouse, "current_players", merge_fn)


def genre_activity(log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `genre_activity`: the sum of games' end-of-day player counts per genre and day.

    A running sum cannot retract a count that is later corrected. Each app's last count per day is
    therefore stored in `closing_counts`, and the dates affected by a batch are re-aggregated from
    that table, joined to the stored `game_genre` bridge table.
    """
    closing_counts = warehouse.table("closing_counts")

    def process_batch(polls: DataFrame, target_table: Table) -> None:
        affected_dates = closing_counts.merge(
            polls,
            partial(keep_last, key=["appid", "stat_date"], order=_LATEST_ORDER_COLUMNS),
        )
        genre_totals = (
            closing_counts.read_partitions(affected_dates)
            .join(warehouse["game_genre"].dropna(), "appid")
            .groupBy("genre_id", "stat_date")
            .agg(count("*").alias("games"), total("player_count").alias("players"))
        )
        target_table.overwrite(genre_totals, affected_dates)

    polls_with_date = parse_valid_polls(log).withColumn(
        "stat_date", utc_day(col("fetched_at"))
    )
    return _build_batch_writer(
        polls_with_date, warehouse, "genre_activity", process_batch
    )


def review_totals(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `review_totals`: each app's totals from its latest successful response."""
    summaries = to_snapshot_records(
        decode_reviews(responses),
        schemas.omit_columns(schemas.REVIEWS_PAYLOAD, "reviews"),
    )
    totals = with_review_measures(summaries).withColumnsRenamed(
        {
            "requested_appid": "appid",
            "extracted_at": "fetched_at",
            "response_seq": "ingest_seq",
        }
    )
    merge_fn = partial(keep_last, key=["appid"], order=_LATEST_ORDER_COLUMNS)
    return _build_merge_writer(
        totals.select(*schemas.LIVE_REVIEW_TOTALS), warehouse, "review_totals", merge_fn
    )


def response_health(
    responses: DataFrame,
    warehouse: Warehouse,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataStreamWriter:
    """Maintain `response_health`: problem and throttling counts per source in sliding windows.

    Adding counts in a merge is not idempotent, so they are aggregated in Spark's checkpointed
    state, with one small row per source and window. Counts only increase, so the merge treats the
    highest as the latest. Spark keeps one state store per shuffle partition, so use a low number
    of shuffle partitions when first starting this job.
    """
    windowed_counts = (
        with_outcome(responses)
        .groupBy("source", window("fetched_at", length, slide))
        .agg(
            count("*").alias("responses"),
            count_if(col("outcome").isin(*PROBLEM_OUTCOMES)).alias("problems"),
            count_if(col("status") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn("window_date", utc_day(col("window_start")))
        .withColumn("problem_share", col("problems") / col("responses"))
        .select(*schemas.RESPONSE_HEALTH)
    )
    merge_fn = partial(keep_last, key=["source", "window_start"], order=["responses"])
    return _build_merge_writer(windowed_counts, warehouse, "response_health", merge_fn)


# Maps each live table to its source feed and the job that maintains it.
STREAMS = {
    "live_player_count": (POLL_FEED, player_count_fact),
    "current_players": (POLL_FEED, current_players),
    "genre_activity": (POLL_FEED, genre_activity),
    "review_totals": (RESPONSE_FEED, review_totals),
    "response_health": (RESPONSE_FEED, response_health),
}
