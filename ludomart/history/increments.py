"""Incrementally update the player-count fact table without rereading the full log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ludomart import schemas
from ludomart.gold.star import to_fact_table
from ludomart.operators.dedupe import keep_last
from ludomart.operators.series import collect_distinct_days
from ludomart.session import materialize
from ludomart.silver.player_counts import POLL_KEY, parse_valid_polls
from ludomart.sources.tables import Table


def _deduplicate_polls(polls: DataFrame) -> DataFrame:
    return keep_last(polls, POLL_KEY, ["ingest_seq"])


def _build_fact_rows(log_rows: DataFrame) -> DataFrame:
    return to_fact_table(parse_valid_polls(log_rows), schemas.LIVE_PLAYER_COUNT)


def rebuild_poll_fact(log_rows: DataFrame, fact: Table) -> None:
    """Rebuild the fact table from a full log as the baseline for incremental merges."""
    fact.overwrite(_deduplicate_polls(_build_fact_rows(log_rows)))


def merge_polls(log_rows: DataFrame, fact: Table) -> None:
    """Upsert raw log rows into the fact table, tolerating duplicate, late and out-of-order rows."""
    fact.merge(_build_fact_rows(log_rows), _deduplicate_polls)


def merge_polls_and_report(log_rows: DataFrame, fact: Table) -> DataFrame:
    """Upsert like `merge_polls` and return one row per inserted or updated poll."""
    incoming = materialize(_deduplicate_polls(_build_fact_rows(log_rows)))
    stored = fact.read_partitions(collect_distinct_days(incoming, "date_id")).select(
        *POLL_KEY,
        col("player_count").alias("old_count"),
        col("ingest_seq").alias("old_seq"),
    )
    is_update = (col("ingest_seq") > col("old_seq")) & (
        col("player_count") != col("old_count")
    )
    action = when(col("old_seq").isNull(), "insert").when(is_update, "update")
    changes = incoming.join(stored, list(POLL_KEY), "left").select(
        *POLL_KEY,
        "date_id",
        action.alias("action"),
        "old_count",
        col("player_count").alias("new_count"),
    )
    report = materialize(changes.where(col("action").isNotNull()))
    fact.merge(incoming, _deduplicate_polls)
    return report
