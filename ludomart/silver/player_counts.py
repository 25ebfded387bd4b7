"""Clean the player-count log into one row per app and poll."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ludomart import schemas
from ludomart.functions.numbers import is_number, parse_count
from ludomart.functions.times import parse_instant
from ludomart.operators.dedupe import DEDUPE_COUNT_COLUMNS, get_valid_rows, tally
from ludomart.operators.shaping import with_pushdown_barrier

POLL_KEY = ("appid", "fetched_at")


def parse_polls(log: DataFrame) -> DataFrame:
    """Parse every log row and add `fault`, the rejection reason (null for valid rows)."""
    typed_df = with_pushdown_barrier(
        log.withColumn("count_text", col("player_count")),
        fetched_at=parse_instant(col("fetched_at")),
        player_count=parse_count(col("player_count")),
    )
    rejection_reason = (
        when(col("fetched_at").isNull(), "bad_time")
        .when(col("player_count").isNotNull(), None)
        .when(is_number(col("count_text")), "out_of_range")
        .otherwise("bad_number")
    )
    return typed_df.select(*log.columns, rejection_reason.alias("fault"))


def parse_valid_polls(log: DataFrame) -> DataFrame:
    """Return valid, typed rows with `ingest_seq`, keeping duplicates. Supports streaming input."""
    valid_df = parse_polls(log).where(col("fault").isNull())
    return valid_df.select(*schemas.PLAYER_COUNTS, "ingest_seq")


def tally_player_counts(log: DataFrame) -> DataFrame:
    """Keep the last ingested valid count per app and timestamp, with deduplication counts."""
    deduped_df = tally(
        parse_polls(log), POLL_KEY, ["ingest_seq"], valid=col("fault").isNull()
    )
    return deduped_df.select(*schemas.PLAYER_COUNTS, *DEDUPE_COUNT_COLUMNS)


def clean_player_counts(log: DataFrame) -> DataFrame:
    """Return valid, deduplicated polls. Late rows are kept; corrections replace earlier counts."""
    return get_valid_rows(tally_player_counts(log))
