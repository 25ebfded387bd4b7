"""Transform review snapshots into lifetime totals and individual reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode

from ludomart import schemas
from ludomart.functions.numbers import parse_long, safe_ratio
from ludomart.functions.times import from_epoch_seconds, parse_instant
from ludomart.operators.dedupe import (
    DEDUPE_COUNT_COLUMNS,
    keep_last,
    get_valid_rows,
    tally,
)

FETCH_KEY = ("appid", "fetched_at")
_COUNT_COLUMNS = ("total_reviews", "total_positive", "total_negative", "review_score")


def with_review_measures(df: DataFrame) -> DataFrame:
    """Extract the totals from `query_summary` and derive `positive_ratio` and `has_reviews`.

    `num_reviews` is omitted because it only counts the reviews sampled in one response. Negative
    or inconsistent totals are left unchanged so that the data quality checks can report them.
    """
    count_columns = {
        name: parse_long(col(f"query_summary.{name}")) for name in _COUNT_COLUMNS
    }
    return df.withColumns(count_columns).withColumns(
        {
            "review_score_desc": col("query_summary.review_score_desc"),
            "positive_ratio": safe_ratio(col("total_positive"), col("total_reviews")),
            "has_reviews": coalesce(col("total_reviews") > 0, lit(False)),
        }
    )


def tally_reviews(records: DataFrame) -> DataFrame:
    """Keep the last ingested totals per app and fetch, with snapshot date and dedupe counts."""
    fetches_df = records.select(
        col("source_appid").alias("appid"),
        parse_instant(col("extracted_timestamp")).alias("fetched_at"),
        "ingest_seq",
        "snapshot_date",
        "query_summary",
    )
    deduped_df = tally(
        fetches_df, FETCH_KEY, ["ingest_seq"], valid=col("fetched_at").isNotNull()
    )
    return with_review_measures(deduped_df).select(
        *schemas.REVIEWS, "snapshot_date", *DEDUPE_COUNT_COLUMNS
    )


def clean_reviews(records: DataFrame) -> DataFrame:
    """Return typed lifetime totals, one row per app and fetch."""
    return get_valid_rows(tally_reviews(records)).drop("snapshot_date")


def review_texts(records: DataFrame) -> DataFrame:
    """Return the latest version of each sampled review, with its first and last snapshot dates."""
    sampled_df = records.select(
        col("source_appid").alias("appid"),
        "ingest_seq",
        "snapshot_date",
        posexplode("reviews").alias("place", "item"),
    ).select("appid", "ingest_seq", "snapshot_date", "place", "item.*")
    latest_df = keep_last(
        sampled_df.where(col("review_id").isNotNull()),
        ["appid", "review_id"],
        ["ingest_seq", "place"],
        first_seen=F.min("snapshot_date"),
        last_seen=F.max("snapshot_date"),
    )
    created_at = from_epoch_seconds(col("timestamp_created"))
    return latest_df.withColumn("created_at", created_at).select(*schemas.REVIEW_TEXTS)
