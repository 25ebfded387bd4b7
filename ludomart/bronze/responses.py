"""Parse landed API responses and classify their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when

from ludomart.functions.documents import (
    is_object,
    get_marked_entry,
    get_member,
    members,
    parse_object,
)
from ludomart.operators.shaping import with_pushdown_barrier

HTTP_OK = 200
HTTP_FORBIDDEN = 403
HTTP_TOO_MANY_REQUESTS = 429

PROBLEM_OUTCOMES = ("error", "failed", "rate_limited")

# Predicates that check a parsed response contains data, for sources that can return empty results.
HAS_DATA_CONDITIONS = {
    "details": lambda: col("entry.success") == "true",
    "player_counts": lambda: get_member(col("doc"), "response.result", "double") == 1,
    "reviews": lambda: get_member(col("doc"), "success", "double") == 1,
    "owners": lambda: size(members(col("doc"))) > 0,
}


def with_document(responses: DataFrame) -> DataFrame:
    """Add `doc`: the body as marked JSON, or null unless it is a JSON object with status 200."""
    return with_pushdown_barrier(
        responses, doc=when(col("status") == HTTP_OK, parse_object(col("body")))
    )


def documents(responses: DataFrame, *sources: str) -> DataFrame:
    """Return the HTTP 200 responses from `sources` whose body is a JSON object, parsed into `doc`."""
    ok_responses = responses.where(
        col("source").isin(*sources) & (col("status") == HTTP_OK)
    )
    return with_document(ok_responses).where(col("doc").isNotNull())


def with_requested_entry(parsed: DataFrame) -> DataFrame:
    """Add `entry`: a store page's `success` and `data` for the requested app, as marked JSON."""
    entry = get_marked_entry(col("doc"), col("appid").cast("string"), "success", "data")
    return with_pushdown_barrier(parsed, entry=when(col("source") == "details", entry))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add `outcome`: ok, no_data, rate_limited, failed or error.

    A 403 for achievements only means that the app has none. Only the store-page collector backs
    off after a 429; for the other sources it is an ordinary failure.
    """
    source, status = col("source"), col("status")
    has_data = lit(True)
    for source_name, predicate in HAS_DATA_CONDITIONS.items():
        has_data = when(source == source_name, predicate().eqNullSafe(True)).otherwise(
            has_data
        )
    has_page = is_object(col("entry.data"))
    outcome = (
        when(status.isNull(), "error")
        .when((source == "achievements") & (status == HTTP_FORBIDDEN), "no_data")
        .when(
            (source == "details") & (status == HTTP_TOO_MANY_REQUESTS), "rate_limited"
        )
        .when(status != HTTP_OK, "failed")
        .when(col("doc").isNull(), "error")
        .when(~has_data, "no_data")
        .when((source == "details") & ~has_page, "error")
        .otherwise("ok")
    )
    parsed = with_requested_entry(with_document(responses))
    return parsed.withColumn("outcome", outcome).drop("doc", "entry")
