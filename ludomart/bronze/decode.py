"""Decode each feed's API responses into rows. Invalid responses are skipped without raising."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    forall,
    inline,
    lit,
    max_by,
    posexplode,
    row_number,
    when,
)

from ludomart import schemas
from ludomart.bronze.responses import (
    HAS_DATA_CONDITIONS,
    documents,
    with_document,
    with_requested_entry,
)
from ludomart.functions.documents import (
    is_object,
    mark_json,
    get_member,
    members,
    parse_as_type,
    unmark_json,
)
from ludomart.functions.numbers import parse_double
from ludomart.functions.text import empty_to_null
from ludomart.functions.times import (
    format_iso_timestamp,
    minute_key,
    parse_instant,
    utc_day,
)
from ludomart.operators.dedupe import keep_last
from ludomart.operators.shaping import with_pushdown_barrier
from ludomart.sources.export import ExportReader
from ludomart.sources.warehouse import RawTables

# Top-list sources, in the order they are concatenated.
TOP_LISTS = ("top_recent", "top_alltime")


def _parse_app_responses(responses: DataFrame, source: str) -> DataFrame:
    """Parse a per-app source's responses, keeping those that have an `appid` and contain data."""
    parsed = documents(responses.where(col("appid").isNotNull()), source)
    if source == "details":
        parsed = with_requested_entry(parsed)
    if source in HAS_DATA_CONDITIONS:
        parsed = parsed.where(HAS_DATA_CONDITIONS[source]())
    return parsed.withColumnRenamed("ingest_seq", "response_seq")


def _select_payloads(parsed: DataFrame, payload: Column) -> DataFrame:
    return parsed.select(
        "response_seq",
        utc_day(col("fetched_at")).alias("snapshot_date"),
        col("appid").alias("requested_appid"),
        col("name").alias("source_name"),
        col("fetched_at").alias("extracted_at"),
        payload,
    )


def decode_details(responses: DataFrame) -> DataFrame:
    """Return each successful store page as `marked` JSON, with its requested app and fetch time."""
    parsed = _parse_app_responses(responses, "details")
    page = col("entry.data")
    return _select_payloads(parsed.where(is_object(page)), page.alias("marked"))


def decode_reviews(responses: DataFrame) -> DataFrame:
    """Return the full payload of each successful review response, with request metadata."""
    return _select_payloads(
        _parse_app_responses(responses, "reviews"), col("body").alias("payload")
    )


def decode_owner_estimates(responses: DataFrame) -> DataFrame:
    """Return the full payload of each non-empty owner estimate, with request metadata."""
    return _select_payloads(
        _parse_app_responses(responses, "owners"), col("body").alias("payload")
    )


def to_snapshot_records(payloads: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Build snapshot records with the raw payload, the typed `schema` fields and lineage columns."""
    if "marked" in payloads.columns:
        payloads = payloads.withColumn("payload", unmark_json(col("marked")))
    else:
        payloads = payloads.withColumn("marked", mark_json(col("payload")))
    typed_payload = parse_as_type(col("marked"), schemas.to_ddl(schema))
    lineage_columns = {
        "source_appid": col("requested_appid"),
        "extracted_timestamp": format_iso_timestamp(col("extracted_at")),
        "success": lit(1),
    }
    records = with_pushdown_barrier(payloads, typed=typed_payload).select(
        *payloads.columns, "typed.*"
    )
    return records.withColumns(lineage_columns).drop("marked")


def decode_player_counts(responses: DataFrame) -> DataFrame:
    """Return one row per successful poll, leaving duplicates and bad counts for silver to clean."""
    return _parse_app_responses(responses, "player_counts").select(
        "response_seq",
        "appid",
        empty_to_null(col("name")).alias("name"),
        get_member(col("doc"), "response.player_count", "bigint").alias("player_count"),
        "fetched_at",
    )


def decode_achievements(responses: DataFrame) -> DataFrame:
    """Return one row per achievement, with its 1-based position in the response array."""
    achievements = get_member(
        col("doc"),
        "achievementpercentages.achievements",
        "array<struct<name:string,percent:string>>",
    )
    exploded = _parse_app_responses(responses, "achievements").select(
        "response_seq",
        "appid",
        "name",
        "fetched_at",
        posexplode(achievements).alias("index", "item"),
    )
    return exploded.select(
        "response_seq",
        (col("index") + 1).alias("pos"),
        "appid",
        empty_to_null(col("name")).alias("name"),
        empty_to_null(col("item.name")).alias("achievement_name"),
        parse_double(col("item.percent")).alias("percent"),
        "fetched_at",
    )


def summarize_catalog_runs(responses: DataFrame) -> DataFrame:
    """Return each UTC day's `failed_runs` and its latest successful run's fetch time and app count.

    A run is the set of pages with the same `fetched_at`. A single failed page fails the run, because
    a catalog with a missing page would look as if thousands of apps had been delisted.
    """
    pages = with_document(responses.where(col("source") == "catalog"))
    page_app_count = array_size(
        get_member(col("doc"), "response.apps", "array<string>")
    )
    runs = pages.groupBy("fetched_at").agg(
        bool_and(col("doc").isNotNull()).alias("good"),
        coalesce(F.sum(page_app_count), lit(0)).alias("apps"),
    )
    successful_fetched_at = when(col("good"), col("fetched_at"))
    return runs.groupBy(utc_day(col("fetched_at")).alias("snapshot_date")).agg(
        F.max(successful_fetched_at).alias("fetched_at"),
        max_by("apps", successful_fetched_at).alias("apps"),
        count_if(~col("good")).alias("failed_runs"),
    )


def decode_catalog(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Explode the pages of the runs selected by `summarize_catalog_runs` into app rows."""
    selected_runs = broadcast(runs.select("fetched_at", "snapshot_date"))
    pages = documents(responses.join(selected_runs, "fetched_at"), "catalog")
    apps = get_member(
        col("doc"), "response.apps", "array<struct<appid:bigint,name:string>>"
    )
    return pages.select(
        inline(apps), col("fetched_at").alias("ingested_at"), "snapshot_date"
    )


def decode_featured(list_responses: DataFrame) -> DataFrame:
    """Return the full payload of the last-ingested featured page for each UTC minute."""
    pages = documents(list_responses, "featured").select(
        minute_key(col("fetched_at")).alias("minute_key"),
        col("ingest_seq").alias("response_seq"),
        col("fetched_at").alias("extracted_at"),
        col("body").alias("payload"),
    )
    return keep_last(pages, ["minute_key"], ["response_seq"])


def load_featured_pages(raw: RawTables) -> DataFrame:
    """Read the featured-page history from a warehouse, or decode it from an export's responses."""
    if isinstance(raw, ExportReader):
        return decode_featured(raw.list_responses.read())
    extracted_at = parse_instant(col("extracted_timestamp")).alias("extracted_at")
    return raw.featured.read().select(
        "minute_key", "response_seq", extracted_at, "payload"
    )


def filter_valid_top_lists(list_responses: DataFrame) -> DataFrame:
    """Keep the top-list responses whose `doc` is a JSON object keyed only by app IDs."""

    def is_appid(key: Column) -> Column:
        return key.rlike(r"^[+-]?[0-9]+\z") & key.try_cast("bigint").isNotNull()

    top_lists = documents(list_responses, *TOP_LISTS).drop("body")
    return top_lists.where(forall(members(col("doc")).key, is_appid))


def decode_top_lists(top_lists: DataFrame) -> DataFrame:
    """Explode the `doc` of each valid top list into `appid`, `name` and the rank `pos`.

    Duplicate keys are collapsed to their first position and their last name.
    """
    list_columns = top_lists.drop("doc", "appid", "name").columns
    entries = posexplode(members(col("doc")))
    exploded = top_lists.select(*list_columns, entries.alias("index", "entry")).select(
        *list_columns,
        col("entry.key").try_cast("bigint").alias("appid"),
        coalesce(get_member(col("entry.value"), "name", "string"), lit("")).alias(
            "name"
        ),
        "index",
    )
    apps = keep_last(
        exploded, [*list_columns, "appid"], ["index"], index=F.min("index")
    )
    pos = row_number().over(Window.partitionBy("ingest_seq").orderBy("index"))
    return apps.withColumn("pos", pos).drop("index")
