"""Write decoded responses to the raw layer.

Every job returns the rows it wrote. Jobs are idempotent: rerunning one on the same responses, even
after an interruption at any point, does not create duplicate rows.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, sort_array

from ludomart import schemas
from ludomart.bronze import decode
from ludomart.bronze.catalog import ingest_catalog
from ludomart.bronze.targets import TARGET_COUNT, select_targets
from ludomart.functions.times import format_iso_timestamp, parse_instant, utc_day
from ludomart.operators.dedupe import keep_first
from ludomart.operators.series import collect_distinct_days
from ludomart.operators.shaping import conform_to_schema, union_all
from ludomart.schemas import RAW_TABLES
from ludomart.session import materialize, run_concurrently
from ludomart.sources.arrival import assign_ingest_seq
from ludomart.sources.export import ExportReader
from ludomart.sources.logs import CsvLog
from ludomart.sources.snapshots import JsonSnapshotStore, MinuteDocumentStore
from ludomart.sources.tables import Table
from ludomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class ResponseRange(NamedTuple):
    """Fetch dates and `ingest_seq` bounds of a source's responses, used to prune reads."""

    days: Sequence[date] = ()
    first: int = 1
    last: int = 0


def compute_response_ranges(responses: DataFrame) -> dict[str, ResponseRange]:
    """Compute each source's `ResponseRange` in a single pass, without reading response bodies."""
    days = sort_array(collect_set(utc_day(col("fetched_at"))))
    feed_responses = responses.where(col("source").isin(*RAW_TABLES))
    rows = (
        feed_responses.groupBy("source")
        .agg(days, F.min("ingest_seq"), F.max("ingest_seq"))
        .collect()
    )
    return defaultdict(
        ResponseRange, {source: ResponseRange(*bounds) for source, *bounds in rows}
    )


def import_export(
    export: ExportReader, warehouse: Warehouse, tables: Iterable[str] = RAW_TABLES
) -> None:
    """Copy an export's raw tables into the raw layer, skipping tables that already exist there."""
    jobs = []
    for name in tables:
        source = getattr(export, name)
        target = getattr(warehouse.raw, name)
        if not source.exists():
            logger.warning("Not importing %s: %s does not exist", name, source.location)
        elif target.exists():
            logger.warning("Not importing %s: the warehouse already has it", name)
        else:
            jobs.append(partial(target.create, source.read()))
    run_concurrently(warehouse.spark, jobs)


def get_stored_apps(records: DataFrame) -> DataFrame:
    """Return the `snapshot_date` and requested `appid` of each snapshot record.

    Imported owner estimates have no requested app ID, so they fall back to the one in the payload.
    """
    appid_columns = [
        c for c in ("requested_appid", "source_appid", "appid") if c in records.columns
    ]
    return records.select("snapshot_date", coalesce(*appid_columns).alias("appid"))


def _append_missing_apps(
    payloads: DataFrame,
    schema: schemas.Schema,
    snapshots: JsonSnapshotStore,
    extent: ResponseRange,
) -> DataFrame:
    """Append the first successful response per app and day, skipping keys already stored."""
    key_columns = ["snapshot_date", "requested_appid"]
    existing_keys = (
        get_stored_apps(snapshots.read_days(extent.days)).toDF(*key_columns).distinct()
    )
    new_payloads = keep_first(payloads, key_columns, ["response_seq"]).join(
        existing_keys, key_columns, "left_anti"
    )
    sequenced = assign_ingest_seq(snapshots, new_payloads, ["response_seq"])
    if sequenced is None:
        return snapshots.read_days([])
    records = decode.to_snapshot_records(sequenced, schema)
    snapshots.append(records)
    return conform_to_schema(records, snapshots.schema)


def ingest_details(
    responses: DataFrame,
    snapshots: JsonSnapshotStore,
    extent: ResponseRange | None = None,
) -> DataFrame:
    """Append store pages to their daily snapshots."""
    payloads = decode.decode_details(responses)
    extent = extent or compute_response_ranges(responses)["details"]
    return _append_missing_apps(payloads, schemas.DETAILS_PAYLOAD, snapshots, extent)


def ingest_reviews(
    responses: DataFrame,
    snapshots: JsonSnapshotStore,
    extent: ResponseRange | None = None,
) -> DataFrame:
    """Append review summaries and samples to their daily snapshots."""
    payloads = decode.decode_reviews(responses)
    extent = extent or compute_response_ranges(responses)["reviews"]
    return _append_missing_apps(payloads, schemas.REVIEWS_PAYLOAD, snapshots, extent)


def ingest_owner_estimates(
    responses: DataFrame,
    snapshots: JsonSnapshotStore,
    extent: ResponseRange | None = None,
) -> DataFrame:
    """Append owner estimates to their daily snapshots."""
    payloads = decode.decode_owner_estimates(responses)
    extent = extent or compute_response_ranges(responses)["owners"]
    return _append_missing_apps(payloads, schemas.OWNERS_PAYLOAD, snapshots, extent)


def _append_new_responses(
    decoded: DataFrame, order: Sequence[str], log: CsvLog, extent: ResponseRange
) -> DataFrame:
    """Append rows of responses not yet in the log, scanning only batches that overlap `extent`."""
    existing_seqs = (
        log.read_from_responses(extent.first, extent.last)
        .select("response_seq")
        .distinct()
    )
    new_rows = decoded.join(existing_seqs, "response_seq", "left_anti")
    # Materialize first: assigning `ingest_seq` scans the input twice and would re-decode every body.
    return log.append(
        materialize(
            new_rows.withColumn("fetched_at", format_iso_timestamp(new_rows.fetched_at))
        ),
        order,
    )


def ingest_player_counts(
    responses: DataFrame, log: CsvLog, extent: ResponseRange | None = None
) -> DataFrame:
    """Append successful polls to the player-count log."""
    extent = extent or compute_response_ranges(responses)["player_counts"]
    return _append_new_responses(
        decode.decode_player_counts(responses), ["response_seq"], log, extent
    )


def ingest_achievements(
    responses: DataFrame, log: CsvLog, extent: ResponseRange | None = None
) -> DataFrame:
    """Append one row per achievement in each response to the achievement log."""
    decoded = decode.decode_achievements(responses)
    extent = extent or compute_response_ranges(responses)["achievements"]
    return _append_new_responses(decoded, ["response_seq", "pos"], log, extent)


SNAPSHOT_FEEDS = {
    "details": ingest_details,
    "reviews": ingest_reviews,
    "owners": ingest_owner_estimates,
}
LOG_FEEDS = {"player_counts": ingest_player_counts, "achievements": ingest_achievements}


def ingest_featured(list_responses: DataFrame, store: MinuteDocumentStore) -> DataFrame:
    """Upsert one featured page per minute, unless the stored page has a higher `response_seq`.

    A page imported from a file has no `response_seq` and is replaced by any page fetched at the
    same time or later.
    """
    pages = decode.decode_featured(list_responses)
    if store.exists():
        existing = store.read_partitions(
            collect_distinct_days(pages, "minute_key")
        ).select(
            "minute_key",
            col("response_seq").alias("stored_seq"),
            parse_instant(col("extracted_timestamp")).alias("stored_at"),
        )
        upsert_condition = (
            "coalesce(response_seq >= stored_seq, extracted_at >= stored_at, true)"
        )
        upserts = pages.join(existing, "minute_key", "left").where(upsert_condition)
        pages = materialize(upserts.select(pages.columns))
    records = pages.withColumn(
        "extracted_timestamp", format_iso_timestamp(col("extracted_at"))
    )
    store.replace_partitions(records)
    return records


def ingest_top_lists(list_responses: DataFrame, lists: Table) -> None:
    """Merge all top-list responses, including failed ones, into `lists` and deduplicate."""
    incoming = list_responses.where(col("source").isin(*decode.TOP_LISTS))
    lists.overwrite(
        lists.read_or_empty()
        .unionByName(conform_to_schema(incoming, lists.schema))
        .distinct()
    )


def _count_rows_per_day(feed: str, df: DataFrame, day: Column) -> DataFrame:
    grouped = df.groupBy(lit(feed).alias("feed"), day.alias("fetch_date"))
    return grouped.agg(count("*").alias("rows_written"))


def load_bronze(
    api_responses: DataFrame,
    list_responses: DataFrame,
    warehouse: Warehouse,
    target_count: int = TARGET_COUNT,
) -> DataFrame:
    """Ingest all seven feeds, select the next targets and return row counts per feed and day.

    The feeds load concurrently. Target selection depends on the catalog, so it runs after that feed.
    """
    raw = warehouse.raw
    response_ranges = compute_response_ranges(api_responses)
    snapshot_day = col("snapshot_date")
    log_day = utc_day(parse_instant(col("fetched_at")))

    def load_catalog_and_targets() -> DataFrame:
        catalog_job = partial(ingest_catalog, api_responses, raw)
        top_lists_job = partial(ingest_top_lists, list_responses, raw.top_lists)
        written, _ = run_concurrently(warehouse.spark, [catalog_job, top_lists_job])
        if raw.catalog.exists():
            targets = select_targets(
                raw.catalog.latest(), raw.top_lists.read(), target_count
            )
            warehouse.table("targets").overwrite(targets)
        else:
            logger.warning("Chose no targets: there is no catalog yet")
        return _count_rows_per_day("catalog", written, snapshot_day)

    def load_featured() -> DataFrame:
        written = ingest_featured(list_responses, raw.featured)
        return _count_rows_per_day("featured", written, utc_day(col("extracted_at")))

    def load_app_feed(feed: str, ingest_fn: Callable[..., DataFrame]) -> DataFrame:
        written = ingest_fn(api_responses, getattr(raw, feed), response_ranges[feed])
        return _count_rows_per_day(
            feed, written, log_day if feed in LOG_FEEDS else snapshot_day
        )

    app_feed_jobs = [
        partial(load_app_feed, *feed) for feed in (SNAPSHOT_FEEDS | LOG_FEEDS).items()
    ]
    return union_all(
        run_concurrently(
            warehouse.spark, [load_catalog_and_targets, load_featured, *app_feed_jobs]
        )
    )
