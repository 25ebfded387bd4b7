"""Build daily catalog snapshots from pages that may be late, duplicated or split across loads.

All landed pages are retained. A day's snapshot depends only on its pages and on any snapshot that
existed before the first page arrived, so it is independent of delivery order and batching.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ludomart.bronze import decode
from ludomart.functions.times import utc_day
from ludomart.operators.dedupe import keep_first
from ludomart.operators.series import collect_distinct_days
from ludomart.session import checkpoint
from ludomart.sources.warehouse import RawLayer

logger = logging.getLogger(__name__)


def _store_pages(pages: DataFrame, days: list[date], raw: RawLayer) -> None:
    """Back up any imported snapshots for `days`, then merge the pages into `catalog_pages`."""
    imported_days = set(raw.catalog.partitions()) - set(raw.catalog_pages.partitions())
    if overlapping_days := imported_days.intersection(map(str, days)):
        raw.imported_catalog.replace_partitions(
            raw.catalog.read_partitions(overlapping_days)
        )
    raw.catalog_pages.merge(
        pages, partial(keep_first, key=["ingest_seq"], order=["fetched_at"])
    )


def ingest_catalog(responses: DataFrame, raw: RawLayer) -> DataFrame:
    """Recompute the snapshot of each affected day and return the rows written from pages.

    The latest run with no failed page is used, unless an imported snapshot is newer or comes from
    the same run and has more apps. If a late-arriving page invalidates the stored run, the day falls
    back to an earlier successful run or the imported snapshot, if there is one.
    """
    pages = responses.where(col("source") == "catalog")
    pages = pages.withColumn("snapshot_date", utc_day(col("fetched_at")))
    if not (days := collect_distinct_days(pages, "snapshot_date")):
        return raw.catalog.read_days([])
    _store_pages(pages, days, raw)

    pages = raw.catalog_pages.read_partitions(days).drop("snapshot_date")
    imported = raw.imported_catalog.read_days(days)
    stats_struct = struct(
        F.max("ingested_at").alias("fetched_at"), count("*").alias("apps")
    )
    imported_stats = imported.groupBy("snapshot_date").agg(stats_struct.alias("rival"))
    supersedes_import = col("rival").isNull() | (
        struct("fetched_at", "apps") >= col("rival")
    )
    runs = decode.summarize_catalog_runs(pages).join(
        imported_stats, "snapshot_date", "left"
    )
    runs = checkpoint(
        runs.withColumn("wins", col("fetched_at").isNotNull() & supersedes_import)
    )

    days_to_write, days_to_restore = [], []
    for run in runs.collect():
        day = run.snapshot_date
        if run.failed_runs:
            logger.warning(
                "Left out %d failed catalog run(s) of %s", run.failed_runs, day
            )
        if run.wins and run.apps:
            days_to_write.append(day)
        elif run.wins:
            raw.catalog.clear_partition(day)
        elif run.rival:
            days_to_restore.append(day)
        else:
            raw.catalog.withdraw(day)
    if days_to_write:
        raw.catalog.replace_partitions(decode.decode_catalog(pages, runs.where("wins")))
    if days_to_restore:
        raw.catalog.replace_partitions(raw.imported_catalog.read_days(days_to_restore))
    return raw.catalog.read_days(days_to_write)
