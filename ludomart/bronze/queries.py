"""Raw-layer jobs that run against an export. Jobs that write use a scratch warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from ludomart import schemas
from ludomart.bronze import load, targets
from ludomart.bronze.trials import preview_added_records
from ludomart.functions.documents import mark_json, get_member
from ludomart.functions.numbers import parse_double, parse_long
from ludomart.functions.times import parse_instant
from ludomart.plans.tables import open_raw
from ludomart.session import create_scratch_dir
from ludomart.sources import flat_files
from ludomart.sources.export import ExportReader
from ludomart.sources.warehouse import Warehouse


def _extracted_at() -> Column:
    return parse_instant(col("extracted_timestamp")).alias("extracted_at")


def _fetched_at() -> Column:
    return parse_instant(col("fetched_at")).alias("fetched_at")


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed responses on top of the existing raw tables; return row counts per feed and day."""
    export = ExportReader(spark, data_dir)
    warehouse = Warehouse(spark)
    load.import_export(export, warehouse)
    return load.load_bronze(
        export.api_responses.read(), export.list_responses.read(), warehouse
    )


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble catalog pages into one snapshot per day, from complete runs only."""
    responses = ExportReader(spark, data_dir).api_responses.read()
    return load.ingest_catalog(responses, Warehouse(spark).raw)


def ingest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append store pages to the daily snapshots, resuming partial days; return the new records."""
    new_records = preview_added_records(ExportReader(spark, data_dir), "details")
    return new_records.select(
        "snapshot_date", "source_appid", _extracted_at(), "type", "name", "payload"
    )


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append reviews to the daily snapshots, resuming partial days; return the new records."""
    new_records = preview_added_records(ExportReader(spark, data_dir), "reviews")
    total_reviews = get_member(
        mark_json(col("payload")), "query_summary.total_reviews", "bigint"
    )
    return new_records.select(
        "snapshot_date",
        "source_appid",
        "source_name",
        _extracted_at(),
        total_reviews.alias("total_reviews"),
        array_size("reviews").cast("bigint").alias("review_count"),
        "payload",
    )


def ingest_owner_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append owner estimates to the daily snapshots, resuming partial days; return the new records."""
    return preview_added_records(ExportReader(spark, data_dir), "owners").select(
        "snapshot_date",
        "requested_appid",
        "appid",
        "owners",
        _extracted_at(),
        "payload",
    )


def ingest_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append successful polls to a CSV log and read the rows back."""
    log = Warehouse(spark).raw.player_counts
    load.ingest_player_counts(ExportReader(spark, data_dir).api_responses.read(), log)
    player_count = parse_long(col("player_count")).alias("player_count")
    return log.read_or_empty().select(
        "response_seq", "appid", "name", player_count, _fetched_at()
    )


def ingest_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per achievement in each response to a CSV log and read the rows back."""
    log = Warehouse(spark).raw.achievements
    load.ingest_achievements(ExportReader(spark, data_dir).api_responses.read(), log)
    percent = parse_double(col("percent")).alias("percent")
    return log.read_or_empty().select(
        "response_seq",
        "pos",
        "appid",
        "name",
        "achievement_name",
        percent,
        _fetched_at(),
    )


def ingest_featured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one featured page per minute and read the documents back."""
    store = Warehouse(spark).raw.featured
    load.ingest_featured(ExportReader(spark, data_dir).list_responses.read(), store)
    return store.read().select("minute_key", "response_seq", _extracted_at(), "payload")


def select_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 600 apps to poll: popular apps first, then a deterministic catalog sample."""
    raw = open_raw(spark, data_dir)
    return targets.select_targets(raw.catalog.latest(), raw.top_lists.read())


def popular_quota(spark: SparkSession, data_dir: str, count: int = 150) -> DataFrame:
    """Select the popular apps for a small run of `count` targets, where the quota caps the lists."""
    raw = open_raw(spark, data_dir)
    return targets.select_popular_apps(
        raw.catalog.latest(), raw.top_lists.read(), count
    )


def pending_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps each resumable source has not yet stored for the latest catalog date."""
    raw = open_raw(spark, data_dir)
    latest_day = raw.catalog.days()[-1:]
    stored_by_source = {
        source: load.get_stored_apps(getattr(raw, source).read_days(latest_day))
        for source in ("details", "reviews", "owners")
    }
    return targets.pending_targets(
        targets.get_eligible_apps(raw.catalog.read_days(latest_day)), stored_by_source
    )


def import_csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the achievement log through plain CSV, recovering row order from the files alone."""
    csv_schema = schemas.omit_columns(schemas.ACHIEVEMENT_LOG, "ingest_seq")
    csv_dir = create_scratch_dir(spark, "csv") / "achievements"
    achievements = open_raw(spark, data_dir).achievements.read()
    flat_files.write_plain_csv(achievements.select("ingest_seq", *csv_schema), csv_dir)
    return flat_files.read_plain_csv(csv_dir, csv_schema, "record_no")
