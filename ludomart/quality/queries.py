"""Data quality jobs. Jobs that persist a table write it to a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from ludomart.operators.shaping import union_all
from ludomart.plans.tables import (
    REPORTING_DAY,
    open_raw,
    open_or_build_warehouse,
    open_tables,
)
from ludomart.quality import checks, losses, payloads
from ludomart.silver.achievements import rescale_runs
from ludomart.sources.export import ExportReader
from ludomart.sources.warehouse import Warehouse


def validate_silver_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check silver for duplicate or null keys, invalid ranges, mismatched totals and orphan apps."""
    return checks.validate_silver(open_or_build_warehouse(spark, data_dir, "silver"))


def validate_star_schema(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Count the bridge and fact rows that an inner join to each of their dimensions would drop."""
    return checks.check_foreign_keys(
        open_or_build_warehouse(spark, data_dir, "gold", today)
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the apps each snapshot is missing from the previous one, to detect interrupted runs."""
    raw = open_raw(spark, data_dir)
    sources = {"details": raw.details, "reviews": raw.reviews, "owners": raw.owners}
    return union_all(
        losses.compute_snapshot_completeness(snapshots.read()).select(
            lit(source).alias("source"), "*"
        )
        for source, snapshots in sources.items()
    )


def silver_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null coverage of each column in the silver tables."""
    return checks.compute_silver_coverage(open_tables(spark, data_dir))


def quarantine_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every log row that silver drops, with raw values; return the rows and reasons."""
    raw = open_raw(spark, data_dir)
    rejected_df = losses.find_quarantined_rows(
        raw.player_counts.read(), raw.achievements.read()
    )
    return Warehouse(spark).store("quarantine", rejected_df).drop("raw_row")


def rescale_achievement_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store achievements with fractional runs rescaled to percentages; return per-run statistics."""
    rescaled_df, runs_df = rescale_runs(open_raw(spark, data_dir).achievements.read())
    stored_df = Warehouse(spark).store("rescaled_achievements", rescaled_df)
    run_stats_df = stored_df.groupBy("fetched_at").agg(
        count("*").alias("rows_kept"), avg("percent").alias("mean_percent")
    )
    return runs_df.join(run_stats_df, "fetched_at")


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed responses per source that were ok, empty, rate limited, failed or malformed."""
    return losses.summarize_response_outcomes(
        ExportReader(spark, data_dir).api_responses.read()
    )


def profile_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every path and type in the raw JSON, per feed and day."""
    export = ExportReader(spark, data_dir)
    return payloads.profile_payloads(
        export.api_responses.read(), export.list_responses.read()
    )
