"""Run whole layers on an export. Each query builds a temporary warehouse and summarizes it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ludomart.bronze.load import import_export
from ludomart.functions.times import utc_day
from ludomart.gold import load as gold
from ludomart.plans.change_feed import refresh_batch
from ludomart.plans.refresh import rebuild, refresh
from ludomart.plans.status import summarize_loads
from ludomart.plans.tables import REPORTING_DAY, open_raw
from ludomart.session import checkpoint
from ludomart.silver import load as silver
from ludomart.sources.export import ExportReader
from ludomart.sources.warehouse import Warehouse


def refresh_warehouse(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Run bronze, silver and gold end to end and return the row count of each of the 17 tables."""
    export = ExportReader(spark, data_dir)
    warehouse = Warehouse(spark)
    import_export(export, warehouse)
    load_results = refresh(
        export.api_responses.read(), export.list_responses.read(), warehouse, today
    )
    return summarize_loads(warehouse, load_results).select(
        "layer", "table_name", "row_count"
    )


def gold_change_feed(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Load responses fetched before `today`, then the rest; return gold change counts per batch."""
    export = ExportReader(spark, data_dir)
    warehouse = Warehouse(spark)
    import_export(export, warehouse)
    is_before_today = utc_day(col("fetched_at")) < today
    batches = {
        1: (is_before_today, today - timedelta(days=1)),
        2: (~is_before_today, today),
    }
    for batch_id, (batch_filter, batch_date) in batches.items():
        api_df = export.api_responses.read()
        list_df = export.list_responses.read()
        refresh_batch(
            batch_id,
            api_df.where(batch_filter),
            list_df.where(batch_filter),
            warehouse,
            batch_date,
        )
    return warehouse["load_audit"].drop("dwh_load_timestamp")


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four silver tables from JSON snapshots and CSV logs and return load metrics."""
    warehouse = Warehouse(spark)
    sources = ["details", "player_counts", "reviews", "achievements"]
    import_export(ExportReader(spark, data_dir), warehouse, sources)
    load_results = silver.load_silver(warehouse.raw, warehouse)
    summary_df = summarize_loads(
        warehouse, load_results, ["apps", "timestamps", "with_reviews"]
    )
    return summary_df.drop("layer", "status", "row_count")


def load_gold(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Build the star schema from stored silver tables; return row, app and date counts per table."""
    warehouse = Warehouse(spark)
    silver.load_silver(open_raw(spark, data_dir), warehouse)
    summary_df = summarize_loads(
        warehouse, gold.load_gold(warehouse, today), ["apps", "dates"]
    )
    return summary_df.select("table_name", "row_count", "apps", "dates")


def refresh_missing_source(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Simulate a source outage: rebuild without the achievement log, then also without reviews.

    Returns each table's load status and resulting row count for both runs.
    """
    raw = open_raw(spark, data_dir)
    warehouse = Warehouse(spark)

    def rebuild_and_summarize(run_no: int) -> DataFrame:
        summary_df = summarize_loads(warehouse, rebuild(raw, warehouse, today))
        columns = ["layer", "table_name", "status", "row_count"]
        return checkpoint(summary_df.select(lit(run_no).alias("run_no"), *columns))

    # The temporary warehouse has no raw layer, so pointing a source at it makes that source missing.
    raw.achievements = warehouse.raw.achievements
    first_run_df = rebuild_and_summarize(1)
    raw.reviews = warehouse.raw.reviews
    return first_run_df.union(rebuild_and_summarize(2))
