"""Readers for an export: a directory of raw tables and landed responses as `<name>.parquet`."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ludomart import schemas
from ludomart.operators.series import collect_distinct_days
from ludomart.sources.datasets import Dataset
from ludomart.sources.locations import Location


class ExportedTable(Dataset):
    """A table stored as a single Parquet file or a directory of Parquet files."""

    def exists(self) -> bool:
        return self.location.exists()


class ExportedSnapshots(ExportedTable):
    """A table that holds all dated snapshots of a source."""

    def days(self) -> list[date]:
        """Return the snapshot dates in ascending order."""
        return collect_distinct_days(self.read(), "snapshot_date")

    def versions(self) -> dict[date, str]:
        """Return a version string per snapshot date that changes whenever records are added."""
        versions_df = (
            self.read().groupBy("snapshot_date").agg(F.max("ingest_seq").cast("string"))
        )
        return dict(versions_df.collect())

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the snapshots for the given days. The filter is pushed down to the scan."""
        return self.read().where(col("snapshot_date").isin(*days))

    def latest(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.read_days(self.days()[-1:])


class ExportReader:
    """Read-only access to an export, with the same raw table interface as a warehouse."""

    def __init__(self, spark: SparkSession, export_dir: str):
        root = Location(spark, export_dir)
        self.catalog = ExportedSnapshots(root / "app_catalog.parquet", schemas.CATALOG)
        self.details = ExportedSnapshots(root / "app_details.parquet", schemas.DETAILS)
        self.reviews = ExportedSnapshots(
            root / "review_snapshots.parquet", schemas.REVIEW_SNAPSHOTS
        )
        self.owners = ExportedSnapshots(
            root / "owner_estimates.parquet", schemas.OWNER_SNAPSHOTS
        )
        self.player_counts = ExportedTable(
            root / "player_count_log.parquet", schemas.PLAYER_COUNT_LOG
        )
        self.achievements = ExportedTable(
            root / "achievement_log.parquet", schemas.ACHIEVEMENT_LOG
        )
        self.api_responses = ExportedTable(
            root / "api_responses.parquet", schemas.API_RESPONSES
        )
        self.list_responses = ExportedTable(
            root / "list_responses.parquet", schemas.LIST_RESPONSES
        )
        self.top_lists = self.list_responses
