"""Snapshot stores partitioned by UTC day, or by minute for the featured page."""

import hashlib
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from ludomart.operators.shaping import conform_to_schema
from ludomart.schemas import Schema
from ludomart.sources.arrival import record_high_water_mark
from ludomart.sources.datasets import COMPRESSED_TEXT_OPTIONS, Dataset
from ludomart.sources.locations import Location

_WITHDRAWN_MARKER = "_WITHDRAWN"

# Gzip files are not splittable, so cap the number of records per file.
RECORDS_PER_JSON_FILE = 10_000


class ParquetSnapshotStore(Dataset):
    """Daily Parquet snapshots, each written in full."""

    def __init__(self, location: Location, schema: Schema):
        super().__init__(location, schema, "snapshot_date")

    def exists(self) -> bool:
        return super().exists() or bool(self.partitions())

    def partitions(self) -> list[str]:
        markers = self.location.glob(f"{self.partition_by}=*/{_WITHDRAWN_MARKER}")
        withdrawn_days = {marker.split("/")[0].partition("=")[2] for marker in markers}
        return [day for day in super().partitions() if day not in withdrawn_days]

    def withdraw(self, day: date) -> None:
        """Clear and tombstone a day's snapshot so that it is treated as missing until rewritten."""
        if str(day) in self.partitions():
            self.clear_partition(day)
            (self._partition(day) / _WITHDRAWN_MARKER).touch()

    def days(self) -> list[date]:
        """Return the snapshot dates in ascending order."""
        self.require()
        return [date.fromisoformat(value) for value in self.partitions()]

    def versions(self) -> dict[date, str]:
        """Return a hash of each day's directory listing, which changes with every write."""
        listings = {day: " ".join(self._partition(day).names()) for day in self.days()}
        return {
            day: hashlib.sha256(names.encode()).hexdigest()
            for day, names in listings.items()
        }

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the snapshots for the given days."""
        return self.read_partitions(days)

    def latest(self) -> DataFrame:
        """Read the latest snapshot without scanning older partitions."""
        return self.read_days(self.days()[-1:])

    def create(self, df: DataFrame) -> None:
        """Atomically create the dataset from existing rows."""
        with self.location.created_at_once() as staging_dir:
            self._writer(conform_to_schema(df, self.schema)).mode("append").save(
                str(staging_dir)
            )
            if "ingest_seq" in self.schema:
                record_high_water_mark(staging_dir, df)


class JsonSnapshotStore(ParquetSnapshotStore):
    """Gzipped UTF-8 JSON Lines snapshots, appended to as each day's data is collected."""

    file_format = "json"
    write_options = {
        **COMPRESSED_TEXT_OPTIONS,
        "maxRecordsPerFile": RECORDS_PER_JSON_FILE,
    }

    def append(self, df: DataFrame) -> None:
        """Append records numbered by `assign_ingest_seq` to their daily partitions.

        Each partition gets one new batch directory, committed by a rename. Spark's built-in append
        would also commit partial output left by a killed job, duplicating those records.
        """
        staging_dir = self.location.new_folder("_draft")
        try:
            self._writer(conform_to_schema(df, self.schema)).mode("append").save(
                str(staging_dir)
            )
            for day_dir in (
                name
                for name in staging_dir.names()
                if name.startswith(self.partition_by)
            ):
                staging_dir.publish(
                    self.location / day_dir / f"batch-{uuid.uuid4().hex}", day_dir
                )
        finally:
            staging_dir.discard()


class MinuteDocumentStore(Dataset):
    """Stores one UTF-8 JSON document per UTC minute."""

    file_format = "json"

    def __init__(self, location: Location, schema: Schema):
        super().__init__(location, schema, "minute_key")

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Each row is written to its own file, so balance tasks by row count rather than by size.
        num_partitions = self.spark.sparkContext.defaultParallelism
        return conform_to_schema(df, self.schema).repartition(num_partitions)
