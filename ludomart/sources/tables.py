"""Parquet tables that support overwrite, append and merge. Concurrent writers are not supported.

Every table is stored in partition directories, even if it has only one. This lets every write use
Spark's dynamic partition overwrite, which stages all files and commits by renaming directories. A
failed write leaves the table unchanged, and a write can read from the table it replaces.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ludomart.operators.shaping import conform_to_schema, union_all
from ludomart.schemas import Schema
from ludomart.sources.datasets import Dataset
from ludomart.sources.locations import SUCCESS_MARKER, Location

BUCKETS_CONFIG_KEY = "spark.ludomart.buckets"
DEFAULT_BUCKETS = 4

_BUCKETS_MARKER = "_BUCKETS_"
_OUTDATED_MARKER = "_OUTDATED"
_RECOVERED_MARKER = "_RECOVERED"
_SPARK_STAGING_PREFIX = ".spark-staging-"

Transform = Callable[[DataFrame], DataFrame]
PartitionPredicate = Callable[[str], bool]


class Table(Dataset):
    """A Parquet table, optionally partitioned by date, hash-bucketed or sorted by a column."""

    write_options = {"compression": "zstd"}

    def __init__(
        self,
        location: Location,
        schema: Schema,
        partition_by: str | None = None,
        sort_by: str | None = None,
        bucket_by: str | None = None,
    ):
        super().__init__(location, schema, partition_by)
        self.sort_by = sort_by
        self.bucket_by = bucket_by
        if bucket_by or not partition_by:
            self.levels.append("bucket")

    def read_or_empty(self) -> DataFrame:
        if self._unfinished_swaps():
            return self._read_folders(lambda _: True)
        return super().read_or_empty()

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        return self._read_folders(self._in_partitions(values))

    def overwrite(
        self, df: DataFrame, partitions: Iterable[object] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        self.recover()
        predicate = None if partitions is None else self._in_partitions(partitions)
        old_dirs = [
            self.location / name
            for name in filter(predicate, self._folders(self.location))
        ]
        for partition_dir in old_dirs:
            (partition_dir / _OUTDATED_MARKER).touch()
        self.replace_partitions(df)
        # A partition that still has its marker received no new rows, so clear it.
        for partition_dir in old_dirs:
            if (partition_dir / _OUTDATED_MARKER).exists():
                self._write_nothing(partition_dir)

    def append(self, df: DataFrame) -> None:
        """Atomically append to an unpartitioned table. An interrupted job adds no rows."""
        if self.partition_by or self.bucket_by:
            raise ValueError("A partitioned table takes new rows through merge()")
        with (
            self.location / f"bucket=added-{uuid.uuid4().hex}"
        ).created_at_once() as staging_dir:
            writer = conform_to_schema(df, self.schema).write.options(
                **self.write_options
            )
            writer.mode("append").parquet(str(staging_dir))
            (self.location / SUCCESS_MARKER).touch()

    def merge(self, df: DataFrame, merge_fn: Transform) -> list:
        """Upsert by writing `merge_fn(existing rows + df)`. Return the affected partitions, if any.

        Only the partitions and buckets present in `df` are read and rewritten. The merge is
        idempotent as long as `merge_fn` ignores duplicate rows.
        """
        self.recover()
        df = conform_to_schema(df, self.schema).persist()
        try:
            partition_keys = (
                self._bucketed(df).select(*self.levels).distinct().collect()
            )
            affected_paths = {
                "/".join(map("{}={}".format, self.levels, key))
                for key in partition_keys
            }
            existing_df = self._read_folders(affected_paths.__contains__)
            self.replace_partitions(merge_fn(existing_df.unionByName(df)))
        finally:
            df.unpersist()
        return sorted({key[0] for key in partition_keys}) if self.partition_by else []

    def recover(self) -> None:
        """Complete any write that was interrupted while committing its staged partitions."""
        for staging_dir in self._unfinished_swaps():
            staged_partitions = [
                staging_dir / name for name in self._folders(staging_dir)
            ]
            self.replace_partitions(self._load(staged_partitions, staging_dir))
            (staging_dir / _RECOVERED_MARKER).touch()

    def _unfinished_swaps(self) -> list[Location]:
        success_markers = self.location.glob(
            f"{_SPARK_STAGING_PREFIX}*/{SUCCESS_MARKER}"
        )
        staging_dirs = [
            self.location / marker.split("/")[0] for marker in success_markers
        ]
        return [
            path for path in staging_dirs if not (path / _RECOVERED_MARKER).exists()
        ]

    def _folders(self, root: Location) -> list[str]:
        return root.glob("/".join(f"{level}=*" for level in self.levels))

    def _in_partitions(self, values: Iterable[object]) -> PartitionPredicate:
        partition_names = {f"{self.partition_by}={value}" for value in values}
        return lambda path: path.split("/")[0] in partition_names

    def _read_folders(self, predicate: PartitionPredicate) -> DataFrame:
        """Read matching partitions, preferring staged copies left by an interrupted commit."""
        dfs, seen = [], set()
        for root in [*self._unfinished_swaps(), self.location]:
            names = [
                name
                for name in self._folders(root)
                if predicate(name) and name not in seen
            ]
            dfs.append(self._load([root / name for name in names], root))
            seen.update(names)
        return union_all(dfs)

    def _buckets(self) -> int:
        """Return the bucket count, read from the session config once and stored with the table."""
        for marker in self.location.glob(f"{_BUCKETS_MARKER}*"):
            return int(marker.removeprefix(_BUCKETS_MARKER))
        num_buckets = int(self.spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS)))
        (self.location / f"{_BUCKETS_MARKER}{num_buckets}").touch()
        return num_buckets

    def _bucketed(self, df: DataFrame) -> DataFrame:
        # Hash the sort column even for a single bucket: Spark would optimize a literal out of the
        # sort order and then re-sort by that literal alone.
        column = self.bucket_by or self.sort_by
        num_buckets = self._buckets() if self.bucket_by else 1
        bucket = pmod(xxhash64(column), lit(num_buckets)) if column else lit(0)
        return df.withColumn("bucket", bucket) if "bucket" in self.levels else df

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = self._bucketed(conform_to_schema(df, self.schema))
        if self.sort_by:
            return df.orderBy(*self.levels, self.sort_by)
        return (
            df.hint("rebalance", *self.levels)
            if self.partition_by or self.bucket_by
            else df
        )


class BatchTable(Table):
    """A table written one partition at a time, so no shuffle is needed before writing."""

    def _arranged(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema)
