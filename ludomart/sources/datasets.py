"""Base class for stored datasets: a location, file format, schema and optional partitioning."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ludomart.operators.shaping import create_literal_df, conform_to_schema
from ludomart.schemas import Schema, to_ddl
from ludomart.sources.locations import SUCCESS_MARKER, Location, MissingSourceError

# Raw text compresses to a fifth of its size or less. Readers infer the codec from the file
# extension, so compressed and uncompressed files can share a directory.
COMPRESSED_TEXT_OPTIONS = {"compression": "gzip"}


class Dataset:
    """A directory of data files, with `column=value` partitions if `partition_by` is given."""

    file_format = "parquet"
    read_options: dict[str, object] = {}
    write_options: dict[str, object] = {}

    def __init__(
        self, location: Location, schema: Schema, partition_by: str | None = None
    ):
        self.location = location
        self.schema = schema
        self.partition_by = partition_by
        self.levels = [partition_by] if partition_by else []

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def exists(self) -> bool:
        """Return whether a write has completed here, even if it wrote no rows."""
        return (self.location / SUCCESS_MARKER).exists()

    def require(self) -> None:
        """Raise `MissingSourceError` unless the dataset exists."""
        if not self.exists():
            raise MissingSourceError(f"Nothing is stored at {self.location}")

    def read(self) -> DataFrame:
        """Read all rows, with the declared columns in schema order."""
        self.require()
        return self.read_or_empty()

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the dataset does not exist yet."""
        return self._load([self.location] if self.exists() else [])

    def partitions(self) -> list[str]:
        """List the partition values in lexicographic order, using only directory names."""
        prefix = f"{self.partition_by}="
        names = self.location.names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        requested = {str(value) for value in values}
        return self._load(
            [self._partition(v) for v in self.partitions() if v in requested]
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` and leave all others unchanged."""
        writer = self._writer(self._arranged(df)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(str(self.location))
        (self.location / SUCCESS_MARKER).touch()

    def clear_partition(self, value: object) -> None:
        """Write an empty partition, which a regular partitioned write cannot produce."""
        self._write_nothing(self._partition(value))

    def _write_nothing(self, directory: Location) -> None:
        empty_df = self._load([]).drop(*self.levels)
        empty_df.write.format(self.file_format).mode("overwrite").save(str(directory))

    def _partition(self, value: object) -> Location:
        return self.location / f"{self.partition_by}={value}"

    def _load(
        self, paths: list[Location], base_path: Location | None = None
    ) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.format(self.file_format).schema(to_ddl(self.schema))
        if self.partition_by:
            reader = reader.option("basePath", str(base_path or self.location))
        df = reader.options(**self.read_options).load([str(path) for path in paths])
        return conform_to_schema(df, self.schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to coalesce small partitions and split skewed ones."""
        df = conform_to_schema(df, self.schema)
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).options(**self.write_options)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        return writer.partitionBy(*self.levels) if self.levels else writer
