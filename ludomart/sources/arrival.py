"""Ingestion order for append-only raw data.

Spark does not preserve file order, so every raw row stores a sequence number in `ingest_seq`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.operators.numbering import number_and_count
from ludomart.sources.datasets import Dataset
from ludomart.sources.locations import Location

# Holds an empty marker file named after the highest sequence number of each write, so finding the
# next available number needs only a directory listing instead of a data scan.
_HIGH_WATER_MARK_DIR = "_ingest_seq"


def _get_max_ingest_seq(df: DataFrame) -> int:
    return df.agg(F.max("ingest_seq")).first()[0] or 0


def record_high_water_mark(location: Location, df: DataFrame) -> None:
    """Record the highest `ingest_seq` in `df` as a high-water mark of the dataset at `location`."""
    (location / _HIGH_WATER_MARK_DIR / str(_get_max_ingest_seq(df))).touch()


def assign_ingest_seq(
    dataset: Dataset, df: DataFrame, order: Sequence[str], stored: bool = False
) -> DataFrame | None:
    """Assign `ingest_seq` values above the dataset's high-water mark; return None if `df` is empty.

    The range is reserved before any data is written, so an interrupted write can leave a gap but
    never duplicate sequence numbers. For `stored`, see `number_and_count`.
    """
    marker_dir = dataset.location / _HIGH_WATER_MARK_DIR
    high_water_marks = [int(name) for name in marker_dir.names()]
    if not high_water_marks:
        high_water_marks = [
            _get_max_ingest_seq(dataset.read()) if dataset.exists() else 0
        ]
    numbered_df, row_count = number_and_count(
        df, order, "ingest_seq", max(high_water_marks) + 1, stored
    )
    if not row_count:
        return None
    (marker_dir / str(max(high_water_marks) + row_count)).touch()
    return numbered_df
