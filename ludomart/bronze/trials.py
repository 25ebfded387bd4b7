"""Dry-run a load against an export, using a scratch warehouse."""

from pyspark.sql import DataFrame

from ludomart.bronze import load
from ludomart.sources.export import ExportReader
from ludomart.sources.warehouse import Warehouse


def preview_added_records(export: ExportReader, feed: str) -> DataFrame:
    """Load landed responses into a copy of the affected snapshots and return the new records."""
    responses = export.api_responses.read()
    snapshots = getattr(Warehouse(responses.sparkSession).raw, feed)
    response_range = load.compute_response_ranges(responses)[feed]
    snapshots.create(getattr(export, feed).read_days(response_range.days))
    return load.SNAPSHOT_FEEDS[feed](responses, snapshots, response_range)
