"""Replay stored data through the streaming jobs, in a scratch warehouse, and return the tables."""

from pyspark.sql import DataFrame, SparkSession

from ludomart.plans.tables import open_raw, open_tables
from ludomart.sources.export import ExportReader
from ludomart.sources.warehouse import Warehouse
from ludomart.streaming.jobs import STREAMS
from ludomart.streaming.landing import POLL_FEED, replay


def _read_replayed_table(
    warehouse: Warehouse, data_dir: str, table_name: str
) -> DataFrame:
    feed, job = STREAMS[table_name]
    if feed is POLL_FEED:
        source_df = open_raw(warehouse.spark, data_dir).player_counts.read()
    else:
        source_df = ExportReader(warehouse.spark, data_dir).api_responses.read()
    replay(
        source_df,
        feed,
        warehouse.root / "landing",
        lambda stream: job(stream, warehouse),
    )
    return warehouse.table(table_name).read_or_empty().drop("ingest_seq", "window_date")


def stream_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player-count fact table from streamed log files, including late corrections."""
    return _read_replayed_table(Warehouse(spark), data_dir, "live_player_count")


def stream_current_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's latest player count from the poll stream."""
    return _read_replayed_table(Warehouse(spark), data_dir, "current_players")


def stream_genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily player totals per genre from the poll stream and the genre bridge table."""
    warehouse = Warehouse(spark)
    warehouse.table("game_genre").overwrite(open_tables(spark, data_dir)["game_genre"])
    return _read_replayed_table(warehouse, data_dir, "genre_activity")


def stream_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's latest review totals directly from the response stream."""
    return _read_replayed_table(Warehouse(spark), data_dir, "review_totals")


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and rate limits per source in one-hour windows sliding every 15 minutes."""
    return _read_replayed_table(Warehouse(spark), data_dir, "response_health")
