"""Warehouse storage layout. Each dataset is stored at `<root>/<layer>/<name>`."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ludomart import schemas
from ludomart.session import create_scratch_dir
from ludomart.sources.export import ExportReader
from ludomart.sources.locations import Location
from ludomart.sources.logs import CsvLog
from ludomart.sources.snapshots import (
    JsonSnapshotStore,
    MinuteDocumentStore,
    ParquetSnapshotStore,
)
from ludomart.sources.tables import BatchTable, Table


class TableSpec(NamedTuple):
    """The layer, schema and physical layout of a table."""

    layer: str
    schema: schemas.Schema
    partition_by: str | None = None
    sort_by: str | None = None
    bucket_by: str | None = None


TABLES = {
    "targets": TableSpec("bronze", schemas.TARGETS),
    "games": TableSpec("silver", schemas.GAMES),
    "player_counts": TableSpec("silver", schemas.PLAYER_COUNTS),
    "reviews": TableSpec("silver", schemas.REVIEWS),
    "achievements": TableSpec("silver", schemas.ACHIEVEMENTS),
    "rescaled_achievements": TableSpec("silver", schemas.ACHIEVEMENTS),
    "owner_estimates": TableSpec("silver", schemas.OWNER_ESTIMATES),
    "review_texts": TableSpec("silver", schemas.REVIEW_TEXTS),
    "quarantine": TableSpec("silver", schemas.QUARANTINE),
    "dim_game": TableSpec("gold", schemas.DIM_GAME),
    "dim_genre": TableSpec("gold", schemas.DIM_GENRE, sort_by="genre_id"),
    "game_genre": TableSpec("gold", schemas.GAME_GENRE),
    "dim_category": TableSpec("gold", schemas.DIM_CATEGORY, sort_by="category_id"),
    "game_category": TableSpec("gold", schemas.GAME_CATEGORY),
    "dim_developer": TableSpec("gold", schemas.DIM_DEVELOPER),
    "game_developer": TableSpec("gold", schemas.GAME_DEVELOPER),
    "dim_publisher": TableSpec("gold", schemas.DIM_PUBLISHER),
    "game_publisher": TableSpec("gold", schemas.GAME_PUBLISHER),
    "dim_date": TableSpec("gold", schemas.DIM_DATE),
    "fact_player_count": TableSpec(
        "gold", schemas.FACT_PLAYER_COUNT, partition_by="date_id"
    ),
    "fact_reviews": TableSpec("gold", schemas.FACT_REVIEWS),
    "fact_achievements": TableSpec(
        "gold", schemas.FACT_ACHIEVEMENTS, partition_by="date_id"
    ),
    "fact_featured": TableSpec("gold", schemas.FACT_FEATURED),
    "fact_game_metrics": TableSpec("gold", schemas.FACT_GAME_METRICS),
    "daily_player_stats": TableSpec("gold", schemas.DAILY_PLAYER_STATS),
    "load_audit": TableSpec("changes", schemas.LOAD_AUDIT),
    "review_history": TableSpec("history", schemas.REVIEW_HISTORY),
    "price_history": TableSpec("history", schemas.PRICE_HISTORY),
    "known_games": TableSpec("history", schemas.KNOWN_GAMES),
    "known_games_snapshots": TableSpec("history", schemas.MERGED_SNAPSHOTS),
    "known_developers": TableSpec("history", schemas.KNOWN_DEVELOPERS),
    "known_publishers": TableSpec("history", schemas.KNOWN_PUBLISHERS),
    "live_player_count": TableSpec(
        "live", schemas.LIVE_PLAYER_COUNT, "date_id", bucket_by="appid"
    ),
    "current_players": TableSpec("live", schemas.CURRENT_PLAYERS, bucket_by="appid"),
    "closing_counts": TableSpec(
        "live", schemas.CLOSING_COUNTS, "stat_date", bucket_by="appid"
    ),
    "genre_activity": TableSpec(
        "live", schemas.GENRE_ACTIVITY, partition_by="stat_date"
    ),
    "review_totals": TableSpec("live", schemas.LIVE_REVIEW_TOTALS, bucket_by="appid"),
    "response_health": TableSpec(
        "live", schemas.RESPONSE_HEALTH, partition_by="window_date"
    ),
}

# Lineage columns linking a raw row to its source response or file. Null for imported rows.
_RESPONSE_SEQ_SCHEMA = {"response_seq": "bigint"}
_FILE_POSITION_SCHEMA = {"source_file": "string", "record_no": "bigint"}
_RAW_RESPONSE_SCHEMA = {
    **_RESPONSE_SEQ_SCHEMA,
    **_FILE_POSITION_SCHEMA,
    "requested_appid": "bigint",
    "payload": "string",
}


class RawLayer:
    """The bronze layer: raw, uncleaned data from the collectors."""

    def __init__(self, root: Location):
        self.catalog = ParquetSnapshotStore(root / "catalog", schemas.CATALOG)
        self.details = JsonSnapshotStore(
            root / "details", schemas.DETAILS | _RAW_RESPONSE_SCHEMA
        )
        self.reviews = JsonSnapshotStore(
            root / "reviews", schemas.REVIEW_SNAPSHOTS | _RAW_RESPONSE_SCHEMA
        )
        self.owners = JsonSnapshotStore(
            root / "owners", schemas.OWNER_SNAPSHOTS | _RAW_RESPONSE_SCHEMA
        )
        self.player_counts = CsvLog(
            root / "player_counts", schemas.PLAYER_COUNT_LOG | _RESPONSE_SEQ_SCHEMA
        )
        self.achievements = CsvLog(
            root / "achievements",
            schemas.ACHIEVEMENT_LOG | _RESPONSE_SEQ_SCHEMA | {"pos": "int"},
        )
        self.featured = MinuteDocumentStore(root / "featured", schemas.FEATURED)
        self.top_lists = Table(root / "top_lists", schemas.LIST_RESPONSES)
        self.catalog_pages = Table(
            root / "catalog_pages", schemas.CATALOG_PAGES, "snapshot_date"
        )
        self.imported_catalog = ParquetSnapshotStore(
            root / "imported_catalog", schemas.CATALOG
        )


RawTables = RawLayer | ExportReader


class Warehouse:
    """A warehouse directory. With no root, uses a scratch directory removed on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, root) if root else create_scratch_dir(spark, "warehouse")
        )
        self.raw = RawLayer(self.root / "bronze")

    def table(self, name: str) -> Table:
        spec = TABLES[name]
        location = self.root / spec.layer / name
        return Table(
            location, spec.schema, spec.partition_by, spec.sort_by, spec.bucket_by
        )

    def change_log(self, name: str) -> Table:
        """Return the change log of a gold table, partitioned by batch ID."""
        schema = schemas.CHANGE_METADATA | TABLES[name].schema
        return BatchTable(self.root / "changes" / name, schema, "dwh_batch_id")

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.table(name).overwrite(df)
        return self[name]

    def create_views(self) -> None:
        """Register each existing table as a Spark SQL temporary view with the same name."""
        for name in TABLES:
            if self.table(name).exists():
                self[name].createOrReplaceTempView(name)
