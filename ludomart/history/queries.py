"""History jobs. Jobs that persist a table write it to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ludomart import schemas
from ludomart.bronze.decode import load_featured_pages
from ludomart.history import changes, dimensions, increments
from ludomart.plans.tables import open_raw
from ludomart.sources import flat_files
from ludomart.sources.warehouse import Warehouse


def upsert_dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game across all snapshots with its latest values and change count."""
    warehouse = Warehouse(spark)
    games = warehouse.table("known_games")
    merge_log = warehouse.table("known_games_snapshots")
    dimensions.upsert_games(open_raw(spark, data_dir).details, games, merge_log)
    return games.read_or_empty()


def stable_developer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every developer ever seen, with a surrogate key that is stable across snapshots."""
    developers = Warehouse(spark).table("known_developers")
    dimensions.append_new_companies(
        open_raw(spark, data_dir).details.read(), developers, "developer"
    )
    return developers.read_or_empty()


def stable_publisher_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every publisher ever seen, with a surrogate key that is stable across snapshots."""
    publishers = Warehouse(spark).table("known_publishers")
    dimensions.append_new_companies(
        open_raw(spark, data_dir).details.read(), publishers, "publisher"
    )
    return publishers.read_or_empty()


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's price versions with their validity periods."""
    versions = dimensions.price_history(open_raw(spark, data_dir).details.read())
    return Warehouse(spark).store("price_history", versions)


def merge_player_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last 10% of the log into a fact table built from the rest; return the changes."""
    log_rows = open_raw(spark, data_dir).player_counts.read()
    min_seq, max_seq = log_rows.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    is_new = col("ingest_seq") > (
        0 if max_seq is None else max_seq - (max_seq - min_seq) // 10
    )
    fact = Warehouse(spark).table("live_player_count")
    increments.rebuild_poll_fact(log_rows.where(~is_new), fact)
    return increments.merge_polls_and_report(log_rows.where(is_new), fact)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps added, removed or renamed between consecutive catalog snapshots."""
    catalog = open_raw(spark, data_dir).catalog
    return changes.catalog_changes(catalog.read(), catalog.days())


def top_list_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily top-list ranks with each app's rank change since the previous list."""
    return changes.top_list_moves(open_raw(spark, data_dir).top_lists.read())


def featured_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods in which each app appeared in a featured-page section."""
    return changes.featured_spells(load_featured_pages(open_raw(spark, data_dir)))


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review totals over time, built from all snapshots archived as dated JSON arrays."""
    warehouse = Warehouse(spark)
    archive_dir = warehouse.root / "review_archive"
    flat_files.write_json_arrays(open_raw(spark, data_dir).reviews.read(), archive_dir)
    records = flat_files.read_json_arrays(archive_dir, schemas.REVIEW_SNAPSHOTS)
    return warehouse.store("review_history", changes.review_history(records))


def review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's rate of new reviews between fetches and their positive share."""
    return changes.review_velocity(
        changes.review_history(open_raw(spark, data_dir).reviews.read())
    )
