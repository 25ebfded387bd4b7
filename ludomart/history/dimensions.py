"""Dimension tables that persist across snapshots.

The star schema is rebuilt from the latest snapshot only, so an interrupted collection run drops
games from it and a new name shifts its surrogate keys. These tables never lose rows.
"""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, row_number

from ludomart import schemas
from ludomart.operators.dedupe import keep_last
from ludomart.operators.dimensions import explode_names
from ludomart.operators.numbering import number_and_count
from ludomart.operators.series import differs_from_previous
from ludomart.operators.shaping import create_literal_df
from ludomart.silver.games import clean_games_by_snapshot
from ludomart.sources.export import ExportedSnapshots
from ludomart.sources.snapshots import ParquetSnapshotStore
from ludomart.sources.tables import Table

TRACKED_COLUMNS = ("name", "is_free", "price_final", "currency", "release_date")


def _merge_observations(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge each game's stored row and newer observations, in date order, into one row."""
    stored_days = stored.select("appid", col("last_seen").alias("stored_day"))
    is_newer = col("stored_day").isNull() | (col("last_seen") > col("stored_day"))
    newer = (
        observations.join(stored_days, "appid", "left")
        .where(is_newer)
        .drop("stored_day")
    )
    window = Window.partitionBy("appid").orderBy("last_seen")
    changed = coalesce(
        differs_from_previous(TRACKED_COLUMNS, window).cast("int"), lit(0)
    )
    return keep_last(
        stored.unionByName(newer).withColumn("changes", col("changes") + changed),
        ["appid"],
        ["last_seen"],
        first_seen=F.min("first_seen"),
        changes=F.sum("changes"),
    )


def _can_merge_incrementally(
    stored: DataFrame, observations: DataFrame, first_day: date
) -> bool:
    """Return whether observations from `first_day` onward only extend the merged history."""
    latest_day = stored.agg(F.max("last_seen")).first()[0]
    if latest_day != first_day:
        return latest_day is None or latest_day < first_day
    columns = ["appid", *TRACKED_COLUMNS, "last_seen"]
    latest_rows = stored.where(col("last_seen") == latest_day).select(*columns)
    return latest_rows.subtract(observations.select(*columns)).isEmpty()


def _extract_observations(records: DataFrame) -> DataFrame:
    return clean_games_by_snapshot(records).select(
        "appid",
        *TRACKED_COLUMNS,
        col("snapshot_date").alias("first_seen"),
        col("snapshot_date").alias("last_seen"),
        lit(0).cast("bigint").alias("changes"),
    )


def upsert_games(
    details: ParquetSnapshotStore | ExportedSnapshots, games: Table, merge_log: Table
) -> None:
    """Upsert every new or extended snapshot into `games`, then record it in `merge_log`.

    All pending snapshots are merged in one pass. Observations no newer than a game's stored row are
    skipped, so retrying after a failure between the two writes is idempotent, and a resumed day
    adds only its additional games. Late-arriving records that predate merged ones would change the
    event order, so they trigger a full rebuild from all snapshots.
    """
    processed = set(map(tuple, merge_log.read_or_empty().collect()))
    pending = dict(sorted(details.versions().items() - processed))
    if not pending:
        return
    stored = games.read_or_empty()
    observations = _extract_observations(details.read_days(pending))
    if not _can_merge_incrementally(stored, observations, min(pending)):
        stored = stored.limit(0)
        observations = _extract_observations(details.read())
    games.overwrite(_merge_observations(stored, observations))
    merge_log.append(create_literal_df(games.spark, pending.items(), merge_log.schema))


def append_new_companies(
    records: DataFrame, companies: Table, role: Literal["developer", "publisher"]
) -> None:
    """Append companies first seen in these snapshots, leaving existing IDs unchanged."""
    id_col, name_col = f"{role}_id", f"{role}_name"
    existing = companies.read_or_empty()
    new_companies = (
        explode_names(
            clean_games_by_snapshot(records), "snapshot_date", f"{role}s", name_col
        )
        .groupBy(name_col)
        .agg(F.min("snapshot_date").alias("first_seen"))
        .join(existing, name_col, "left_anti")
    )
    max_id = existing.agg(F.max(id_col)).first()[0] or 0
    numbered, count = number_and_count(
        new_companies, ["first_seen", name_col], id_col, start=max_id + 1
    )
    if count:
        companies.append(numbered)


def price_history(records: DataFrame) -> DataFrame:
    """Build each game's SCD Type 2 price history. A null price also counts as a version.

    A game's absence from a snapshot says nothing about its price, so it does not close a version.
    """
    window = Window.partitionBy("appid").orderBy("snapshot_date")
    is_new_version = coalesce(
        differs_from_previous(["price_final", "currency"], window), lit(True)
    )
    versions = (
        clean_games_by_snapshot(records)
        .withColumn("starts", is_new_version)
        .where("starts")
    )
    valid_to = lead("snapshot_date").over(window)
    scd_columns = {
        "version_no": row_number().over(window),
        "valid_from": col("snapshot_date"),
        "valid_to": valid_to,
        "is_current": valid_to.isNull(),
    }
    return versions.withColumns(scd_columns).select(*schemas.PRICE_HISTORY)
