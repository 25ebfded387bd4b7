"""Rebuild the silver tables from raw data and report row counts for reconciliation."""

import logging
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ludomart.operators.dedupe import get_valid_rows
from ludomart.plans.status import TableLoadResult, skipped
from ludomart.session import run_concurrently
from ludomart.silver import achievements, games, player_counts, reviews
from ludomart.sources.locations import MissingSourceError
from ludomart.sources.warehouse import RawTables, Warehouse

logger = logging.getLogger(__name__)


class SilverTableSpec(NamedTuple):
    """A silver table's key, reader and transforms. Unlike `clean`, `tally` counts dropped rows."""

    key: tuple[str, ...]
    read: Callable[[RawTables], DataFrame]
    clean: Callable[[DataFrame], DataFrame]
    tally: Callable[[DataFrame], DataFrame]


SILVER_TABLES = {
    "games": SilverTableSpec(
        key=("appid",),
        read=lambda raw: raw.details.latest(),
        clean=games.clean_games,
        tally=games.tally_games,
    ),
    "player_counts": SilverTableSpec(
        key=player_counts.POLL_KEY,
        read=lambda raw: raw.player_counts.read(),
        clean=player_counts.clean_player_counts,
        tally=player_counts.tally_player_counts,
    ),
    "reviews": SilverTableSpec(
        key=reviews.FETCH_KEY,
        read=lambda raw: raw.reviews.latest(),
        clean=reviews.clean_reviews,
        tally=reviews.tally_reviews,
    ),
    "achievements": SilverTableSpec(
        key=achievements.ACHIEVEMENT_KEY,
        read=lambda raw: raw.achievements.read(),
        clean=achievements.clean_achievements,
        tally=achievements.tally_achievements,
    ),
}


def build_silver_table(
    raw: RawTables, warehouse: Warehouse, name: str
) -> TableLoadResult:
    """Overwrite one silver table. Raises `MissingSourceError` if its source does not exist.

    Row counts are observed in the write stage. This avoids a second pass and, unlike metrics
    collected before a shuffle, keeps them exact when lost tasks are recomputed.
    """
    spec = SILVER_TABLES[name]
    observation = Observation()
    observed = spec.tally(spec.read(raw)).observe(
        observation,
        F.sum("copies").alias("read"),
        F.sum("valid_copies").alias("valid"),
        count_if(col("valid_copies") > 0).alias("written"),
    )
    warehouse.table(name).overwrite(get_valid_rows(observed))
    num_read, num_valid, num_written = (
        observation.get.get(metric) or 0 for metric in ("read", "valid", "written")
    )
    counts = (num_read, num_read - num_valid, num_valid - num_written, num_written)
    logger.info(
        "Built %s: %d rows read, %d invalid, %d duplicate, %d written", name, *counts
    )
    return TableLoadResult("silver", name, "built", *counts)


def _build_or_skip(raw: RawTables, warehouse: Warehouse, name: str) -> TableLoadResult:
    try:
        return build_silver_table(raw, warehouse, name)
    except MissingSourceError as error:
        return skipped("silver", name, error)


def load_silver(
    raw: RawTables,
    warehouse: Warehouse,
    table_names: Iterable[str] = tuple(SILVER_TABLES),
) -> list[TableLoadResult]:
    """Rebuild the silver tables. A table whose source is missing is skipped and left unchanged."""
    jobs = [partial(_build_or_skip, raw, warehouse, name) for name in table_names]
    return run_concurrently(warehouse.spark, jobs)
