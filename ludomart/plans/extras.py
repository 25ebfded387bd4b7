"""Update the auxiliary tables outside the star schema after a refresh."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from ludomart.bronze.decode import load_featured_pages
from ludomart.gold import measures
from ludomart.gold.featured import fact_featured
from ludomart.history import changes, dimensions
from ludomart.plans.status import TableLoadResult, skipped
from ludomart.quality.losses import find_quarantined_rows
from ludomart.session import run_concurrently, temporary_tables
from ludomart.silver.achievements import rescale_runs
from ludomart.silver.owners import clean_owner_estimates
from ludomart.silver.reviews import review_texts
from ludomart.sources.locations import MissingSourceError
from ludomart.sources.tables import Table
from ludomart.sources.warehouse import TABLES, Warehouse

TableUpdater = Callable[[Table], None]


def _build_table_updaters(warehouse: Warehouse) -> dict[str, TableUpdater]:
    raw = warehouse.raw

    def overwrite_with(build_df: Callable[[], DataFrame]) -> TableUpdater:
        return lambda table: table.overwrite(build_df())

    def make_company_appender(role: str) -> TableUpdater:
        return lambda table: dimensions.append_new_companies(
            raw.details.read(), table, role
        )

    def build_game_metrics() -> DataFrame:
        input_tables = (
            "dim_game",
            "fact_player_count",
            "fact_reviews",
            "fact_achievements",
        )
        return measures.game_metrics(*(warehouse[name] for name in input_tables))

    def build_daily_player_stats() -> DataFrame:
        return measures.daily_player_stats(warehouse["fact_player_count"])

    def build_quarantine() -> DataFrame:
        return find_quarantined_rows(raw.player_counts.read(), raw.achievements.read())

    merged_snapshots = warehouse.table("known_games_snapshots")
    return {
        "owner_estimates": overwrite_with(
            lambda: clean_owner_estimates(raw.owners.latest())
        ),
        "review_texts": overwrite_with(lambda: review_texts(raw.reviews.read())),
        "rescaled_achievements": overwrite_with(
            lambda: rescale_runs(raw.achievements.read()).rows
        ),
        "quarantine": overwrite_with(build_quarantine),
        "fact_featured": overwrite_with(
            lambda: fact_featured(load_featured_pages(raw))
        ),
        "fact_game_metrics": overwrite_with(build_game_metrics),
        "daily_player_stats": overwrite_with(build_daily_player_stats),
        "review_history": overwrite_with(
            lambda: changes.review_history(raw.reviews.read())
        ),
        "price_history": overwrite_with(
            lambda: dimensions.price_history(raw.details.read())
        ),
        "known_games": lambda table: dimensions.upsert_games(
            raw.details, table, merged_snapshots
        ),
        "known_developers": make_company_appender("developer"),
        "known_publishers": make_company_appender("publisher"),
    }


@temporary_tables()
def _update_or_skip(
    warehouse: Warehouse, name: str, update: TableUpdater
) -> TableLoadResult:
    layer = TABLES[name].layer
    try:
        update(warehouse.table(name))
    except MissingSourceError as error:
        return skipped(layer, name, error)
    return TableLoadResult(layer, name, "built")


def load_auxiliary_tables(warehouse: Warehouse) -> list[TableLoadResult]:
    """Update the summary, history and quarantine tables, skipping those whose input is missing."""
    jobs = [
        partial(_update_or_skip, warehouse, *item)
        for item in _build_table_updaters(warehouse).items()
    ]
    return run_concurrently(warehouse.spark, jobs)
