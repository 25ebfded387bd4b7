"""Run the bronze, silver and gold layers in order, each reading the previous one's stored output."""

from datetime import date

from pyspark.sql import DataFrame

from ludomart.bronze.load import load_bronze
from ludomart.bronze.targets import TARGET_COUNT
from ludomart.gold.load import load_gold
from ludomart.plans.status import TableLoadResult
from ludomart.session import temporary_tables
from ludomart.silver.load import load_silver
from ludomart.sources.warehouse import RawTables, Warehouse


@temporary_tables()
def rebuild(raw: RawTables, warehouse: Warehouse, today: date) -> list[TableLoadResult]:
    """Rebuild the 4 silver and 13 gold tables, skipping those whose input does not exist."""
    return load_silver(raw, warehouse) + load_gold(warehouse, today)


def refresh(
    api_responses: DataFrame,
    list_responses: DataFrame,
    warehouse: Warehouse,
    today: date,
    target_count: int = TARGET_COUNT,
) -> list[TableLoadResult]:
    """Load landed responses into the raw layer, then rebuild silver and gold from it.

    Idempotent: rerunning it, even after an interruption at any stage, produces the same tables.
    """
    with temporary_tables():
        load_bronze(api_responses, list_responses, warehouse, target_count)
    return rebuild(warehouse.raw, warehouse, today)
