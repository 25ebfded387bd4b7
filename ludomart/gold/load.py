"""Rebuild the star schema from the stored silver tables."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from ludomart.gold.star import GoldStep, gold_steps
from ludomart.plans.status import TableLoadResult, skipped
from ludomart.session import run_concurrently
from ludomart.sources.locations import MissingSourceError
from ludomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _run_step(warehouse: Warehouse, step: GoldStep) -> list[TableLoadResult]:
    try:
        source_df = warehouse[step.source]
    except MissingSourceError as error:
        return [skipped("gold", name, error) for name in step.tables]
    outputs = zip(step.tables, step.build(source_df), strict=True)
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.table(name).overwrite, df) for name, df in outputs],
    )
    logger.info("Built %s", " and ".join(step.tables))
    return [TableLoadResult("gold", name, "built") for name in step.tables]


def select_gold_steps(today: date, tables: Collection[str] | None) -> list[GoldStep]:
    """Return the steps that build the given gold tables, or all steps if `tables` is None."""
    return [
        s for s in gold_steps(today) if tables is None or set(s.tables) & set(tables)
    ]


def load_gold(
    warehouse: Warehouse, today: date, tables: Collection[str] | None = None
) -> list[TableLoadResult]:
    """Rebuild all gold tables, or only the given tables and their paired dimensions or bridges.

    A table whose silver input is missing is skipped and retains its existing data.
    """
    jobs = [
        partial(_run_step, warehouse, step) for step in select_gold_steps(today, tables)
    ]
    return [
        result
        for step_results in run_concurrently(warehouse.spark, jobs)
        for result in step_results
    ]
