"""Look up silver and gold tables by name, from either a warehouse or an export."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ludomart.bronze.decode import load_featured_pages
from ludomart.bronze.load import ingest_featured
from ludomart.gold.featured import fact_featured
from ludomart.gold.load import load_gold, select_gold_steps
from ludomart.silver.load import SILVER_TABLES, load_silver
from ludomart.sources.export import ExportReader
from ludomart.sources.locations import Location
from ludomart.sources.warehouse import RawTables, Warehouse

# Default `today` for named queries, fixed so that reruns are reproducible.
REPORTING_DAY = date(2026, 2, 2)


class DerivedTables:
    """Tables exposed as lazy DataFrames over raw data, for querying without building a warehouse.

    Column pruning means each query reads only the raw columns it needs.
    """

    def __init__(self, raw: RawTables, today: date):
        self._raw = raw
        self._today = today
        self._plans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans.update(self._derive(name))
        return self._plans[name]

    def _derive(self, name: str) -> dict[str, DataFrame]:
        if silver_spec := SILVER_TABLES.get(name):
            return {name: silver_spec.clean(silver_spec.read(self._raw))}
        for step in select_gold_steps(self._today, [name]):
            return dict(zip(step.tables, step.build(self[step.source]), strict=True))
        raise KeyError(f"No silver or gold table is called {name}")


Tables = Warehouse | DerivedTables


def open_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Return the raw tables of the warehouse or export in `data_dir`."""
    if (Location(spark, data_dir) / "bronze").exists():
        return Warehouse(spark, data_dir).raw
    return ExportReader(spark, data_dir)


def open_featured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the promotion fact from stored featured pages, ingesting them first for an export."""
    raw = open_raw(spark, data_dir)
    if isinstance(raw, ExportReader):
        responses_df = raw.list_responses.read()
        raw = Warehouse(spark).raw
        ingest_featured(responses_df, raw.featured)
    return fact_featured(load_featured_pages(raw))


def open_tables(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> Tables:
    """Return the stored tables if the gold layer exists, otherwise derive them from raw data."""
    if (Location(spark, data_dir) / "gold").exists():
        return Warehouse(spark, data_dir)
    return DerivedTables(open_raw(spark, data_dir), today)


def open_or_build_warehouse(
    spark: SparkSession,
    data_dir: str,
    layer: Literal["silver", "gold"],
    today: date = REPORTING_DAY,
) -> Warehouse:
    """Open the warehouse in `data_dir` if it contains `layer`, otherwise build a temporary one."""
    if (Location(spark, data_dir) / layer).exists():
        return Warehouse(spark, data_dir)
    warehouse = Warehouse(spark)
    load_silver(open_raw(spark, data_dir), warehouse)
    if layer == "gold":
        load_gold(warehouse, today)
    return warehouse
