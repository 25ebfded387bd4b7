"""Command-line interface for loading, refreshing and querying a warehouse."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ludomart.bronze import load as bronze
from ludomart.bronze.adoption import adopt_files
from ludomart.bronze.targets import TARGET_COUNT
from ludomart.gold.load import load_gold
from ludomart.gold.star import GOLD_TABLES
from ludomart.plans.change_feed import refresh_batch
from ludomart.plans.extras import load_auxiliary_tables
from ludomart.plans.refresh import refresh
from ludomart.plans.status import summarize_loads
from ludomart.registry import discover_queries
from ludomart.schemas import RAW_TABLES
from ludomart.session import build_session
from ludomart.silver.load import SILVER_TABLES, load_silver
from ludomart.sources.export import ExportReader
from ludomart.sources.locations import Location, MissingSourceError
from ludomart.sources.warehouse import Warehouse
from ludomart.streaming.jobs import STREAMS
from ludomart.streaming.landing import read_landing

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _read_landed_responses(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    reader = ExportReader(spark, args.responses)
    return reader.api_responses.read(), reader.list_responses.read_or_empty()


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the raw layer from an export of Parquet tables."""
    bronze.import_export(
        ExportReader(spark, args.export), Warehouse(spark, args.warehouse)
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new records from a collector's CSV, JSON or Parquet files into a raw table."""
    adopt_files(
        Location(spark, args.files), Warehouse(spark, args.warehouse), args.table
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run bronze, silver and gold in order."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.batch is not None:
        return refresh_batch(
            args.batch,
            *_read_landed_responses(spark, args),
            warehouse,
            args.today,
            args.targets,
        )
    results = refresh(
        *_read_landed_responses(spark, args), warehouse, args.today, args.targets
    )
    return summarize_loads(warehouse, results)


def _bronze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load landed responses into the raw layer and select the next apps to poll."""
    return bronze.load_bronze(
        *_read_landed_responses(spark, args),
        Warehouse(spark, args.warehouse),
        args.targets,
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the silver tables from the raw layer."""
    warehouse = Warehouse(spark, args.warehouse)
    results = load_silver(warehouse.raw, warehouse, args.only or SILVER_TABLES)
    return summarize_loads(warehouse, results)


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the star schema from the silver tables."""
    warehouse = Warehouse(spark, args.warehouse)
    return summarize_loads(warehouse, load_gold(warehouse, args.today, args.only))


def _extras(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update the summary, history and quarantine tables."""
    warehouse = Warehouse(spark, args.warehouse)
    return summarize_loads(warehouse, load_auxiliary_tables(warehouse))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge landing files into a live table, once or continuously."""
    feed, job = STREAMS[args.table]
    stream_df = read_landing(feed, Location(spark, args.landing), args.files_per_batch)
    writer = job(stream_df, Warehouse(spark, args.warehouse))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the stored tables."""
    Warehouse(spark, args.warehouse).create_views()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a named query on a warehouse or an export."""
    query = discover_queries()[args.name]
    options = (
        {"today": args.today} if "today" in inspect.signature(query).parameters else {}
    )
    result = query(spark, args.data, **options)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ludomart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    parser.add_argument(
        "--today",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="the last day of the calendar; by default the UTC date",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_warehouse_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("warehouse", help="the warehouse folder")
        return subparser

    add_warehouse_command("import", _import).add_argument(
        "export", help="the folder with <table>.parquet"
    )

    adopt_parser = add_warehouse_command("adopt", _adopt)
    adopt_parser.add_argument("table", choices=[*RAW_TABLES, "featured"])
    adopt_parser.add_argument("files", help="a file or a folder of files")

    refresh_parser = add_warehouse_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--batch", type=int, help="publish the changes to gold under this batch id"
    )
    for subparser in (refresh_parser, add_warehouse_command("bronze", _bronze)):
        subparser.add_argument(
            "responses", help="the folder with api_responses.parquet"
        )
        subparser.add_argument(
            "--targets", type=int, default=TARGET_COUNT, help="apps to poll next"
        )

    add_warehouse_command("silver", _silver).add_argument(
        "--only", nargs="+", choices=SILVER_TABLES
    )
    add_warehouse_command("gold", _gold).add_argument(
        "--only", nargs="+", choices=GOLD_TABLES
    )
    add_warehouse_command("extras", _extras)

    stream_parser = add_warehouse_command("stream", _stream)
    stream_parser.add_argument("table", choices=STREAMS)
    stream_parser.add_argument("landing", help="the folder in which files land")
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    add_warehouse_command("sql", _sql).add_argument("statement")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see: ludomart list"
    )
    query_parser.add_argument("data", help="a warehouse or export folder")
    query_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )

    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(q).splitlines()[0]
            for name, q in discover_queries().items()
        }
        print("\n".join(f"{name:28} {summary}" for name, summary in summaries.items()))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ludomart").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except (MissingSourceError, FileExistsError) as error:
        print(f"ludomart: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.rows, truncate=60)
    return 0
