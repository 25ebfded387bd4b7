"""End-to-end tests of warehouse loads, run through the CLI."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ludomart import schemas
from ludomart.bronze.load import import_export
from ludomart.cli import main
from ludomart.gold.star import GOLD_TABLES
from ludomart.plans import queries
from ludomart.plans.refresh import rebuild
from ludomart.registry import discover_queries
from ludomart.silver.load import SILVER_TABLES
from ludomart.sources.export import ExportReader
from ludomart.sources.logs import CsvLog
from ludomart.sources.warehouse import Warehouse
from tests.builders import (
    EXPORT_TABLES,
    player_count_response,
    make_df,
    page,
    poll_record,
    write_export,
)
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows

TODAY = date(2026, 2, 2)


def run(*args):
    return main(["--today", str(TODAY), *map(str, args)])


@pytest.fixture(scope="module")
def enlarged_dir(spark, sample_dir, tmp_path_factory):
    """Export the sample's raw tables with its API responses appended in plain Python."""
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in EXPORT_TABLES
    }

    def append_rows(table, statement, columns, order_by, build_record):
        max_seq = max(row["ingest_seq"] for row in tables[table])
        rows = fetch_sql_rows(
            sample_dir, statement, f"SELECT {columns} FROM result ORDER BY {order_by}"
        )
        tables[table] += [
            build_record(*row) | {"ingest_seq": n}
            for n, row in enumerate(rows, max_seq + 1)
        ]

    def build_details(appid, fetched_at, entry):
        data = {"type": None} | json.loads(entry)["data"]
        age = data.get("required_age")
        return page(
            appid,
            fetched_at.date(),
            fetched_at.isoformat(),
            **data | {"required_age": f"{age}"},
        )

    def build_reviews(appid, extracted_at, payload):
        summary = {
            k: str(v) for k, v in json.loads(payload).get("query_summary", {}).items()
        }
        return page(
            appid, extracted_at.date(), extracted_at.isoformat(), query_summary=summary
        )

    def build_log_record(appid, fetched_at, value, name=None):
        values = dict.fromkeys(["player_count", "percent"], str(value))
        return {
            "appid": appid,
            "fetched_at": fetched_at.isoformat(),
            "achievement_name": name,
            **values,
        }

    append_rows(
        "app_details",
        "added_details",
        "appid, fetched_at, entry",
        "ingest_seq",
        build_details,
    )
    append_rows(
        "review_snapshots",
        "ingest_reviews",
        "source_appid, extracted_at, payload",
        "1",
        build_reviews,
    )
    count_columns = "appid, fetched_at, player_count"
    achievement_columns = "appid, fetched_at, percent, achievement_name"
    append_rows(
        "player_count_log",
        "ingest_player_counts",
        count_columns,
        "response_seq",
        build_log_record,
    )
    append_rows(
        "achievement_log",
        "ingest_achievements",
        achievement_columns,
        "response_seq, pos",
        build_log_record,
    )
    return write_export(tmp_path_factory.mktemp("enlarged"), **tables)


@pytest.fixture(scope="module")
def refreshed(spark, sample_dir, tmp_path_factory):
    """Return a warehouse whose first refresh was interrupted during the bronze load and rerun."""
    root = tmp_path_factory.mktemp("warehouse")
    original_append = CsvLog.append

    def fail_on_achievements(log, rows, order):
        if "percent" in log.schema:
            raise InterruptedError
        return original_append(log, rows, order)

    assert run("import", root, sample_dir) == 0
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CsvLog, "append", fail_on_achievements)
        run("refresh", root, sample_dir)
    assert run("import", root, sample_dir) == 0
    assert run("refresh", root, sample_dir) == 0
    return Warehouse(spark, str(root))


def test_refresh_row_counts_include_ingested_responses(spark, sample_dir, enlarged_dir):
    silver_sql = "SELECT 'silver', table_name, rows_written FROM result"
    gold_sql = "SELECT 'gold', table_name, row_count FROM result"
    assert_rows_equal(
        queries.refresh_warehouse(spark, sample_dir),
        fetch_sql_rows(enlarged_dir, "load_silver", silver_sql)
        + fetch_sql_rows(enlarged_dir, "load_gold", gold_sql),
    )


def test_restarted_refresh_has_no_missing_or_duplicate_rows(
    spark, refreshed, enlarged_dir
):
    for name in ("details", "reviews", "player_counts", "achievements"):
        expected = getattr(ExportReader(spark, enlarged_dir), name).read().count()
        assert getattr(refreshed.raw, name).read().count() == expected
    for name in SILVER_TABLES:
        assert_matches_sql(refreshed[name], enlarged_dir, f"silver_{name}")
    for name in GOLD_TABLES:
        assert_matches_sql(refreshed[name], enlarged_dir, name)
    assert refreshed["targets"].count() == 600


def test_extras_and_reports_run_on_stored_warehouse(
    spark, refreshed, enlarged_dir, tmp_path
):
    assert run("extras", refreshed.root) == 0
    for name in (
        "fact_game_metrics",
        "daily_player_stats",
        "price_history",
        "review_history",
    ):
        assert_matches_sql(refreshed[name], enlarged_dir, name)
    assert_matches_sql(refreshed["known_games"], enlarged_dir, "upsert_dim_game")

    output = tmp_path / "report"
    assert (
        run("query", "report_genre_popularity", refreshed.root, "--output", output) == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(output)), enlarged_dir, "report_genre_popularity"
    )


@pytest.mark.parametrize("name", ["top_list_moves", "featured_spells", "fact_featured"])
def test_list_history_queries_read_from_warehouse(spark, refreshed, sample_dir, name):
    assert_matches_sql(
        discover_queries()[name](spark, str(refreshed.root)), sample_dir, name
    )


def test_target_selection_reads_from_warehouse(spark, refreshed):
    root = str(refreshed.root)
    targets = refreshed["targets"]
    assert_rows_equal(discover_queries()["select_targets"](spark, root), targets)
    assert_rows_equal(
        discover_queries()["popular_quota"](spark, root),
        targets.where("pos <= 60").drop("pool"),
    )


def test_initial_refresh_requires_only_api_responses(
    warehouse, tmp_path, capsys, new_scratch_tables
):
    landing_dir = write_export(
        tmp_path / "landed", api_responses=[player_count_response(1, 5)]
    )
    assert run("refresh", warehouse.root, landing_dir) == 0
    assert_rows_equal(
        warehouse["fact_player_count"].select("appid", "player_count"), [(1, 5)]
    )
    assert capsys.readouterr().out.count("skipped") == 15
    assert new_scratch_tables() == 0


def test_individual_tables_can_be_built_and_queried(spark, warehouse, tmp_path, capsys):
    export = write_export(
        tmp_path / "export", app_details=[page(1, developers=["Zed", "Acme"])]
    )
    run("import", warehouse.root, export)
    run("silver", warehouse.root, "--only", "games")
    run("gold", warehouse.root, "--only", "game_developer")
    assert (warehouse.root / "silver").names() == ["games"]
    assert (warehouse.root / "gold").names() == ["dim_developer", "game_developer"]
    run(
        "sql",
        warehouse.root,
        "SELECT developer_name FROM dim_developer WHERE developer_id = 2",
    )
    assert "Zed" in capsys.readouterr().out


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    assert run("query", "silver_games", tmp_path) == 1
    assert "app_details.parquet" in capsys.readouterr().err


def test_rebuild_overwrites_tables_and_preserves_skipped_ones(
    spark, warehouse, tmp_path
):
    first_export = write_export(
        tmp_path / "first",
        app_details=[page(1)],
        player_count_log=[poll_record(1, "1")],
    )
    rebuild(ExportReader(spark, first_export), warehouse, TODAY)
    warehouse.raw.player_counts.create(
        make_df(spark, schemas.PLAYER_COUNT_LOG, [poll_record(2, "2")])
    )
    import_export(ExportReader(spark, first_export), warehouse, ["reviews"])

    loads = rebuild(warehouse.raw, warehouse, TODAY)
    assert [load.table_name for load in loads if load.status == "skipped"] == [
        "games",
        "achievements",
    ]
    assert_rows_equal(warehouse["dim_game"].select("appid"), [(1,)])
    assert_rows_equal(warehouse["fact_player_count"].select("appid"), [(2,)])


def test_rebuild_fails_on_corrupt_source(spark, warehouse, tmp_path):
    export = write_export(tmp_path / "export")
    # Simulate a corrupt Parquet file.
    Path(export, "player_count_log.parquet").write_text("this is not Parquet")
    with pytest.raises(Exception, match="player_count_log.parquet"):
        rebuild(ExportReader(spark, export), warehouse, TODAY)
    assert not (warehouse.root / "gold").exists()


def test_all_layers_are_compressed(spark, warehouse, tmp_path):
    pages = [
        page(n, short_description="The same words again. " * 10) for n in range(2000)
    ]
    polls = [poll_record(n, "5", name="A game with a long name") for n in range(2000)]
    export = write_export(
        tmp_path / "export", app_details=pages, player_count_log=polls
    )
    import_export(ExportReader(spark, export), warehouse, ["details", "player_counts"])
    rebuild(warehouse.raw, warehouse, TODAY)
    assert (
        warehouse["dim_game"].count() == warehouse["fact_player_count"].count() == 2000
    )
    root = Path(str(warehouse.root))
    assert sum(file.stat().st_size for file in root.glob("bronze/**/part-*")) < 100_000
    file_metadata = (pq.read_metadata(file) for file in root.rglob("part-*.parquet"))
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}
