from datetime import timedelta

import pytest

from ludomart import schemas
from ludomart.bronze.decode import decode_featured
from ludomart.bronze.load import ingest_details
from ludomart.history import changes, dimensions, increments
from ludomart.sources.export import ExportReader
from ludomart.sources.warehouse import Warehouse
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    NOON,
    make_df,
    page,
    poll_record,
    response,
    review_record,
)
from tests.compare import assert_matches_sql, assert_rows_equal


def known_games(warehouse):
    return warehouse.table("known_games"), warehouse.table("known_games_snapshots")


def add_pages(warehouse, *pages):
    details = warehouse.raw.details
    details.replace_partitions(make_df(warehouse.spark, schemas.DETAILS, pages))
    return details


def test_incremental_upsert_matches_full_load(spark, warehouse, sample_dir):
    source = ExportReader(spark, sample_dir).details
    details = warehouse.raw.details
    games, merged_snapshots = known_games(warehouse)
    developers = warehouse.table("known_developers")
    days = source.days()
    for day in [*days, days[1]]:
        details.replace_partitions(source.read_days([day]))
        dimensions.upsert_games(details, games, merged_snapshots)
        dimensions.append_new_companies(
            details.read_days([day]), developers, "developer"
        )
    assert_rows_equal(
        merged_snapshots.read().select("snapshot_date").distinct(), zip(days)
    )
    assert_matches_sql(games.read(), sample_dir, "upsert_dim_game")
    assert_matches_sql(developers.read(), sample_dir, "stable_developer_ids")


def test_upsert_is_idempotent_after_failure_to_record_snapshots(warehouse, monkeypatch):
    games, merged_snapshots = known_games(warehouse)
    details = add_pages(
        warehouse, page(1, DAY_1, name="a"), page(1, DAY_2), page(2, DAY_1)
    )

    def failing_append(df):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merged_snapshots, "append", failing_append)
        dimensions.upsert_games(details, games, merged_snapshots)
    dimensions.upsert_games(details, games, merged_snapshots)
    assert_rows_equal(
        games.read().select("appid", "name", "changes"), [(1, None, 1), (2, None, 0)]
    )


def test_upsert_includes_resumed_snapshot(spark, warehouse, sample_dir):
    export = ExportReader(spark, sample_dir)
    details = warehouse.raw.details
    fresh_warehouse = Warehouse(spark)
    details.create(export.details.read())
    dimensions.upsert_games(details, *known_games(warehouse))
    ingest_details(export.api_responses.read(), details)
    for target in (warehouse, fresh_warehouse):
        dimensions.upsert_games(details, *known_games(target))
    assert_rows_equal(warehouse["known_games"], fresh_warehouse["known_games"])


def test_later_record_in_merged_snapshot_can_revert_change(warehouse):
    games, merged_snapshots = known_games(warehouse)
    pages = [
        page(1, DAY_1, name="a"),
        page(1, DAY_2, name="b"),
        page(1, DAY_2, name="a"),
    ]
    for batch in (pages[:2], pages[1:]):
        dimensions.upsert_games(add_pages(warehouse, *batch), games, merged_snapshots)
    assert_rows_equal(
        games.read().select("name", "last_seen", "changes"), [("a", DAY_2, 0)]
    )


def test_late_arriving_snapshot_is_merged_in_date_order(warehouse):
    games, merged_snapshots = known_games(warehouse)
    for pages in (
        [page(1, DAY_1, name="a"), page(1, DAY_3, name="a")],
        [page(1, DAY_2, name="b")],
    ):
        dimensions.upsert_games(add_pages(warehouse, *pages), games, merged_snapshots)
    assert_rows_equal(
        games.read().select("name", "last_seen", "changes"), [("a", DAY_3, 2)]
    )


def test_price_history_builds_scd2_versions(spark):
    price = {"final": 500, "currency": "USD"}
    pages = [page(1, day, price_overview=price) for day in (DAY_1, DAY_4)]
    pages += [page(1, DAY_2), page(1, DAY_3), page(2, DAY_1), page(2, DAY_3)]
    assert_rows_equal(
        dimensions.price_history(make_df(spark, schemas.DETAILS, pages)),
        [
            (1, 1, 5.0, "USD", DAY_1, DAY_2, False),
            (1, 2, None, None, DAY_2, DAY_4, False),
            (1, 3, 5.0, "USD", DAY_4, None, True),
            (2, 1, None, None, DAY_1, None, True),
        ],
    )


def test_incremental_merge_reports_only_changed_rows(spark, warehouse):
    fact_table = warehouse.table("live_player_count")
    rows = [poll_record(appid, "5") for appid in (1, 2, 3)]
    rows += [
        poll_record(1, "6"),
        poll_record(2, "9"),
        poll_record(2, "5"),
        poll_record(3, "-1"),
        poll_record(4, "0"),
    ]
    log_df = make_df(spark, schemas.PLAYER_COUNT_LOG, rows)
    first_batch = log_df.where("ingest_seq <= 3")
    second_batch = log_df.where("ingest_seq > 3")
    increments.merge_polls(first_batch, fact_table)
    report_df = increments.merge_polls_and_report(second_batch, fact_table)
    for replayed_batch in (second_batch, first_batch):
        assert increments.merge_polls_and_report(replayed_batch, fact_table).isEmpty()
    assert_rows_equal(
        report_df.drop("fetched_at", "date_id"),
        [(1, "update", 5, 6), (4, "insert", None, 0)],
    )
    assert_rows_equal(
        fact_table.read().select("appid", "player_count"),
        [(1, 6), (2, 5), (3, 5), (4, 0)],
    )


def test_catalog_changes_include_snapshot_with_only_blank_names(spark):
    rows = [
        (1, "a", DAY_1),
        (1, " ", DAY_2),
        (1, "b", DAY_3),
        (1, "a", DAY_3),
        (1, "A", DAY_4),
    ]
    catalog_df = make_df(spark, "appid bigint, name string, snapshot_date date", rows)
    assert_rows_equal(
        changes.catalog_changes(catalog_df, [DAY_1, DAY_2, DAY_3, DAY_4]).drop("appid"),
        [
            (DAY_2, "removed", "a", None),
            (DAY_3, "added", None, "a"),
            (DAY_4, "renamed", "a", "A"),
        ],
    )


def daily_responses(spark, source, *bodies):
    rows = [
        response(source, None, b, at=NOON + timedelta(days=n))
        for n, b in enumerate(bodies)
    ]
    return make_df(spark, schemas.LIST_RESPONSES, rows)


def test_top_list_moves_skip_failed_responses_but_not_empty_lists(spark):
    responses_df = daily_responses(
        spark, "top_recent", {1: {}, 2: {}}, None, {2: {}}, {}, {2: {}}
    )
    assert_rows_equal(
        changes.top_list_moves(responses_df).selectExpr(
            "day(list_date)", "appid", "places_gained"
        ),
        [(1, 1, None), (1, 2, None), (3, 2, 1), (5, 2, None)],
    )


def test_featured_period_spans_failed_response_but_ends_when_app_is_absent(spark):
    def make_specials_body(*discounts):
        items = [{"id": 1, "discount_percent": discount} for discount in discounts]
        return {"status": 1, "specials": {"items": [*items, {"id": "2"}, None]}}

    bodies = [
        make_specials_body(5, 50),
        None,
        make_specials_body(9),
        {},
        make_specials_body(None),
    ]
    responses_df = daily_responses(spark, "featured", *bodies)
    periods_df = changes.featured_spells(decode_featured(responses_df))
    assert_rows_equal(
        periods_df.selectExpr(
            "appid", "day(first_at)", "day(last_at)", "sightings", "max_discount"
        ),
        [(1, 1, 3, 2, 50), (1, 5, 5, 1, None)],
    )


def test_review_velocity_skips_invalid_totals(spark):
    totals = {
        DAY_1: ("10", "5"),
        DAY_2: ("-1", "5"),
        DAY_3: ("14", "8"),
        DAY_4: ("13", "8"),
    }
    rows = [
        review_record(
            1, day, f"{day}T08:00:00", total_reviews=reviews, total_positive=positive
        )
        for day, (reviews, positive) in totals.items()
    ]
    history_df = changes.review_history(make_df(spark, schemas.REVIEW_SNAPSHOTS, rows))
    assert_rows_equal(
        changes.review_velocity(history_df),
        [(1, DAY_1, DAY_3, 4, 3, 2.0, 0.75), (1, DAY_3, DAY_4, -1, 0, -1.0, None)],
    )
