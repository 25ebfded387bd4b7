"""Tests for decoding and ingesting responses. All bodies, including malformed ones, are synthetic."""

import json
from datetime import timedelta
from pathlib import Path

from ludomart import schemas
from ludomart.bronze import decode, load, queries, targets
from ludomart.bronze.responses import with_outcome
from ludomart.sources.export import ExportReader
from ludomart.sources.warehouse import Warehouse
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    NOON,
    player_count_response,
    details_response,
    make_df,
    page,
    response,
)
from tests.compare import assert_rows_equal, fetch_sql_rows


def landed(spark, *rows):
    return make_df(spark, schemas.API_RESPONSES, rows)


def catalog_response(hours, *appids, status=200):
    body = {"response": {"apps": [{"appid": appid, "name": "new"} for appid in appids]}}
    return response("catalog", None, body, status, NOON + timedelta(hours=hours))


def test_classifies_response_outcomes(spark):
    invalid_bodies = [
        None,
        "",
        "[]",
        "1",
        "{",
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid_bodies += ["{1.5:1}", '{"a":01.5}', '{"a":1.}', '{"a":1.5.5}', '{"a":1e}']
    cases = [
        (response("details", 1, "{}", status=None), "error"),
        (response("achievements", 1, "{}", status=403), "no_data"),
        (response("details", 1, "", status=429), "rate_limited"),
        (response("reviews", 1, "", status=429), "failed"),
        (response("reviews", 1, {"success": 1}, status=503), "failed"),
        *((response("catalog", None, body), "error") for body in invalid_bodies),
        (response("catalog", None, " {}\n"), "ok"),
        (response("reviews", 1, {"success": "1"}), "no_data"),
        (response("reviews", 1, {"success": True}), "no_data"),
        (response("reviews", 1, '{"success": 2, "success": 1}'), "ok"),
        (response("player_counts", 1, {"response": [1]}), "no_data"),
        (response("owners", 1, {}), "no_data"),
        (response("owners", 1, {"a": None}), "ok"),
        (response("details", 1, {"2": {"success": True, "data": {}}}), "no_data"),
        (response("details", None, {"1": {"success": True, "data": {}}}), "no_data"),
        (response("details", 1, {"1": {"success": True, "data": []}}), "error"),
        (response("details", 1, {"0": 5, "1": {"success": True, "data": {}}}), "ok"),
        (
            response("details", 1, '{"1": {"success": true, "data": {}}, "1": 5}'),
            "no_data",
        ),
    ]
    classified_df = with_outcome(landed(spark, *(row for row, _ in cases)))
    assert_rows_equal(
        classified_df.select("ingest_seq", "outcome"),
        enumerate((o for _, o in cases), 1),
    )


def test_catalog_runs_are_atomic(spark, warehouse, caplog):
    catalog = warehouse.raw.catalog
    existing_rows = [(9, "old", NOON, day) for day in (DAY_1, DAY_2, DAY_3, DAY_4)]
    catalog.create(make_df(spark, schemas.CATALOG, existing_rows))
    responses_df = landed(
        spark,
        catalog_response(0, 1),
        catalog_response(1, 2, 2),
        catalog_response(1),
        catalog_response(2, 3),
        catalog_response(2, 4, status=500),
        catalog_response(24, 5, status=None),
        catalog_response(72),
    )
    load.ingest_catalog(responses_df, warehouse.raw)
    assert_rows_equal(
        catalog.read().select("appid", "snapshot_date"),
        [(2, DAY_1), (2, DAY_1), (9, DAY_2), (9, DAY_3)],
    )
    assert catalog.days()[-1] == DAY_4 and catalog.latest().isEmpty()
    assert caplog.text.count("failed catalog run") == 2


def test_late_and_replayed_pages_do_not_erase_or_roll_back_catalog(spark, warehouse):
    raw = warehouse.raw
    raw.catalog.create(make_df(spark, schemas.CATALOG, [(9, "old", NOON, DAY_1)]))
    pages = [
        catalog_response(0),
        catalog_response(-1, 1),
        catalog_response(1, 2),
        catalog_response(1),
    ]
    pages += [
        catalog_response(1, status=500),
        catalog_response(24, 3),
        catalog_response(24, status=500),
    ]
    for seq, expected_appid in [
        (0, 9),
        (1, 9),
        (2, 2),
        (3, 2),
        (1, 2),
        (4, 9),
        (5, 3),
        (6, 9),
    ]:
        load.ingest_catalog(landed(spark, pages[seq] | {"ingest_seq": seq}), raw)
        assert_rows_equal(raw.catalog.latest().select("appid"), [(expected_appid,)])


def test_out_of_order_and_replayed_incremental_loads_match_full_load(
    spark, sample_dir, tmp_path
):
    export = ExportReader(spark, sample_dir)
    api_df = export.api_responses.read()
    lists_df = export.list_responses.read()

    def load_raw_layer(name, batch_filters):
        warehouse = Warehouse(spark, str(tmp_path / name))
        for condition in batch_filters:
            load.load_bronze(
                api_df.where(condition), lists_df.where(condition), warehouse
            )
        raw = warehouse.raw
        log_dfs = [
            log.read().drop("ingest_seq")
            for log in (raw.player_counts, raw.achievements)
        ]
        app_dfs = [
            load.get_stored_apps(getattr(raw, feed).read())
            for feed in load.SNAPSHOT_FEEDS
        ]
        table_dfs = [
            table.read() for table in (raw.catalog, raw.featured, raw.top_lists)
        ]
        return [*table_dfs, *log_dfs, *app_dfs, warehouse["targets"]]

    incremental_dfs = load_raw_layer(
        "split", [f"ingest_seq % 2 = {remainder}" for remainder in (1, 0, 1)]
    )
    for incremental_df, full_load_df in zip(
        incremental_dfs, load_raw_layer("whole", ["true"])
    ):
        assert_rows_equal(incremental_df, full_load_df)


def test_details_payload_preserves_numeric_precision(spark, warehouse):
    data = '{"a":12345678901234567890.5,"b":[1e400,-0.10],"c":"1.50 \\"#","required_age":1.50}'
    body = '{"1": {"success": true, "data": %s}}' % data
    responses_df = landed(spark, response("details", 1, body))
    [row] = load.ingest_details(responses_df, warehouse.raw.details).collect()
    assert json.loads(row.payload, parse_float=tuple) == json.loads(
        data, parse_float=tuple
    )
    assert row.required_age == "1.50"


def test_resumes_partially_loaded_day(spark, warehouse):
    details = warehouse.raw.details
    details.create(
        make_df(spark, schemas.DETAILS, [page(1, name="stored", ingest_seq=50)])
    )
    responses_df = landed(
        spark,
        details_response(1, name="again"),
        response("details", 2, {"2": {"success": False}}),
        details_response(2, name="first", required_age=18, is_free="yes"),
        details_response(2, name="second"),
        details_response(1, NOON + timedelta(days=1), name="next"),
    )
    assert load.ingest_details(responses_df, details).count() == 2
    assert load.ingest_details(responses_df, details).count() == 0
    assert_rows_equal(
        details.read().select(
            "ingest_seq", "source_appid", "name", "required_age", "is_free"
        ),
        [
            (50, 1, "stored", None, None),
            (51, 2, "first", "18", None),
            (52, 1, "next", None, None),
        ],
    )


def test_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    details = warehouse.raw.details
    orphan_file = Path(
        f"{details.location}/_temporary/0/task_0/snapshot_date={DAY_1}/part-0.json"
    )
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_text('{"source_appid": 1}')
    load.ingest_details(landed(spark, details_response(1)), details)
    assert details.read().count() == 1


def test_details_payload_preserves_all_fields(spark, sample_dir):
    query = "SELECT snapshot_date, appid, fetched_at, entry FROM result"
    rows = fetch_sql_rows(sample_dir, "added_details", query)
    expected = {
        (day, appid, fetched_at): json.loads(entry)["data"]
        for day, appid, fetched_at, entry in rows
    }
    inserted_rows = queries.ingest_details(spark, sample_dir).collect()
    assert len(inserted_rows) == len(expected) > 0
    for *key, app_type, name, payload in inserted_rows:
        data = expected[tuple(key)]
        assert (app_type, name, json.loads(payload)) == (
            data.get("type"),
            data.get("name"),
            data,
        )


def test_owner_estimate_without_appid_is_stored_once(spark, warehouse):
    responses_df = landed(
        spark, response("owners", 1, {"owners": " 0 "}), response("owners", 2, {})
    )
    for _ in range(2):
        load.ingest_owner_estimates(responses_df, warehouse.raw.owners)
    stored_df = warehouse.raw.owners.read().select("requested_appid", "appid", "owners")
    assert_rows_equal(stored_df, [(1, None, " 0 ")])


def test_player_count_ingestion_is_idempotent(spark, warehouse):
    log = warehouse.raw.player_counts
    counts_by_seq = {10: 5, 20: -1, 30: "7", 40: 2**63}
    rows = [
        player_count_response(1, count, ingest_seq=seq)
        for seq, count in counts_by_seq.items()
    ]
    for batch in ([], rows[1:3], rows, rows):
        load.ingest_player_counts(landed(spark, *batch), log)
        assert log.exists() == bool(batch)
    assert_rows_equal(
        log.read().select("ingest_seq", "response_seq", "player_count"),
        [(1, 20, "-1"), (2, 30, None), (3, 10, "5"), (4, 40, None)],
    )


def test_achievements_preserve_array_positions(spark):
    achievements = [
        {"name": " ", "percent": "4.5"},
        None,
        {"name": 7, "percent": 120},
        {"name": ""},
    ]
    body = {"achievementpercentages": {"achievements": achievements}}
    decoded_df = decode.decode_achievements(
        landed(spark, response("achievements", 1, body))
    )
    assert_rows_equal(
        decoded_df.select("pos", "achievement_name", "percent"),
        [(1, " ", 4.5), (2, None, None), (3, "7", 120.0), (4, None, None)],
    )


def test_featured_ingestion_overwrites_only_matching_minute(spark, warehouse):
    def featured_response(seconds, version, status=200):
        return response(
            "featured", None, {"v": version}, status, NOON + timedelta(seconds=seconds)
        )

    table = warehouse.raw.featured
    load.ingest_featured(
        landed(spark, featured_response(0, 1), featured_response(60, 2)), table
    )
    updates_df = landed(
        spark,
        featured_response(90, 3),
        featured_response(70, 4),
        featured_response(0, 5, status=503),
    )
    load.ingest_featured(updates_df, table)
    assert_rows_equal(
        table.read().select("minute_key", "payload"),
        [("20260101_1200", '{"v": 1}'), ("20260101_1201", '{"v": 4}')],
    )


def test_stale_featured_response_does_not_overwrite_newer(spark, warehouse):
    older, newer = (response("featured", None, {"v": n}, ingest_seq=n) for n in (1, 2))
    for row in (older, newer, older):
        load.ingest_featured(landed(spark, row), warehouse.raw.featured)
    assert_rows_equal(warehouse.raw.featured.read().select("response_seq"), [(2,)])


def test_duplicate_top_list_key_keeps_first_position_and_last_name(spark):
    lists_df = landed(
        spark,
        response(
            "top_recent",
            None,
            '{"9": {"name": "a"}, "3": null, "9": {"name": "b"}, "5": 1}',
        ),
        response("top_recent", None, {"1": {}, "x": {}}),
    )
    ranks_df = decode.decode_top_lists(decode.filter_valid_top_lists(lists_df))
    assert_rows_equal(
        ranks_df.select("pos", "appid", "name"), [(1, 9, "b"), (2, 3, ""), (3, 5, "")]
    )


def test_targets_include_popular_and_random_apps(spark):
    apps = [(appid, f"app {appid}") for appid in range(1, 11)] + [
        (99, " "),
        (5, "z"),
        (98, None),
    ]
    catalog_df = make_df(spark, "appid bigint, name string", apps)
    ok_responses = [
        response("top_alltime", None, {"2": {"name": "c"}, "3": {"name": "d"}}),
        response(
            "top_recent",
            None,
            {"3": {"name": "a"}, "99": {"name": "x"}, "1": {"name": "b"}},
        ),
    ]
    selected = sorted(
        targets.select_targets(
            catalog_df, landed(spark, *ok_responses), count=5
        ).collect()
    )
    assert_rows_equal(selected[:2], [(1, 3, "d", "popular"), (2, 1, "b", "popular")])
    assert [(row.pos, row.pool) for row in selected[2:]] == [
        (pos, "random") for pos in (3, 4, 5)
    ]
    assert len({row.appid for row in selected}) == 5

    failed_responses = [row | {"status": 503} for row in ok_responses]
    fallback_df = targets.select_targets(
        catalog_df, landed(spark, *ok_responses, *failed_responses), count=50
    )
    assert_rows_equal(fallback_df.drop("pos"), [(*app, "random") for app in apps[:10]])
