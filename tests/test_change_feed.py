from datetime import timedelta

import pytest

from ludomart import schemas
from ludomart.plans.change_feed import (
    _publish_table_changes,
    diff_rows,
    refresh_batch,
    read_table_as_of,
)
from ludomart.sources.tables import Table
from tests.builders import (
    DAY_1,
    DAY_2,
    NOON,
    player_count_response,
    details_response,
    make_df,
)
from tests.compare import assert_rows_equal


def test_diff_compares_keys_and_values_with_null_safe_equality(spark):
    before_df = make_df(
        spark, "k int, v int", [(None, None), (1, None), (2, 2), (3, 3)]
    )
    after_df = make_df(spark, "k int, v int", [(None, None), (1, 1), (2, 2), (4, None)])
    expected = [("update", 1, 1), ("delete", 3, 3), ("insert", 4, None)]
    assert_rows_equal(diff_rows(before_df, after_df, ["k"]), expected)


def test_retried_batch_publishes_each_change_exactly_once(
    spark, warehouse, monkeypatch
):
    def run_batch(batch_id, day, *responses):
        rows = [
            row | {"ingest_seq": 10 * batch_id + n} for n, row in enumerate(responses)
        ]
        responses_df = make_df(spark, schemas.API_RESPONSES, rows)
        return refresh_batch(
            batch_id, responses_df, responses_df.limit(0), warehouse, day
        )

    def raise_interrupted(*_):
        raise InterruptedError

    run_batch(
        1,
        DAY_1,
        player_count_response(1, 5),
        *(details_response(n, type="game") for n in (1, 2, 3))
    )
    initial_games = warehouse["dim_game"].collect()
    next_day = NOON + timedelta(days=1)
    names = {1: None, 2: "renamed", 4: None}
    second_batch = [
        details_response(n, next_day, type="game", name=name)
        for n, name in names.items()
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", raise_interrupted)
        run_batch(2, DAY_2, *second_batch)
    assert_rows_equal(
        run_batch(2, DAY_2, *second_batch).collect(), run_batch(2, DAY_2, *second_batch)
    )

    audit = {row[:2]: row[2:7] for row in warehouse["load_audit"].collect()}
    assert len(audit) == warehouse["load_audit"].count() == 26
    assert (audit[1, "dim_game"], audit[2, "dim_game"]) == (
        (3, 0, 0, 0, 3),
        (1, 1, 1, 1, 3),
    )
    assert (
        audit[2, "fact_player_count"] == (0, 0, 0, 1, 1)
        and audit[2, "dim_date"][0] == 1
    )
    assert_rows_equal(read_table_as_of(warehouse, "dim_game", 1), initial_games)
    for name in ("dim_game", "dim_date", "fact_player_count"):
        assert_rows_equal(read_table_as_of(warehouse, name, 2), warehouse[name])
    with pytest.raises(ValueError, match="higher id"):
        run_batch(0, DAY_1)


def test_shuffles_only_changed_days(spark, warehouse, stages):
    def publish(batch_id, rows):
        fact_table = warehouse.table("fact_player_count")
        fact_table.overwrite(make_df(spark, fact_table.schema, rows))
        shuffled_before = sum(stage.shuffleWriteRecords() for stage in stages())
        counts = _publish_table_changes(warehouse, batch_id, NOON, "fact_player_count")[
            2:7
        ]
        assert (
            sum(stage.shuffleWriteRecords() for stage in stages()) - shuffled_before
            < 500
        )
        assert_rows_equal(
            read_table_as_of(warehouse, "fact_player_count", batch_id), rows
        )
        return counts

    def make_fact_row(day_offset, player_count, appid=1, micros=0):
        return (
            appid,
            20260101 + day_offset,
            NOON + timedelta(days=day_offset, microseconds=micros),
            player_count,
        )

    unchanged_rows = [make_fact_row(0, 5, appid) for appid in range(5000)]
    first_snapshot = [
        *unchanged_rows,
        make_fact_row(1, None),
        make_fact_row(2, 7),
        make_fact_row(3, 7),
    ]
    second_snapshot = [
        *unchanged_rows,
        make_fact_row(1, 0),
        make_fact_row(2, 7, micros=1),
        make_fact_row(4, 7),
    ]
    assert publish(1, first_snapshot) == (5003, 0, 0, 0, 5003)
    assert publish(2, second_snapshot) == (2, 1, 2, 5000, 5003)
    assert publish(3, first_snapshot) == (2, 1, 2, 5000, 5003)
    assert publish(4, first_snapshot) == (0, 0, 0, 5003, 5003)
