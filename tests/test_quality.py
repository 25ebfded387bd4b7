import json

from ludomart import schemas
from ludomart.quality import checks, losses
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    make_df,
    page,
    poll_record,
    achievement_record,
)
from tests.compare import assert_rows_equal


def test_each_rule_detects_violations(spark):
    max_long = 2**63 - 1
    games = [{"appid": 1, "price_final": -1.0, "required_age": -1.0}, {"appid": 1}, {}]
    reviews = [(1, NOON, max_long, max_long, max_long), (2, NOON, 5, None, -1)]
    tables = {
        "games": make_df(spark, schemas.GAMES, games),
        "player_counts": make_df(
            spark, schemas.PLAYER_COUNTS, [(1, None, -1)] + [(2, NOON, 1)] * 3
        ),
        "reviews": make_df(spark, schemas.REVIEWS, reviews),
        "achievements": make_df(spark, schemas.ACHIEVEMENTS, [(1, None, 100.5, NOON)]),
    }
    assert_rows_equal(
        checks.validate_silver(tables).where("violations > 0"),
        [
            ("games", "duplicate_grain", 3, 1),
            ("games", "null_key", 3, 1),
            ("games", "out_of_range", 3, 1),
            ("player_counts", "duplicate_grain", 4, 2),
            ("player_counts", "null_key", 4, 1),
            ("player_counts", "out_of_range", 4, 1),
            ("player_counts", "orphan_appid", 4, 3),
            ("reviews", "out_of_range", 2, 1),
            ("reviews", "totals_mismatch", 2, 1),
            ("reviews", "orphan_appid", 2, 1),
            ("achievements", "null_key", 1, 1),
            ("achievements", "out_of_range", 1, 1),
        ],
    )


def test_quarantine_reports_first_rejection_reason_and_raw_values(spark):
    polls = [poll_record(1, count) for count in ("1", "2", "3", "1e19", "x")] + [
        poll_record(1, "x", at="")
    ]
    achievements = [
        achievement_record(1, "", "45%"),
        achievement_record(1, "", "5"),
        achievement_record(1, "a", "500"),
    ]
    rejected = losses.find_quarantined_rows(
        make_df(spark, schemas.PLAYER_COUNT_LOG, polls),
        make_df(spark, schemas.ACHIEVEMENT_LOG, achievements),
    ).collect()
    assert_rows_equal(
        [
            (row.log_name, row.ingest_seq, row.reason, row.superseded_by)
            for row in rejected
        ],
        [
            ("player_counts", 1, "superseded", 3),
            ("player_counts", 2, "superseded", 3),
            ("player_counts", 4, "out_of_range", None),
            ("player_counts", 5, "bad_number", None),
            ("player_counts", 6, "bad_time", None),
            ("achievements", 1, "bad_number", None),
            ("achievements", 2, "missing_name", None),
        ],
    )
    assert json.loads(min(rejected).raw_row) == {"ingest_seq": 1, **achievements[0]}


def test_completeness_compares_with_previous_snapshot(spark):
    appids_by_day = {DAY_1: [1, 2, 2, 3, 4], DAY_2: [1, 5], DAY_3: [2, 3]}
    pages = [
        page(appid, day) for day, appids in appids_by_day.items() for appid in appids
    ]
    assert_rows_equal(
        losses.compute_snapshot_completeness(make_df(spark, schemas.DETAILS, pages)),
        [(DAY_1, 4, None, None), (DAY_2, 2, 3, 0.25), (DAY_3, 2, 2, 0.0)],
    )
