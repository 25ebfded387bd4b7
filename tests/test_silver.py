from datetime import date, datetime

import pytest

from ludomart import schemas
from ludomart.silver import achievements, games, owners, player_counts, reviews
from ludomart.silver.load import build_silver_table
from ludomart.sources.locations import MissingSourceError
from tests.builders import (
    DAY_1,
    DAY_2,
    NOON,
    make_df,
    page,
    poll_record,
    achievement_record,
    review_record,
)
from tests.compare import assert_rows_equal

LATER = "2026-01-01T13:00:00Z"


def test_deduplication_keeps_latest_game_page(spark, warehouse):
    pages = [
        page(1, at=LATER, name="later fetch"),
        page(1, at="2026-01-01T14:00:00+05:30", name="later only as text"),
        page(2, name="game"),
        page(2, at=LATER, type="dlc"),
        page(3, name="valid time"),
        page(3, at="not a time"),
        page(4, at=None),
        page(4, at="", name="later arrival"),
        page(5, type="Game"),
        page(6, type=None),
    ]
    warehouse.raw.details.create(make_df(spark, schemas.DETAILS, pages))
    load_result = build_silver_table(warehouse.raw, warehouse, "games")
    assert_rows_equal(
        warehouse["games"].select("appid", "name"),
        [(1, "later fetch"), (2, "game"), (3, "valid time"), (4, "later arrival")],
    )
    assert_rows_equal(
        games.clean_games(warehouse.raw.details.latest()), warehouse["games"]
    )
    assert load_result[3:] == (10, 3, 3, 4)


def test_pages_are_flattened_without_imputing_values(spark):
    priced_page = page(
        1,
        is_free=True,
        required_age="18",
        price_overview={"final": 1999, "currency": "EUR"},
        release_date={"coming_soon": True, "date": "9 Jul, 2013"},
        platforms={"windows": True},
    )
    flattened_df = games.clean_games(
        make_df(spark, schemas.DETAILS, [priced_page, page(2, required_age="17+")])
    )
    columns = [
        "is_free",
        "price_final",
        "required_age",
        "coming_soon",
        "release_date",
        "on_mac",
    ]
    assert_rows_equal(
        flattened_df.select(columns),
        [
            (True, 19.99, 18.0, True, date(2013, 7, 9), None),
            (None, None, None, False, None, None),
        ],
    )


def test_invalid_correction_does_not_supersede_valid_row(spark):
    log = [
        poll_record(1, "5"),
        poll_record(1, "7.9", "2026-01-01 17:30:00+05:30"),
        poll_record(1, "-1"),
        poll_record(1, "0", LATER),
        poll_record(2, "NaN"),
        poll_record(3, "4", "2026"),
    ]
    cleaned_df = player_counts.clean_player_counts(
        make_df(spark, schemas.PLAYER_COUNT_LOG, log)
    )
    assert_rows_equal(cleaned_df, [(1, NOON, 7), (1, datetime(2026, 1, 1, 13), 0)])


def test_build_silver_table_raises_on_missing_source(warehouse):
    with pytest.raises(MissingSourceError, match="bronze/player_counts"):
        build_silver_table(warehouse.raw, warehouse, "player_counts")


@pytest.mark.parametrize(
    "log, expected",
    [
        ([("a", "0.25"), ("b", "1")], {"a": 25, "b": 100}),
        ([("a", "0.25"), ("b", "120"), ("c", "-3")], {"a": 0.25, "b": 100, "c": 0}),
        ([("a", "50"), ("a", "0.5")], {"a": 0.5}),
        (
            [("a", "0.5"), ("b", "50", "not a time"), ("", "50"), (None, "50")],
            {"a": 50},
        ),
        ([(" ", "2"), ("NA", "3"), ("na", "4")], {" ": 2, "NA": 3, "na": 4}),
    ],
)
def test_percent_scale_is_inferred_once_from_all_valid_rows(spark, log, expected):
    log_df = make_df(
        spark,
        schemas.ACHIEVEMENT_LOG,
        [achievement_record(1, *values) for values in log],
    )
    cleaned_df = achievements.clean_achievements(log_df)
    assert dict(cleaned_df.select("achievement_name", "percent").collect()) == expected


def test_runs_are_rescaled_independently(spark):
    log = [
        achievement_record(1, "a", "40"),
        achievement_record(1, "b", "0.5"),
        achievement_record(1, "c", "0.5", LATER),
    ]
    rescaled_df, _ = achievements.rescale_runs(
        make_df(spark, schemas.ACHIEVEMENT_LOG, log)
    )
    assert_rows_equal(
        rescaled_df.select("achievement_name", "percent"),
        [("a", 40.0), ("b", 0.5), ("c", 50.0)],
    )


def test_positive_ratio_is_null_for_zero_or_invalid_totals(spark):
    records = [
        review_record(1, total_positive="8", total_reviews="10.9"),
        review_record(2, total_positive="0", total_reviews="0"),
        review_record(3),
        review_record(4, total_positive="n/a", total_reviews="5"),
        review_record(5, total_positive="3", total_reviews="-1"),
        review_record(6, at="", total_reviews="1"),
    ]
    cleaned_df = reviews.clean_reviews(
        make_df(spark, schemas.REVIEW_SNAPSHOTS, records)
    )
    assert_rows_equal(
        cleaned_df.select("appid", "positive_ratio", "has_reviews"),
        [
            (1, 0.8, True),
            (2, None, False),
            (3, None, False),
            (4, None, True),
            (5, None, False),
        ],
    )


def test_review_texts_keeps_last_ingested_version(spark):
    def make_review(text):
        return {"review_id": 7, "review": text}

    records = [
        review_record(
            1, DAY_2, reviews=[make_review("old"), None, {"review": "no id"}]
        ),
        review_record(
            1, DAY_1, at=None, reviews=[make_review("edited"), make_review(None)]
        ),
    ]
    texts_df = reviews.review_texts(make_df(spark, schemas.REVIEW_SNAPSHOTS, records))
    assert_rows_equal(
        texts_df.select("review", "first_seen", "last_seen"), [(None, DAY_1, DAY_2)]
    )


def test_owner_ranges_are_parsed_or_null_if_invalid(spark):
    ranges = [" 0 .. 20,001 ", "50 .. 20", "20,000+", "1 .. " + "9" * 19, None]
    rows = [{"appid": appid, "owners": text} for appid, text in enumerate(ranges)] + [
        {}
    ]
    cleaned_df = owners.clean_owner_estimates(
        make_df(spark, schemas.OWNER_SNAPSHOTS, rows)
    )
    assert_rows_equal(
        cleaned_df.select("appid", "owners_low", "owners_high", "owners_mid"),
        [(0, 0, 20001, 10000.5), *((appid, None, None, None) for appid in range(1, 5))],
    )
