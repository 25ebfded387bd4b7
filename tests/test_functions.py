import json
import sys
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from ludomart.functions import documents, numbers, text, times
from tests.builders import make_df
from tests.compare import plain

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply_to_values(spark, function, values, data_type="string"):
    # Repartition so the optimizer cannot evaluate the rows at plan time and codegen is exercised.
    df = make_df(spark, f"place int, value {data_type}", enumerate(values)).repartition(
        2
    )
    results = df.select("place", function(col("value"))).collect()
    return [plain(result) for _, result in sorted(results)]


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply_to_values(spark, function, cases, data_type))) == cases


@pytest.fixture(params=["default", "lenient, far from UTC"])
def any_session(request, spark, configure):
    if request.param != "default":
        configure(
            {
                "spark.sql.ansi.enabled": False,
                "spark.sql.session.timeZone": "America/Denver",
            }
        )
    return spark


def test_strip_handles_all_unicode_whitespace(spark):
    assert set(text.WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }
    zero_width = "\N{ZERO WIDTH SPACE}a"
    padded = f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"
    cases = {
        padded: "a b",
        text.WHITE_SPACE: "",
        "": "",
        zero_width: zero_width,
        None: None,
    }
    assert_cases(spark, text.strip, cases)
    assert apply_to_values(spark, text.has_text, cases) == [
        True,
        False,
        False,
        True,
        None,
    ]


def test_strip_html(spark):
    cases = {
        "<b>A</b><br>B &amp; C": "AB &amp; C",
        "a < b and c > d": "a  d",
        "<p\n> x </p>": "x",
        "<> made with <3": "<> made with <3",
        "<br>": "",
        "<i>" + "<" * 500_000: "<" * 500_000,
        None: None,
    }
    assert_cases(spark, text.strip_html, cases)


def test_lower_ascii_preserves_non_ascii_letters(spark):
    assert_cases(spark, text.lower_ascii, {"AbZ ÉΣ": "abz ÉΣ"})


def test_parse_double(any_session):
    valid = {" 7.5 ": 7.5, "+2.5e-2": 0.025, "-3": -3.0, ".5": 0.5, "5.": 5.0}
    invalid = [
        None,
        "",
        "NaN",
        "inf",
        "1d",
        "1,204",
        "45%",
        "1e400",
        "0x10",
        ".",
        "1\n",
        "٣",
    ]
    assert_cases(any_session, numbers.parse_double, valid | dict.fromkeys(invalid))


def test_parse_count(any_session):
    valid = {
        "12.9": 12,
        " 7 ": 7,
        "+0": 0,
        "-0.0": 0,
        ".9": 0,
        "1.25e2": 125,
        "1e-999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "9.223372036854775807e18": 2**63 - 1,
        "0." + "9" * 50: 0,
    }
    invalid = [
        None,
        "",
        "-0.5",
        "-1e-400",
        "NaN",
        "1d",
        str(2**63),
        "9.3e18",
        "1e999999999",
    ]
    assert_cases(any_session, numbers.parse_count, valid | dict.fromkeys(invalid))


NUMBERS = st.from_regex(
    r"[+-]?[0-9]{1,20}(\.[0-9]{1,9})?(e[+-]?[0-9])?", fullmatch=True
)


@few_examples
@given(st.lists(NUMBERS, min_size=30))
def test_parse_long_matches_decimal_truncation(spark, numeric_strings):
    truncated = [int(Decimal(number)) for number in numeric_strings]
    expected = [value if -(2**63) <= value < 2**63 else None for value in truncated]
    assert apply_to_values(spark, numbers.parse_long, numeric_strings) == expected


def test_clip_preserves_null(spark):
    cases = {-3.0: 0.0, 0.25: 0.25, 120.0: 100.0, None: None}
    assert_cases(spark, lambda value: numbers.clip(value, 0.0, 100.0), cases, "double")


def test_total_handles_overflow(any_session):
    max_long = 2**63 - 1
    rows = [
        ("fits", max_long),
        ("fits", max_long),
        ("fits", -max_long),
        ("over", max_long),
        ("over", 1),
        ("no", None),
    ]
    totals_df = (
        make_df(any_session, "k string, v bigint", rows)
        .groupBy("k")
        .agg(numbers.total("v"))
    )
    assert dict(totals_df.collect()) == {"fits": max_long, "over": None, "no": 0}


def test_parse_instant(any_session):
    valid = [
        "2026-03-08T02:30:00",
        "2026-03-08 02:30:00.000Z",
        "2026-03-08T02:30:00.0000009+00:00",
        "2026-03-08T08:00:00+05:30",
        "2026-03-07T18:30:00-08:00",
    ]
    invalid = [
        None,
        "2026",
        "2026-03-08",
        "2026-3-8T02:30:00",
        "2026-02-30T10:00:00+00:00",
        "2026-01-15T24:00:00",
        "2026-01-15T10:00:60Z",
        "2026-01-15T10:00:00+25:00",
        "2026-01-15T10:00:00 UTC",
        " 2026-01-15T10:00:00",
        "2026-01-15T10:00:00\n",
        "0000-01-01T00:00:00",
    ]
    cases = dict.fromkeys(valid, datetime(2026, 3, 8, 2, 30)) | dict.fromkeys(invalid)
    assert_cases(any_session, times.parse_instant, cases)


OFFSETS = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
INSTANTS = st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30), timezones=OFFSETS)


@few_examples
@given(st.lists(INSTANTS, min_size=30))
def test_iso_timestamp_round_trip(spark, instants):
    def round_trip(value):
        return times.parse_instant(
            times.format_iso_timestamp(times.parse_instant(value))
        )

    expected = [instant.astimezone(UTC).replace(tzinfo=None) for instant in instants]
    assert (
        apply_to_values(
            spark, round_trip, [instant.isoformat() for instant in instants]
        )
        == expected
    )


def test_time_keys_use_utc(any_session):
    def build_time_keys(value):
        instant = times.parse_instant(value)
        day = times.utc_day(instant)
        return struct(
            times.date_key(day), times.minute_key(instant), times.week_start(day)
        )

    cases = {
        "2026-01-04T23:30:59-02:00": (20260105, "20260105_0130", date(2026, 1, 5)),
        "2026-03-08T02:30:00Z": (20260308, "20260308_0230", date(2026, 3, 2)),
        "1969-12-31T23:59:59.5": (19691231, "19691231_2359", date(1969, 12, 29)),
    }
    assert_cases(any_session, build_time_keys, cases)


def test_parse_release_date(any_session):
    valid = ["9 Jul, 2013", "09 JUL, 2013", "9  jul,\N{NO-BREAK SPACE}\t2013"]
    invalid = [
        None,
        "",
        "Jul 9, 2013",
        "9 July, 2013",
        "9 Jul 2013",
        "9 Jul,2013",
        "31 Feb, 2020",
    ]
    invalid += ["Q1 2027", "0 Jul, 2013", "9 Abc, 2013", " 9 Jul, 2013", "9 Jul, 0000"]
    cases = dict.fromkeys(valid, date(2013, 7, 9)) | dict.fromkeys(invalid)
    assert_cases(any_session, times.parse_release_date, cases)


def test_out_of_range_epoch_seconds_are_null(spark):
    cases = {0: datetime(1970, 1, 1), 253402300800: None, -(2**63): None, None: None}
    assert_cases(spark, times.from_epoch_seconds, cases, "bigint")


def test_json_field_with_type_mismatch_is_null(any_session):
    schema = "struct<n:bigint,t:string,b:boolean,list:array<struct<id:string>>>"
    cases = {
        '{"n":1,"t":"a","b":false,"list":[{"id":7},3,null]}': (
            1,
            "a",
            False,
            (("7",), None, None),
        ),
        '{"n":"1","t":true,"b":1,"list":{}}': (None, None, None, None),
        '{"n":1.5,"t":1.5,"b":"true","list":[]}': (None, "1.5", None, ()),
        '{"n":9223372036854775808,"t":{"a":1}}': (None, None, None, None),
        '{"t":" true","list":["{}",{"id":"[é]"}]}': (
            None,
            " true",
            None,
            (None, ("[é]",)),
        ),
        "[1]": None,
    }
    assert_cases(
        any_session,
        lambda body: documents.parse_as_type(documents.mark_json(body), schema),
        cases,
    )


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text('u"\\ {é🎲\n'),
    lambda children: st.lists(children) | st.dictionaries(st.text(' "\\é'), children),
    max_leaves=8,
)


@few_examples
@given(st.lists(JSON_VALUES, min_size=20), st.booleans())
def test_json_mark_unmark_round_trip(spark, values, ascii_only):
    bodies = [
        json.dumps({"a": value}, ensure_ascii=ascii_only, indent=1) for value in values
    ]
    results = apply_to_values(
        spark, lambda body: documents.unmark_json(documents.parse_object(body)), bodies
    )
    assert [json.loads(result)["a"] for result in results] == values
