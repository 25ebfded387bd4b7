"""Column expressions for timestamps, UTC dates and date keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    current_timezone,
    date_format,
    date_from_unix_date,
    dayofmonth,
    explode,
    expr,
    find_in_set,
    floor,
    lit,
    quarter,
    regexp_extract,
    replace,
    sequence,
    substring,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from ludomart.functions.text import WHITE_SPACE, lower_ascii

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# Validate the format first, since Spark's timestamp cast also accepts a bare year or a zone name.
_DATETIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
)
_UTC_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(?:\+00:00)?\z"
_OFFSET_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z"

# The only release date format on store pages with day precision, e.g. "9 Jul, 2013".
_WHITESPACE_PATTERN = f"[{WHITE_SPACE}]+"
_RELEASE_DATE_PATTERN = rf"^([0-9]{{1,2}}){_WHITESPACE_PATTERN}([A-Za-z]{{3}}),{_WHITESPACE_PATTERN}(?!0000)([0-9]{{4}})\z"
_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# Inclusive range of epoch seconds for the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def _format_utc_datetime(timestamp: Column) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. Assumes UTC if there is no offset.

    The time zone lookup is the most expensive part of Spark's cast. Nearly all rows are in UTC, so
    they are cast without a zone suffix when the session time zone is also UTC.
    """
    without_offset = substring_index(text, "+", 1)
    session_is_utc = current_timezone().isin("UTC", "Etc/UTC")
    utc_text = when(session_is_utc, without_offset).otherwise(
        concat(without_offset, lit("Z"))
    )
    valid_text = when(text.rlike(_UTC_TIMESTAMP_PATTERN), utc_text).when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN), text
    )
    return valid_text.try_cast("timestamp")


def parse_release_date(text: Column) -> Column:
    """Parse a date like "9 Jul, 2013", returning null for other formats and invalid dates."""
    day, month_name, year = (
        regexp_extract(text, _RELEASE_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = find_in_set(lower_ascii(month_name), lit(",".join(_MONTHS)))
    return when(
        month > 0, concat_ws("-", year, month.cast("string"), day).try_cast("date")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    return timestamp_seconds(when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 UTC string that round-trips through `parse_instant`."""
    return concat(
        replace(_format_utc_datetime(timestamp), lit(" "), lit("T")), lit("+00:00")
    )


def minute_key(timestamp: Column) -> Column:
    """Format a timestamp as a UTC minute key, e.g. "20260201_1805"."""
    return translate(substring(_format_utc_datetime(timestamp), 1, 16), " -:", "_")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def date_key(day: Column) -> Column:
    """Convert a date to the yyyymmdd integer key that joins facts to the date dimension."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours elapsed between two timestamps, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from `start` to `end` inclusive, or no rows if `start` is later."""
    return explode(when(start <= end, sequence(start, end)))


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the date attributes that dashboards slice by. Weekdays run from 0 (Monday) to 6."""
    return {
        "year": F.year(day),
        "quarter": quarter(day),
        "month": F.month(day),
        "day": dayofmonth(day),
        "day_of_week": weekday(day),
        "day_name": date_format(day, "EEEE"),
        "is_weekend": weekday(day) >= 5,
    }
