"""Number parsing and safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sqrt,
    substring_index,
    try_divide,
    when,
)

# Spark's casts also accept "NaN", "inf" and "1d", so validate the format first.
_NUMBER_PATTERN = (
    r"^ *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
# Fast path that needs no further validation: no exponent, and too short to overflow a double.
_PLAIN_NUMBER_PATTERN = r"^ *[+-]?[0-9]{1,300}+(?:\.[0-9]*+)? *\z"
_NEGATIVE_PATTERN = r"^ *-[0.]*+[1-9]"


def is_number(text: Column) -> Column:
    """Return whether a string is a decimal with optional sign, fraction and exponent (never null)."""
    return coalesce(text.rlike(_NUMBER_PATTERN), lit(False))


def parse_double(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid or not finite."""
    value = text.try_cast("double")
    is_finite = text.rlike(_PLAIN_NUMBER_PATTERN) | (
        is_number(text) & (F.abs(value) < float("inf"))
    )
    return when(is_finite, value)


def parse_long(text: Column) -> Column:
    """Parse a string as a 64-bit integer, truncating any fraction.

    Returns null on invalid input or overflow. The result is never converted through a double, so
    values above 2^53 stay exact.
    """
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(
            text.rlike(_PLAIN_NUMBER_PATTERN),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~is_number(text), None)
        .when(magnitude < 1, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(38,19)").try_cast("bigint"))
    )


def parse_count(text: Column) -> Column:
    """Parse like `parse_long`, but return null for negative values, including fractions like "-0.5"."""
    return when(~(text.contains("-") & text.rlike(_NEGATIVE_PATTERN)), parse_long(text))


def from_minor_units(amount: Column) -> Column:
    """Convert a price from minor currency units (hundredths) to major units."""
    return amount / 100


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or null if the denominator is not positive."""
    return when(
        denominator > 0,
        try_divide(numerator.cast("double"), denominator.cast("double")),
    )


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to a range. Null values stay null and null bounds are ignored."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def widen_to_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to a decimal wide enough to sum without overflow."""
    return value.cast("decimal(28,0)")


def total(value: Column | str) -> Column:
    """Sum an integer column, returning 0 if there are no values and null on 64-bit overflow.

    An extreme outlier therefore nulls only its own group instead of failing the job.
    """
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(widen_to_decimal(value)), lit(0)).try_cast("bigint")


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, which penalizes small samples."""
    n = trials.cast("double")
    p = safe_ratio(successes, trials)
    margin = z * sqrt(p * (1 - p) / n + z**2 / (4 * n * n))
    return (p + z**2 / (2 * n) - margin) / (1 + z**2 / n)
