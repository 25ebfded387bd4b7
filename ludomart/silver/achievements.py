"""Clean the achievement log and normalize completion rates to a 0-100 scale."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ludomart import schemas
from ludomart.functions.numbers import clip, parse_double
from ludomart.functions.text import empty_to_null
from ludomart.functions.times import parse_instant
from ludomart.operators.dedupe import (
    DEDUPE_COUNT_COLUMNS,
    keep_last,
    get_valid_rows,
    tally,
)
from ludomart.operators.shaping import with_pushdown_barrier
from ludomart.session import materialize

ACHIEVEMENT_KEY = ("appid", "achievement_name", "fetched_at")


class RescaledRuns(NamedTuple):
    """Cleaned achievement rows and the scale detection result for each collection run."""

    rows: DataFrame
    runs: DataFrame


def parse_achievements(log: DataFrame) -> DataFrame:
    """Parse the log and add a `fault` column with the validation error, or null for valid rows.

    Achievement names are opaque identifiers: a single space, "NA" and "null" are all valid.
    """
    parsed = with_pushdown_barrier(
        log,
        fetched_at=parse_instant(col("fetched_at")),
        percent=parse_double(col("percent")),
    )
    validation_error = (
        when(col("fetched_at").isNull(), "bad_time")
        .when(col("percent").isNull(), "bad_number")
        .when(empty_to_null(col("achievement_name")).isNull(), "missing_name")
    )
    return parsed.select(*log.columns, validation_error.alias("fault"))


def parse_valid_achievements(log: DataFrame) -> DataFrame:
    """Return the valid parsed rows with `ingest_seq`, without rescaling or deduplicating."""
    valid_rows = parse_achievements(log).where(col("fault").isNull())
    return valid_rows.select(*schemas.ACHIEVEMENTS, "ingest_seq")


def uses_fraction_scale(log: DataFrame) -> bool:
    """Check whether all valid rows in the log, including superseded ones, use a 0-1 scale.

    The scan short-circuits at the first value above 1, so a typical log is not read twice.
    """
    return parse_valid_achievements(log).where(col("percent") > 1).isEmpty()


def to_percent(rate: Column, is_fraction: Column) -> Column:
    """Convert a rate to the 0-100 scale, clipping out-of-range values."""
    return clip(when(is_fraction, rate * 100).otherwise(rate), 0.0, 100.0)


def tally_achievements(log: DataFrame) -> DataFrame:
    """Keep the last ingested valid rate per app, achievement and timestamp, with dedupe counts."""
    percent = to_percent(col("percent"), lit(uses_fraction_scale(log)))
    deduped = tally(
        parse_achievements(log),
        ACHIEVEMENT_KEY,
        ["ingest_seq"],
        valid=col("fault").isNull(),
    )
    return deduped.withColumn("percent", percent).select(
        *schemas.ACHIEVEMENTS, *DEDUPE_COUNT_COLUMNS
    )


def clean_achievements(log: DataFrame) -> DataFrame:
    """Return cleaned completion rates, detecting the scale once for the whole log."""
    return get_valid_rows(tally_achievements(log))


def rescale_runs(log: DataFrame) -> RescaledRuns:
    """Return cleaned completion rates, detecting the scale separately for each collection run.

    Unlike `clean_achievements`, this catches a run that reports fractions when the others report
    percentages.
    """
    deduped = materialize(
        keep_last(
            parse_valid_achievements(log),
            ACHIEVEMENT_KEY,
            ["ingest_seq"],
            copies=count("*"),
            highest=F.max("percent"),
        ).drop("ingest_seq")
    )
    run_stats = materialize(
        deduped.groupBy("fetched_at").agg(
            F.sum("copies").alias("valid_rows"),
            F.max("highest").alias("max_raw"),
            (F.max("highest") <= 1).alias("rescaled"),
        )
    )
    rescaled_rows = deduped.join(run_stats, "fetched_at").withColumn(
        "percent", to_percent(col("percent"), col("rescaled"))
    )
    return RescaledRuns(rescaled_rows.select(*schemas.ACHIEVEMENTS), run_stats)
