"""Transformations that build the thirteen star schema tables from the silver tables."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ludomart import schemas
from ludomart.functions.times import (
    calendar_attributes,
    date_key,
    explode_date_range,
    utc_day,
)
from ludomart.operators.dimensions import (
    DimensionWithBridge,
    labelled_dimension,
    named_dimension,
)

# Start of the date dimension when no game has a release date.
DEFAULT_CALENDAR_START = date(2000, 1, 1)

_ENTITIES = ("genre", "category", "developer", "publisher")
_FACTS = ("fact_player_count", "fact_reviews", "fact_achievements")

GOLD_TABLES = (
    "dim_game",
    *(f"{prefix}_{entity}" for entity in _ENTITIES for prefix in ("dim", "game")),
    "dim_date",
    *_FACTS,
)

# Each entry is (referencing table, foreign key column, referenced dimension).
FOREIGN_KEYS = (
    *((f"game_{entity}", "appid", "dim_game") for entity in _ENTITIES),
    *((f"game_{entity}", f"{entity}_id", f"dim_{entity}") for entity in _ENTITIES),
    *((fact, "appid", "dim_game") for fact in _FACTS),
    *((fact, "date_id", "dim_date") for fact in _FACTS),
)


class GoldStep(NamedTuple):
    """A build step that produces one or more gold tables from a single silver table."""

    source: str
    tables: tuple[str, ...]
    build: Callable[[DataFrame], Sequence[DataFrame]]


def dim_game(games_df: DataFrame) -> DataFrame:
    """Select each game's scalar attributes. Silver is already deduplicated, so no shuffle is needed."""
    return games_df.select(*schemas.DIM_GAME)


def get_calendar_start(games_df: DataFrame) -> DataFrame:
    """Return a single row with `first_day`: the earliest release date, or the default start date."""
    first_day = coalesce(F.min("release_date"), lit(DEFAULT_CALENDAR_START))
    return games_df.agg(first_day.alias("first_day"))


def dim_date(games_df: DataFrame, today: date) -> DataFrame:
    """Build one row per day from the earliest release through `today`, ignoring future releases."""
    dates_df = get_calendar_start(games_df).select(
        explode_date_range(col("first_day"), lit(today)).alias("date")
    )
    day = col("date")
    calendar_df = dates_df.withColumns(
        {"date_id": date_key(day), **calendar_attributes(day)}
    )
    return calendar_df.select(*schemas.DIM_DATE)


def to_fact_table(df: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Add the UTC date key to a cleaned time series and select the columns in `schema`.

    The grain remains the fetch rather than the day, and rows for non-game apps are retained.
    """
    return df.withColumn("date_id", date_key(utc_day(col("fetched_at")))).select(
        *schema
    )


def _dimension_bridge_step(
    entity: str, column: str, build_dimension: Callable[..., DimensionWithBridge]
) -> GoldStep:
    tables = (f"dim_{entity}", f"game_{entity}")
    return GoldStep(
        "games",
        tables,
        lambda games_df: build_dimension(games_df, "appid", column, entity),
    )


def _fact_step(table: str, source: str, schema: schemas.Schema) -> GoldStep:
    return GoldStep(source, (table,), lambda df: [to_fact_table(df, schema)])


def gold_steps(today: date) -> list[GoldStep]:
    """Return all build steps for the star schema.

    Surrogate keys change with the set of names, so a dimension and its bridge are built in one step.
    """
    return [
        GoldStep("games", ("dim_game",), lambda games_df: [dim_game(games_df)]),
        _dimension_bridge_step("genre", "genres", labelled_dimension),
        _dimension_bridge_step("category", "categories", labelled_dimension),
        _dimension_bridge_step("developer", "developers", named_dimension),
        _dimension_bridge_step("publisher", "publishers", named_dimension),
        GoldStep("games", ("dim_date",), lambda games_df: [dim_date(games_df, today)]),
        _fact_step("fact_player_count", "player_counts", schemas.FACT_PLAYER_COUNT),
        _fact_step("fact_reviews", "reviews", schemas.FACT_REVIEWS),
        _fact_step("fact_achievements", "achievements", schemas.FACT_ACHIEVEMENTS),
    ]
