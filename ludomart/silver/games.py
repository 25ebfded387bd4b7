"""Deduplicate and flatten store pages into one row per game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from ludomart import schemas
from ludomart.functions.numbers import from_minor_units, parse_double
from ludomart.functions.text import strip_html
from ludomart.functions.times import parse_instant, parse_release_date
from ludomart.operators.dedupe import DEDUPE_COUNT_COLUMNS, keep_last, tally


def is_game() -> Column:
    """Return a predicate that matches game pages, excluding demos, add-ons and other app types."""
    return col("type") == "game"


def page_dedupe_order() -> list[Column]:
    """Return the dedupe order: fetch time, then ingestion order. Invalid timestamps rank lowest."""
    return [parse_instant(col("extracted_timestamp")), col("ingest_seq")]


def get_latest_game_pages(records: DataFrame) -> DataFrame:
    """Return the latest raw page per game and snapshot, ignoring any newer non-game pages."""
    return keep_last(
        records.where(is_game()), ["source_appid", "snapshot_date"], page_dedupe_order()
    )


def flatten_pages(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten raw pages to the games schema, followed by the columns in `extra_cols`.

    Many paid games have no price, so the price and `is_free` are never derived from each other.
    """
    derived_cols = {
        "appid": col("source_appid"),
        "coming_soon": coalesce("release_date.coming_soon", lit(False)),
        "release_date": parse_release_date(col("release_date.date")),
        "price_final": from_minor_units(col("price_overview.final")),
        "currency": col("price_overview.currency"),
        "required_age": parse_double(col("required_age")),
        "short_description": strip_html(col("short_description")),
        "on_windows": col("platforms.windows"),
        "on_mac": col("platforms.mac"),
        "on_linux": col("platforms.linux"),
    }
    return pages.withColumns(derived_cols).select(*schemas.GAMES, *extra_cols)


def clean_games(snapshot: DataFrame) -> DataFrame:
    """Return one cleaned row per game from a single snapshot."""
    return flatten_pages(
        keep_last(snapshot.where(is_game()), ["source_appid"], page_dedupe_order())
    )


def tally_games(snapshot: DataFrame) -> DataFrame:
    """Clean a snapshot like `clean_games`, adding dedupe counts that account for dropped pages."""
    nested_pages = snapshot.withColumn("page", struct(*schemas.DETAILS_PAYLOAD))
    deduped = tally(
        nested_pages, ["source_appid"], page_dedupe_order(), valid=is_game()
    )
    return flatten_pages(
        deduped.select("source_appid", "page.*", *DEDUPE_COUNT_COLUMNS),
        *DEDUPE_COUNT_COLUMNS
    )


def clean_games_by_snapshot(records: DataFrame) -> DataFrame:
    """Clean each snapshot independently, returning one row per game and `snapshot_date`."""
    return flatten_pages(get_latest_game_pages(records), "snapshot_date")
