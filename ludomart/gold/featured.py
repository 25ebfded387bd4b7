"""Fact table of app placements on the featured page, with position, timestamp and price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, posexplode

from ludomart.functions.documents import distinct_members, mark_json, get_member
from ludomart.functions.numbers import from_minor_units
from ludomart.functions.times import date_key, utc_day

_ITEM_SCHEMA = "struct<id:bigint,name:string,discount_percent:bigint,final_price:bigint,currency:string>"


def fact_featured(pages_df: DataFrame) -> DataFrame:
    """Flatten featured pages to one row per page, section and item.

    Any top-level member with an `items` array is a section. Items without an integer id are dropped
    but still count toward positions. Non-game apps and duplicate listings are retained.
    """
    sections_df = pages_df.select(
        "*", inline(distinct_members(mark_json(col("payload"))))
    )
    items = posexplode(
        get_member(col("value"), "items", f"array<{_ITEM_SCHEMA}>")
    ).alias("index", "item")
    return (
        sections_df.select("minute_key", "extracted_at", "key", items)
        .where(col("item.id").isNotNull())
        .select(
            "minute_key",
            col("key").alias("section"),
            (col("index") + 1).alias("pos"),
            col("item.id").alias("appid"),
            date_key(utc_day(col("extracted_at"))).alias("date_id"),
            *("extracted_at", "item.name", "item.discount_percent"),
            from_minor_units(col("item.final_price")).alias("price_final"),
            "item.currency",
        )
    )
