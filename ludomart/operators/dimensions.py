"""Normalize an array column into a dimension table and a many-to-many bridge table.

The input has one row per parent key (`owner`), so duplicates can only occur within a single array.
Bridge entries are therefore deduplicated within each row, which needs no shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    inline,
    transform,
)

from ludomart.functions.text import strip
from ludomart.operators.dedupe import keep_first
from ludomart.operators.numbering import number_rows


class DimensionWithBridge(NamedTuple):
    """A dimension and the bridge table that references it. They are only valid together."""

    dimension: DataFrame
    bridge: DataFrame


def explode_structs(rows: DataFrame, owner: str, column: str) -> DataFrame:
    """Explode a struct array into one row per non-null element, with its fields and `owner`."""
    return rows.select(owner, inline(array_compact(column)))


def clean_names(names: Column) -> Column:
    """Trim whitespace from an array of names and remove nulls, blanks and duplicates."""
    return array_distinct(F.filter(transform(names, strip), lambda name: name != ""))


def explode_names(
    rows: DataFrame, owner: str, column: str, output_column: str
) -> DataFrame:
    """Explode an array of names into one row per `owner` and distinct cleaned name."""
    return rows.select(owner, explode(clean_names(col(column))).alias(output_column))


def get_most_frequent_label(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Return the most frequent non-null label per non-null key. Ties go to the smallest label."""
    label_counts = (
        rows.where(col(key).isNotNull())
        .groupBy(key, label)
        .agg(count(label).alias("_n"))
    )
    return keep_first(label_counts, [key], [-col("_n"), label]).drop("_n")


def labelled_dimension(
    rows: DataFrame, owner: str, column: str, entity: str
) -> DimensionWithBridge:
    """Build an (`<entity>_id`, `<entity>_name`) dimension from an array of {id, description}.

    Source ids are preserved. Labels are localized per page, so each id takes its most frequent
    label. An element without an id appears in the bridge with a null key.
    """
    key, label = f"{entity}_id", f"{entity}_name"
    elements = explode_structs(rows, owner, column).select(
        col("id").alias(key), col("description").alias(label)
    )
    ids = array_distinct(array_compact(column).getField("id"))
    return DimensionWithBridge(
        get_most_frequent_label(elements, key, label),
        rows.select(owner, explode(ids).alias(key)),
    )


def named_dimension(
    rows: DataFrame, owner: str, column: str, entity: str
) -> DimensionWithBridge:
    """Build an (`<entity>_id`, `<entity>_name`) dimension from an array of names.

    Surrogate keys run from 1 to N in code point order of the names.
    """
    key = f"{entity}_id"
    name_column = f"{entity}_name"
    names_df = explode_names(rows, owner, column, name_column)
    dimension = number_rows(names_df.select(name_column).distinct(), [name_column], key)
    return DimensionWithBridge(
        dimension, names_df.join(dimension, name_column).select(owner, key)
    )
