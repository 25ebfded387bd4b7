"""Read-only data quality checks on the warehouse."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    when,
)

from ludomart.functions.numbers import safe_ratio, total, widen_to_decimal
from ludomart.gold.star import FOREIGN_KEYS
from ludomart.operators.shaping import union_all
from ludomart.plans.tables import Tables
from ludomart.silver.load import SILVER_TABLES


def _build_validation_rules() -> dict[str, dict[str, Column]]:
    """Return the violation predicates for each table. A null result is not a violation."""
    reviews, positive, negative = map(
        col, ["total_reviews", "total_positive", "total_negative"]
    )
    return {
        "games": {"out_of_range": least("price_final", "required_age") < 0},
        "player_counts": {"out_of_range": col("player_count") < 0},
        "reviews": {
            "out_of_range": (least(reviews, positive, negative) < 0)
            | (col("positive_ratio") > 1),
            "totals_mismatch": widen_to_decimal(positive) + widen_to_decimal(negative)
            != reviews,
        },
        "achievements": {"out_of_range": ~col("percent").between(0, 100)},
    }


def check_table(
    df: DataFrame,
    key: Sequence[str],
    rules: dict[str, Column],
    games_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per `rule` with its `checked` and `violations` counts, in a single pass.

    Duplicate and null keys are always checked, and orphan app ids if `games_df` is given. Counts
    are aggregated by key and then by app, so the join to `games_df` has only one row per app.
    """
    rules = {"null_key": reduce(or_, (col(name).isNull() for name in key)), **rules}
    counts_df = df.groupBy(*key).agg(
        count("*").alias("checked"),
        (count("*") - 1).alias("duplicate_grain"),
        *(count_if(is_violation).alias(rule) for rule, is_violation in rules.items()),
    )

    def sum_counts(input_df: DataFrame) -> list[Column]:
        return [
            coalesce(F.sum(c), lit(0)).alias(c)
            for c in input_df.columns
            if c not in key
        ]

    if games_df is not None:
        known_apps_df = (
            games_df.select("appid").distinct().withColumn("orphan_appid", lit(0))
        )
        per_app_df = (
            counts_df.groupBy("appid")
            .agg(*sum_counts(counts_df))
            .join(known_apps_df, "appid", "left")
        )
        counts_df = per_app_df.withColumn(
            "orphan_appid", coalesce("orphan_appid", "checked")
        )
    totals_df = counts_df.agg(*sum_counts(counts_df))
    return totals_df.unpivot("checked", None, "rule", "violations").select(
        "rule", "checked", "violations"
    )


def validate_silver(tables: Tables) -> DataFrame:
    """Report every rule for the four silver tables, including rules with no violations."""
    results = []
    for name, rules in _build_validation_rules().items():
        games_df = None if name == "games" else tables["games"]
        result_df = check_table(tables[name], SILVER_TABLES[name].key, rules, games_df)
        results.append(result_df.select(lit(name).alias("table_name"), "*"))
    return union_all(results)


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Count the rows `checked` and those with a null or unknown key, per star schema foreign key.

    Such rows are dropped by any dashboard that joins to the dimension. Rows are aggregated by key
    before the join, so a frequently polled app does not skew it.
    """

    def check_foreign_key(table_name: str, key: str, dimension: str) -> DataFrame:
        dim_keys_df = tables[dimension].select(key, lit(True).alias("known"))
        key_counts_df = (
            tables[table_name].groupBy(key).count().join(dim_keys_df, key, "left")
        )
        row_count, is_null = col("count"), isnull(key)
        return key_counts_df.agg(
            lit(table_name).alias("table_name"),
            lit(dimension).alias("dimension"),
            total(row_count).alias("checked"),
            total(when(is_null, row_count)).alias("null_keys"),
            total(when(~is_null & isnull("known"), row_count)).alias("unknown_keys"),
        )

    return union_all(check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def compute_field_coverage(df: DataFrame) -> DataFrame:
    """Count non-null values per column. Empty strings, empty arrays and zeros count as filled."""
    counts_df = df.agg(
        count("*").alias("row_count"), *(count(c).alias(c) for c in df.columns)
    )
    return counts_df.unpivot("row_count", None, "column_name", "filled").select(
        "column_name",
        "row_count",
        "filled",
        safe_ratio(col("filled"), col("row_count")).alias("coverage"),
    )


def compute_silver_coverage(tables: Tables) -> DataFrame:
    """Return the non-null coverage of every column in the four silver tables."""
    return union_all(
        compute_field_coverage(tables[name]).select(lit(name).alias("table_name"), "*")
        for name in SILVER_TABLES
    )
