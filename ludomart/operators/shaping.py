"""Projections, unions and small literal tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from ludomart.schemas import Schema, to_ddl


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns in schema order, filling missing columns with typed nulls."""
    existing_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(f"CAST({source_exprs[n]} AS {schema[n]}) AS `{n}`" for n in schema)
    )


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing predicate pushdown from re-evaluating them.

    Spark pushes a filter below a projection by inlining the column's expression, so a parser would
    run once per reference. Generator output is never inlined that way.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, such as a run's status rows, without needing a Python worker."""
    structs = [struct(*map(lit, row)).cast(f"struct<{to_ddl(schema)}>") for row in rows]
    if not structs:
        return conform_to_schema(spark.range(0).limit(0).select(), schema)
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))
