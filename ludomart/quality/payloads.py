"""Profile the raw JSON payloads of each feed to reveal schema drift that declared schemas hide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)

from ludomart.bronze.responses import with_document
from ludomart.functions.documents import (
    distinct_members,
    array_elements,
    is_object,
    json_type,
)
from ludomart.functions.times import utc_day
from ludomart.operators.shaping import union_all
from ludomart.session import materialize

_SOURCE_DAY_KEY = ["source", "fetch_date"]


def _explode_json_children(nodes_df: DataFrame) -> DataFrame:
    """Explode JSON nodes by one level. Only objects and arrays keep their text, for the next pass."""

    def build_child(path_segment: Column, value: Column) -> Column:
        value_type = json_type(value)
        return struct(
            concat("path", path_segment).alias("path"),
            value_type.alias("json_type"),
            when(value_type.isin("object", "array"), value).alias("value"),
        )

    def build_member_child(entry: Column) -> Column:
        key = when(entry.key.rlike(r"^[0-9]+\z"), "*").otherwise(entry.key)
        return build_child(concat(lit("."), key), entry.value)

    value = col("value")
    members = transform(distinct_members(value), build_member_child)
    elements = transform(
        array_elements(value), lambda element: build_child(lit("[]"), element)
    )
    children = inline(when(is_object(value), members).otherwise(elements))
    return nodes_df.where(value.isNotNull()).select(
        *_SOURCE_DAY_KEY, "response", children
    )


def profile_payloads(*response_dfs: DataFrame) -> DataFrame:
    """Count values, and the responses containing them, per source, day, path and JSON type.

    Every status 200 body that is a JSON object is traversed to full depth, one level per pass.
    Numeric keys, such as app ids, are normalized to `*`. `mixed_types` flags a path with more than
    one non-null type on that day.
    """
    landed_df = union_all(
        df.select(
            *("source", "status", "body"),
            utc_day(col("fetched_at")).alias("fetch_date"),
            struct(lit(table_index).alias("table"), "ingest_seq").alias("response"),
        )
        for table_index, df in enumerate(response_dfs)
    )
    roots_df = with_document(landed_df).where("doc IS NOT NULL")
    roots_df = materialize(
        roots_df.selectExpr(*_SOURCE_DAY_KEY, "response", "'$' AS path", "doc AS value")
    )
    level_dfs = [materialize(_explode_json_children(roots_df))]
    while not level_dfs[-1].where("value IS NOT NULL").isEmpty():
        level_dfs.append(materialize(_explode_json_children(level_dfs[-1])))

    path_counts_df = (
        union_all(level_dfs)
        .groupBy(*_SOURCE_DAY_KEY, "path", "json_type")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("response").alias("responses"),
        )
    )
    body_counts_df = (
        roots_df.groupBy(*_SOURCE_DAY_KEY).count().toDF("feed", "day", "bodies")
    )
    type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy(*_SOURCE_DAY_KEY, "path")
    )
    return path_counts_df.join(
        body_counts_df, expr("source <=> feed AND fetch_date <=> day")
    ).select(
        *path_counts_df.columns,
        (col("responses") / col("bodies")).alias("share"),
        (type_count > 1).alias("mixed_types"),
    )
