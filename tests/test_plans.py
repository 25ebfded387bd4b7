"""Test physical plan properties that affect performance at scale but not query results."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)

from ludomart.bronze.decode import decode_details
from ludomart.gold.measures import aggregate_player_counts
from ludomart.operators import joins
from ludomart.operators.dimensions import labelled_dimension, named_dimension
from ludomart.plans.tables import open_tables
from ludomart.reports import queries, sketches
from ludomart.session import materialize
from ludomart.sources.export import ExportReader
from tests.compare import assert_rows_equal
from tests.compare import physical_plan as plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.fixture
def large_cluster(configure):
    """Lower Spark's size thresholds so that test data is planned like a large dataset."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 64,
        }
    )


def skewed_key():
    return when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan_text = plan(open_tables(spark, sample_dir)["game_genre"])
    assert re.search(
        r"PushedFilters: .*EqualTo\(snapshot_date,.*EqualTo\(type,game\)", plan_text
    )
    assert "short_description" not in plan_text


def test_each_value_is_parsed_once(spark, sample_dir):
    export = ExportReader(spark, sample_dir)
    assert plan(decode_details(export.api_responses.read())).count(',"end"]') == 1
    assert (
        plan(queries.player_spikes(spark, sample_dir)).count(
            "substring_index(fetched_at"
        )
        == 1
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan_text = plan(open_tables(spark, sample_dir)["fact_player_count"])
    assert re.search(r"HashAggregate.*partial_max_by", plan_text)
    assert plan_text.count("Exchange") == 1 and "Window" not in plan_text


def test_top_n_per_genre_applies_group_limit_before_shuffle(spark, sample_dir):
    plan_text = plan(queries.genre_best_rated(spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan_text)


def test_bridge_table_is_built_without_shuffle(spark, sample_dir):
    games = materialize(open_tables(spark, sample_dir)["games"])
    assert "Exchange" not in plan(
        labelled_dimension(games, "appid", "genres", "genre").bridge
    )


def test_publisher_bridge_uses_skew_join(spark, large_cluster):
    games = spark.range(90_000).withColumn("names", array(skewed_key().cast("string")))
    bridge = named_dimension(games, "id", "names", "publisher").bridge.agg(
        count_distinct("id")
    )
    assert bridge.collect()[0][0] == 90_000
    assert "skew=true" in plan(bridge)


def test_player_quantiles_use_skew_join(spark, large_cluster):
    fact = spark.range(90_000).select(skewed_key(), "id").toDF("appid", "player_count")
    bridge = spark.range(5000).select(
        col("id").alias("appid"), lit("a").alias("genre_id")
    )
    quantiles = sketches.estimate_player_quantiles(bridge.distinct(), fact)
    assert quantiles.collect()[0].polls == 90_000
    assert "skew=true" in plan(quantiles)


def test_player_count_aggregation_avoids_sort_aggregate(spark, sample_dir):
    fact = open_tables(spark, sample_dir)["fact_player_count"]
    assert "SortAggregate" not in plan(aggregate_player_counts(fact, "appid"))


def test_catalog_cube_scans_each_input_once(spark, sample_dir):
    assert plan(queries.catalog_cube(spark, sample_dir)).count("FileScan") == 3


def test_larger_log_is_read_without_shuffle(spark, sample_dir):
    larger_export = ExportReader(spark, str(Path(sample_dir).with_name("sf0.1")))
    assert "Exchange" not in plan(larger_export.player_counts.read())


def test_block_join_distributes_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 20)
    df = spark.range(600).select(skewed_key().alias("key"), "id")
    pairs = joins.join_in_blocks(df, df.toDF("key", "other"), "key")
    task_rows = pairs.withColumn("task", spark_partition_id()).collect()
    assert_rows_equal(
        [row[:3] for row in task_rows], df.join(df.toDF("key", "other"), "key")
    )
    assert max(Counter(row.task for row in task_rows).values()) < len(task_rows) / 3
