from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ludomart.gold import measures, star
from ludomart.gold.featured import fact_featured
from tests.builders import NOON, make_df
from tests.compare import assert_rows_equal

TODAY = date(2024, 3, 2)


def collect_dim_date(spark, *release_dates):
    return sorted(
        star.dim_date(
            make_df(spark, "release_date date", zip(release_dates)), TODAY
        ).collect()
    )


def test_dim_date_spans_first_release_to_today(spark):
    days = collect_dim_date(spark, date(2024, 2, 28), None, date(2030, 1, 1))
    assert [day.date_id for day in days] == [20240228, 20240229, 20240301, 20240302]
    assert tuple(days[-1]) == (20240302, TODAY, 2024, 1, 3, 2, 5, "Saturday", True)


def test_dim_date_without_past_releases(spark):
    assert collect_dim_date(spark, None)[0].date == date(2000, 1, 1)
    assert collect_dim_date(spark, date(2024, 3, 3)) == []


def test_fact_featured_preserves_positions_and_keeps_last_duplicate_section(spark):
    items = '[7, {"id": "8"}, {"id": 9, "final_price": 749, "discount_percent": 1.5}, {"id": 9}]'
    payload = (
        '{"a": {"items": [{"id": 1}]}, "b": {"items": {"id": 2}}, "a": {"items": %s}}'
        % items
    )
    schema = "minute_key string, extracted_at timestamp, payload string"
    fact_df = fact_featured(make_df(spark, schema, [("20260101_1200", NOON, payload)]))
    assert_rows_equal(
        fact_df.select("section", "pos", "appid", "discount_percent", "price_final"),
        [("a", 3, 9, None, 7.49), ("a", 4, 9, None, None)],
    )


@pytest.mark.parametrize("roll_up", [measures.daily_player_stats, measures.daily_peaks])
def test_rollup_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch, roll_up
):
    monkeypatch.setattr("ludomart.operators.spreading.FILE_BYTES_PER_TASK", 4000)
    polls_path = str(tmp_path / "polls 100%+")
    spark.range(20_000).select(
        col("id").alias("appid"),
        lit(20260101).alias("date_id"),
        lit(NOON).alias("fetched_at"),
        col("id").alias("player_count"),
    ).write.parquet(polls_path)
    daily_df = roll_up(spark.read.parquet(polls_path))
    rows = daily_df.select("appid", "peak_players", spark_partition_id()).collect()
    assert_rows_equal([row[:2] for row in rows], [(n, n) for n in range(20_000)])
    assert max(Counter(row[2] for row in rows).values()) < 1000
