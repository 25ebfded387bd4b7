import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from ludomart import schemas
from ludomart.operators import dedupe, dimensions, medians, numbering, ranking
from ludomart.operators.numbering import number_rows
from ludomart.operators.series import summarize_deltas
from ludomart.operators.shaping import create_literal_df, conform_to_schema
from tests.builders import NOON, make_df
from tests.compare import assert_rows_equal


def test_conform_to_schema_reorders_casts_and_adds_missing_columns(spark):
    df = create_literal_df(spark, [(1, "x")], {"a": "int", "extra": "string"})
    conformed_df = conform_to_schema(df, {"b": "date", "a": "bigint"})
    assert conformed_df.dtypes == [("b", "date"), ("a", "bigint")]
    assert_rows_equal(conformed_df, [(None, 1)])


def test_deduplication_keeps_all_columns_from_selected_row(spark):
    rows = [
        ("k", 5, 1, "old"),
        ("k", 5, 2, None),
        ("k", None, 3, "bad"),
        (None, 1, 4, "x"),
    ]
    df = make_df(
        spark, "key string, time int, seq int, value string", rows
    ).repartition(3)
    assert_rows_equal(
        dedupe.keep_last(df, ["key"], ["time", "seq"]), [rows[1], rows[3]]
    )
    assert_rows_equal(dedupe.keep_first(df, ["key"], ["seq"]), [rows[0], rows[3]])


def test_tally_counts_total_and_valid_rows_per_key(spark):
    df = make_df(
        spark,
        "key int, seq int, v int",
        [(1, 1, 5), (1, 2, 7), (1, 3, -1), (2, 4, None)],
    )
    counts_df = dedupe.tally(df, ["key"], ["seq"], valid=col("v") >= 0)
    assert_rows_equal(counts_df, [(1, 2, 7, 3, 2), (2, None, None, 1, 0)])
    assert_rows_equal(dedupe.get_valid_rows(counts_df), [(1, 2, 7)])


def test_row_numbers_are_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    names = [
        f"{prefix}{n}" for prefix in ("Z", "a", "É", "Ａ", "🎲") for n in range(200)
    ]
    df = make_df(spark, "name string", zip(names)).repartition(5)
    numbered_df = number_rows(df, ["name"], "id", start=2**40)
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(numbered_df, enumerate(sorted(names), 2**40))


@pytest.mark.parametrize(
    "odd_keys, most_words", [([], 99), ([None], 99), ([63], 99), ([], 1)]
)
def test_stored_row_numbers_match_sort_order(spark, monkeypatch, odd_keys, most_words):
    monkeypatch.setattr(numbering, "MOST_WORDS", most_words)
    keys = [*odd_keys, -(2**63), *range(-70, 130), *range(4000, 4300, 7), 2**63 - 1]
    df = make_df(spark, "key bigint", zip(keys)).repartition(5)
    numbered_df, count = numbering.number_and_count(
        df, ["key"], "id", start=2**40, stored=True
    )
    assert count == len(keys)
    assert_rows_equal(
        numbered_df,
        enumerate(sorted(keys, key=lambda key: (key is not None, key)), 2**40),
    )


def test_top_n_is_consistent_above_and_below_limit_threshold(spark):
    df = spark.range(30_000)
    count = ranking.TOP_N_LIMIT_THRESHOLD + 5
    expected = [(pos, 30_000 - pos) for pos in range(1, count + 1)]
    assert_rows_equal(ranking.top_n(df, [desc("id")], count), expected)
    assert_rows_equal(ranking.top_n(df, [desc("id")], 3), expected[:3])


def test_sample_is_exact_size_uniform_and_deterministic(spark):
    def draw_sample(num_partitions, seed):
        return ranking.sample_exact(
            spark.range(0, 4000, 1, num_partitions), "id", 1000, seed
        ).collect()

    sample = draw_sample(1, seed=42)
    assert_rows_equal(draw_sample(7, seed=42), sample)
    assert set(draw_sample(1, seed=43)) != set(sample)
    assert len({row.id for row in sample}) == 1000
    assert all(
        200 < count < 300
        for count in Counter(row.id // 1000 for row in sample).values()
    )


def test_median_is_exact_for_large_groups(spark):
    size = 2 * medians.LARGE_GROUP_ROWS
    rng = random.Random(1)
    groups = {
        "even": [rng.expovariate(1) for _ in range(size)],
        None: [rng.random() for _ in range(size + 1)],
        "split": [0.0] * (size // 2) + [10.0] * (size // 2),
        "small": [1.0, 2.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = make_df(
        spark, "key string, v double", [*rows, ("small", None), ("none", None)]
    )
    result_df = medians.aggregate_with_median(df, ["key"], "v", "median", F.max("v"))
    expected = [
        (key, statistics.median(group), max(group)) for key, group in groups.items()
    ]
    assert_rows_equal(result_df, [*expected, ("none", None, None)])


def test_deltas_are_computed_within_and_across_days(spark):
    rng = random.Random(2)
    series = {key: [rng.random() for _ in range(key + 1)] for key in range(30)}
    rows = [
        (key, NOON + timedelta(hours=9 * index), value)
        for key, values in series.items()
        for index, value in enumerate(values)
    ]
    result_df = summarize_deltas(
        make_df(spark, "k int, t timestamp, v double", rows), ["k"], "t", "v"
    )
    deltas = {
        key: [abs(b - a) for a, b in pairwise(values)] for key, values in series.items()
    }
    assert_rows_equal(
        result_df,
        [
            (k, len(v), v[0], v[-1], max(deltas[k], default=None))
            for k, v in series.items()
        ],
    )


def test_labelled_dimension(spark):
    genres = [
        (1, [("1", "Action"), ("1", "Action"), ("2", "Strategy"), ("3", None), None]),
        (
            2,
            [
                ("1", "Aksiyon"),
                ("2", "Estrategia"),
                ("3", None),
                (None, "a"),
                (None, "b"),
            ],
        ),
        (3, [("01", None), ("3", "Rare")]),
        (4, []),
        (5, None),
    ]
    games_df = make_df(
        spark, {"appid": "bigint", "genres": schemas.GAME_LISTS["genres"]}, genres
    )
    dim_df, bridge_df = dimensions.labelled_dimension(
        games_df, "appid", "genres", "genre"
    )
    assert_rows_equal(
        dim_df, [("1", "Action"), ("2", "Estrategia"), ("3", "Rare"), ("01", None)]
    )
    shared_genres = [(appid, genre) for appid in (1, 2) for genre in "123"]
    assert_rows_equal(bridge_df, [*shared_genres, (2, None), (3, "01"), (3, "3")])


def test_named_dimension(spark):
    rows = [
        (1, [" Zed ", "Zed", "acme", "", None]),
        (2, ["\tzed"]),
        (3, [" "]),
        (4, None),
    ]
    games_df = make_df(spark, "appid bigint, names array<string>", rows)
    dim_df, bridge_df = dimensions.named_dimension(games_df, "appid", "names", "firm")
    assert_rows_equal(dim_df, [(1, "Zed"), (2, "acme"), (3, "zed")])
    assert_rows_equal(bridge_df, [(1, 1), (1, 2), (2, 3)])
