"""Test the graph, similarity and pattern mining jobs against brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations, product

import pytest
from pyspark.sql.functions import count, count_distinct, expr

from ludomart.mining import bundles, lookalikes, queries, studios
from ludomart.operators import graph, joins, similarity
from tests.builders import make_df
from tests.compare import assert_rows_equal, fetch_sql_rows

CREDITS_SCHEMA = "appid bigint, developers array<string>, publishers array<string>"


def brute_force_pagerank(weights):
    adjacency = defaultdict(dict)
    for (studio, neighbor), weight in weights.items():
        adjacency[studio][neighbor] = weight
    weighted_degree = {
        studio: sum(edges.values()) for studio, edges in adjacency.items()
    }
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(20):
        scores = {
            studio: 0.15
            + 0.85 * sum(scores[v] * w / weighted_degree[v] for v, w in edges.items())
            for studio, edges in adjacency.items()
        }
    return [(studio, len(adjacency[studio]), score) for studio, score in scores.items()]


def test_connected_components_with_long_chain_and_hub(spark):
    chain = [(n, [f"c{n:04}"], [f"c{n + 1:04}"]) for n in range(300)]
    hub = [(1000 + n, [f"s{n}"], [" hub "]) for n in range(150)]
    isolated = [
        (2000, ["solo"], ["solo"]),
        (2001, ["solo", ""], None),
        (2002, None, None),
    ]
    components_df = studios.find_studio_components(
        make_df(spark, CREDITS_SCHEMA, chain + hub + isolated)
    )
    assert_rows_equal(
        components_df.groupBy("group_name", "group_studios", "group_games").count(),
        [("c0000", 301, 300, 301), ("hub", 151, 150, 151), ("solo", 1, 2, 1)],
    )


@pytest.mark.parametrize("block_rows", [joins.BLOCK_ROWS, 7])
def test_pagerank_with_large_overlapping_and_duplicate_teams(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    names = [f"s{n}" for n in range(120)]
    teams = [names[:60], names[:60], names[30:90], ["alone"]]
    teams += [rng.sample(names, rng.randint(1, 5)) for _ in range(80)]
    games_df = make_df(
        spark, CREDITS_SCHEMA, [(n, team, team[:1]) for n, team in enumerate(teams)]
    )
    weights = Counter(pair for team in teams for pair in permutations(team, 2))
    assert_rows_equal(
        studios.compute_studio_pagerank(games_df), brute_force_pagerank(weights)
    )


def test_pagerank_with_skewed_publisher_across_salt_buckets(spark):
    names = [f"s{n}" for n in range(2 * graph.TEAMS_PER_SALT_BUCKET + 1)]
    games_df = make_df(
        spark, CREDITS_SCHEMA, [(n, [name], ["hub"]) for n, name in enumerate(names)]
    )
    weights = {pair: 1 for name in names for pair in permutations([name, "hub"])}
    assert_rows_equal(
        studios.compute_studio_pagerank(games_df), brute_force_pagerank(weights)
    )


def test_pagerank_on_sample_export(spark, sample_dir):
    weights = {
        (a, b): games
        for a, b, games in fetch_sql_rows(sample_dir, "studio_links")
        if a != b
    }
    assert_rows_equal(
        queries.studio_influence(spark, sample_dir), brute_force_pagerank(weights)
    )


@pytest.mark.parametrize(
    "threshold, min_size", [(Fraction(4, 5), 5), (Fraction(2, 3), 1)]
)
def test_similar_sets_match_brute_force_jaccard(spark, threshold, min_size):
    rng = random.Random(4)
    sets = [set()]
    for size in range(1, 45):
        base = rng.sample(range(60), size)
        for _ in range(7):
            subset = rng.sample(base, size - rng.randint(0, size // 5))
            sets.append({*subset, *rng.sample(range(60), rng.randint(0, size // 6))})
    items_df = make_df(
        spark, "item int, value array<int>", [*enumerate(map(list, sets)), (-1, None)]
    )
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) >= threshold * len(a | b)
    ]
    assert_rows_equal(
        similarity.find_similar_sets(items_df, threshold, min_size), expected
    )


def test_extending_skewed_signatures_prunes_candidates_without_losing_pairs(
    spark, monkeypatch
):
    rng, candidate_dfs = random.Random(6), []
    sets = [set(rng.sample(range(18), rng.randint(8, 10))) for _ in range(700)]
    items_df = make_df(spark, "item int, value array<int>", enumerate(map(list, sets)))
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= 4 * len(a ^ b)
    ]

    def spy_join(*args):
        candidate_dfs.append(joins.join_in_blocks(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "join_in_blocks", spy_join)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 5)
    for skew_threshold in (len(sets), 2):
        monkeypatch.setattr(similarity, "CROWDED_SIGNATURE", skew_threshold)
        pairs_df = similarity.find_similar_sets(items_df, Fraction(4, 5), 5)
        assert_rows_equal(pairs_df.select("item_a", "item_b"), expected)
    baseline_count, extended_count = (
        df.where("group != other").count() for df in candidate_dfs
    )
    assert extended_count < baseline_count / 3


def test_many_duplicate_tag_sets_yield_each_pair_once(spark):
    num_copies = similarity.ITEMS_PER_BLOCK + 100
    tags = (
        [list("abcde")] * num_copies + [list("fedcba")] * num_copies + [list("vwxyz")]
    )
    apps_df = make_df(spark, "appid bigint, tags array<string>", enumerate(tags))
    grouped_pairs = lookalikes.find_similar_games(apps_df).groupBy(
        "shared_tags", expr("appid_a < appid_b")
    )
    within_group = num_copies * (num_copies - 1) // 2
    across_groups = num_copies**2
    assert_rows_equal(
        grouped_pairs.agg(count("*"), count_distinct("appid_a", "appid_b")),
        [
            (5, True, within_group + across_groups, within_group + across_groups),
            (6, True, within_group, within_group),
        ],
    )


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_name_variants_match_brute_force_for_short_names(spark):
    names = sorted(
        "".join(letters) for n in (1, 2, 3) for letters in product("aAéÉ🎲", repeat=n)
    )
    games_df = make_df(
        spark,
        CREDITS_SCHEMA,
        [(n, [name, f" {name}"], None) for n, name in enumerate(names)],
    )
    distances = {
        (a, b): edit_distance(a.replace("A", "a"), b.replace("A", "a"))
        for a, b in combinations(names, 2)
    }
    expected = [
        (*pair, distance, 1, 1) for pair, distance in distances.items() if distance <= 1
    ]
    assert_rows_equal(lookalikes.find_developer_name_variants(games_df), expected)


def test_finds_single_edits_in_long_text(spark):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 2 * similarity.GAPS_PER_TEXT + 1)))
    positions = [*range(7), *range(len(text) - 7, len(text))]
    variants = [
        text[:i] + replacement + text[i + 1 :]
        for i in positions
        for replacement in ("", "x", text[i] + "x")
    ]
    items_df = make_df(
        spark,
        "item int, value string",
        enumerate([text, *variants, "xx" + text[2:], ""]),
    )
    pairs_df = similarity.find_pairs_within_one_edit(items_df).where("item_a = 0")
    assert_rows_equal(pairs_df, [(0, item + 1, 1) for item in range(len(variants))])


def test_category_set_at_exact_min_support_is_included(spark):
    baskets = [[2, 10, 5]] * 7 + [[3, 4]] * 6 + [[1]] * 337 + [[None]] * 50
    rows = [
        (appid, category) for appid, basket in enumerate(baskets) for category in basket
    ]
    itemsets_df = bundles.find_frequent_category_sets(
        make_df(spark, "appid bigint, category_id bigint", rows)
    )
    expected_itemsets = ["2,5", "2,10", "5,10", "2,5,10"]
    assert_rows_equal(
        itemsets_df, [(ids, ids.count(",") + 1, 7, 0.02) for ids in expected_itemsets]
    )
