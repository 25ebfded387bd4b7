import math
from collections import defaultdict

import numpy as np

from ludomart.llm.kmeans_tree import KMeansTree
from ludomart.llm.neighbours import build_index, nearest_neighbours
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", list(rows))
    )


def compute_recall(neighbours, vectors, k):
    """Return recall@k against brute-force search, asserting that scores and order are exact."""
    rows_by_query = defaultdict(list)
    for row in sorted(neighbours):
        assert math.isclose(
            row.score, vectors[row.query_id] @ vectors[row.vec_id], abs_tol=1e-12
        )
        rows_by_query[row.query_id].append(row)
    hits = 0
    for query_id, rows in rows_by_query.items():
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        true_neighbours = [
            n
            for n in np.argsort(-(vectors @ vectors[query_id]).round(9), kind="stable")
            if n != query_id
        ]
        hits += len({row.vec_id for row in rows}.intersection(true_neighbours[:k]))
    return hits / (k * len(rows_by_query))


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[np.arange(count) % 30]
    vectors += rng.normal(0, 0.3, (count, 16))
    return (vectors * rng.uniform(0.5, 2, (count, 1))).astype(np.float32).astype(float)


def test_traversal_visits_every_leaf_once():
    vectors = generate_clustered_vectors(1000)
    tree = KMeansTree(vectors, branching=4, leaf_size=10)
    assert len(tree.children) > 5
    assert sorted(tree.best_bins(vectors[0])) == list(range(tree.leaves))


def test_reaches_calibrated_recall_with_few_leaf_visits_on_skewed_data(spark):
    vectors = generate_clustered_vectors(3000)
    vectors[2000:] = vectors[1]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, leaf_size=16, sample_rows=1500)
    assert index.leaf_sizes.sum() == len(vectors)
    neighbours = nearest_neighbours(
        index, embeddings_df.where("vec_id % 7 = 0"), 10, cell_rows=200
    ).collect()
    assert (
        len(neighbours) == 10 * 429 and compute_recall(neighbours, vectors, 10) >= 0.93
    )
    assert neighbours[0].leaf_visits < len(index.leaf_sizes) / 3


def test_skips_invalid_rows_and_breaks_ties_by_smaller_key(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 1, 1],
    ]
    valid_vector_rows = [
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, -1]),
        (2, [2, -1]),
        (None, [9, 9]),
    ]
    embeddings_df = embeddings(
        spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
    )
    assert_rows_equal(
        nearest_neighbours(build_index(embeddings_df), embeddings_df, 5).drop(
            "leaf_visits"
        ),
        [
            (1, 1, 2, 2.0),
            (1, 2, 3, 2.0),
            (2, 1, 3, 3.0),
            (2, 2, 1, 2.0),
            (3, 1, 2, 3.0),
            (3, 2, 1, 2.0),
        ],
    )


def test_empty_table_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    assert nearest_neighbours(build_index(empty_df), empty_df, 5).isEmpty()
