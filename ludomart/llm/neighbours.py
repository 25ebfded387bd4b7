"""Approximate maximum inner product search using a k-means tree.

The tree is fitted on a bounded sample and broadcast, then every row is assigned to a leaf. At search
time, the leaves are concatenated and partitioned into equal-sized cells, which coalesces small
leaves and splits skewed ones. Each query is routed to the cells covering the leaves that it visits.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    flatten,
    floor,
    forall,
    from_json,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from ludomart.llm.kmeans_tree import KMeansTree
from ludomart.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    concat_ranges,
    find_runs,
)
from ludomart.session import materialize

SAMPLE_ROWS = 32_768
CALIBRATION_QUERIES = 256
CELL_ROWS = 2048
_QUERIES_PER_BLOCK = 512
_CELLS_PER_MERGE = 1024
_VISIT_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class TreeIndex:
    """A broadcast tree, the indexed `rows` (`id`, `vector`, `leaf`) and the row count per leaf."""

    tree: Broadcast
    rows: DataFrame
    leaf_sizes: np.ndarray
    dimensions: int


def _filter_valid_vectors(vectors_df: DataFrame, key: str, vector: str) -> DataFrame:
    df = vectors_df.select(col(key).cast("long"), vector).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda v: v != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return array.flatten().to_numpy().astype(float).reshape(len(array), dimensions)


def _sample(df: DataFrame, total_rows: int, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` rows by hash, pre-filtering so few rows reach the final task."""
    id_hash = xxhash64("id")
    prefiltered_df = df.where(pmod(id_hash, lit(max(total_rows, 1))) < 2 * sample_size)
    return prefiltered_df.orderBy(id_hash, "vector").limit(sample_size)


def build_index(
    vectors_df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    branching: int = 16,
    leaf_size: int = 32,
    sample_rows: int = SAMPLE_ROWS,
) -> TreeIndex:
    """Index all valid rows using a k-means tree fitted on at most `sample_rows` of them.

    Each leaf holds about `leaf_size` sampled rows. A row is excluded if its key is null, or if its
    vector is null, is all zeros, contains a null or non-finite value, or differs from the most
    common length. Empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors_df, key, vector)
    length = F.size("vector").alias("length")
    length_counts_df = (
        valid_df.groupBy(length).count().orderBy(desc("count"), desc("length"))
    )
    dimensions, total_rows = length_counts_df.first() or (1, 0)
    valid_df = valid_df.where(F.size("vector") == dimensions)
    sample = _to_matrix(
        _sample(valid_df, total_rows, sample_rows).toArrow()["vector"], dimensions
    )
    tree = vectors_df.sparkSession.sparkContext.broadcast(
        KMeansTree(sample, branching, leaf_size)
    )

    def assign_leaves(batches: Batches) -> Batches:
        for batch in batches:
            leaves = tree.value.assign(_to_matrix(batch["vector"], dimensions))
            yield batch.append_column("leaf", pa.array(leaves))

    schema = f"id long, vector {valid_df.dtypes[1][1]}, leaf int"
    indexed_df = materialize(map_batches(valid_df, assign_leaves, schema))
    leaf_sizes = np.zeros(tree.value.leaves, np.int64)
    for leaf, size in indexed_df.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    return TreeIndex(tree, indexed_df, leaf_sizes, dimensions)


def _route_queries(
    index: TreeIndex, queries_df: DataFrame, k: int, leaf_visits: int, cell_rows: int
) -> DataFrame:
    """Return one row per query and target `cell`, with the `leaves` to search in that cell."""
    tree = index.tree
    leaf_sizes = index.leaf_sizes
    dimensions = index.dimensions
    first_cells = (np.cumsum(leaf_sizes) - leaf_sizes) // cell_rows
    cell_counts = np.where(
        leaf_sizes > 0, (np.cumsum(leaf_sizes) - 1) // cell_rows - first_cells + 1, 0
    )

    def select_leaves(query: np.ndarray) -> np.ndarray:
        leaves, row_count = [], 0
        for leaf in tree.value.best_bins(query):
            leaves.append(leaf)
            row_count += leaf_sizes.item(leaf)
            if len(leaves) >= leaf_visits and row_count > k:
                break
        return np.sort(np.array(leaves, np.int32))

    def route_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row, query in enumerate(_to_matrix(batch["vector"], dimensions)):
                leaves = select_leaves(query)
                cells_per_leaf = cell_counts[leaves]
                cells, counts = np.unique(
                    concat_ranges(first_cells[leaves], cells_per_leaf),
                    return_counts=True,
                )
                leaves_by_cell = list_array(counts, np.repeat(leaves, cells_per_leaf))
                replicas = batch.take(np.full(len(cells), row)).append_column(
                    "cell", pa.array(cells)
                )
                yield replicas.append_column("leaves", leaves_by_cell)

    schema = f"id long, vector {queries_df.dtypes[1][1]}, cell long, leaves array<int>"
    return map_batches(queries_df, route_partition, schema)


def _search_cell(
    cell: pa.RecordBatch, queries: pa.RecordBatch, k: int, dimensions: int
):
    """Return a cell's top `k` rows for each query, restricted to the leaves the query visits."""
    row_vectors = _to_matrix(cell["vector"], dimensions)
    query_vectors = _to_matrix(queries["vector"], dimensions)
    ids = cell["id"].to_numpy()
    leaves = cell["leaves"].flatten().to_numpy()
    visited_leaves = queries["leaves"].flatten().to_numpy()
    visit_query_idx = np.repeat(
        np.arange(len(query_vectors)), queries["leaves"].value_lengths().to_numpy()
    )
    scores = np.full((len(query_vectors), len(row_vectors)), -np.inf)
    for start, end in find_runs(leaves):
        leaf_query_idx = visit_query_idx[visited_leaves == leaves[start]]
        scores[leaf_query_idx, start:end] = (
            query_vectors[leaf_query_idx] @ row_vectors[start:end].T
        )
    scores[queries["id"].to_numpy()[:, None] == ids] = -np.inf

    # Rounding in a matrix product depends on row position. Rescore the candidates with a fixed
    # summation order so that identical vectors tie exactly.
    effective_k = min(k, len(row_vectors))
    tolerance = (
        1e-9
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(row_vectors, axis=1).max()
    )
    cutoff = np.partition(scores, -effective_k, axis=1)[:, -effective_k] - tolerance
    query_idx, row_idx = np.nonzero((scores >= cutoff[:, None]) & (scores > -np.inf))
    exact_scores = sum(
        query_vectors[query_idx, dim] * row_vectors[row_idx, dim]
        for dim in range(dimensions)
    )
    counts = np.bincount(query_idx, minlength=len(query_vectors))
    hit_counts = np.minimum(counts, k)
    top_k = np.lexsort((ids[row_idx], -exact_scores, query_idx))[
        concat_ranges(np.cumsum(counts) - counts, hit_counts)
    ]
    hits = pa.StructArray.from_arrays(
        [-exact_scores[top_k], ids[row_idx[top_k]], leaves[row_idx[top_k]]],
        ["shortfall", "id", "leaf"],
    )
    return queries.select(["id", "cell"]).append_column(
        "hits", list_array(hit_counts, hits)
    )


def _search(
    index: TreeIndex, queries_df: DataFrame, k: int, leaf_visits: int, cell_rows: int
) -> DataFrame:
    dimensions = index.dimensions
    leaf_sizes = index.leaf_sizes

    def lookup_by_leaf(values: np.ndarray) -> Column:
        return from_json(lit(json.dumps(values.tolist())), "array<bigint>")[col("leaf")]

    def search_partition(batches: Batches) -> Batches:
        """Buffer one cell's rows at a time and stream any number of queries against them."""
        current_cell, cell_buffer = None, []
        for batch in batches:
            cells = batch["cell"].to_numpy()
            is_query = batch["asks"].to_numpy(zero_copy_only=False)
            for start, end in find_runs(2 * cells + is_query):
                if cells[start] != current_cell:
                    current_cell, cell_buffer = cells[start], []
                if not is_query[start]:
                    cell_buffer = [
                        pa.concat_batches(
                            [*cell_buffer, batch.slice(start, end - start)]
                        )
                    ]
                elif cell_buffer:
                    for offset in range(start, end, _QUERIES_PER_BLOCK):
                        query_block = batch.slice(
                            offset, min(_QUERIES_PER_BLOCK, end - offset)
                        )
                        yield _search_cell(cell_buffer[0], query_block, k, dimensions)

    position = lookup_by_leaf(np.cumsum(leaf_sizes) - leaf_sizes) + pmod(
        xxhash64("id"), lookup_by_leaf(leaf_sizes)
    )
    indexed_df = index.rows.select(
        "id",
        "vector",
        floor(position / cell_rows).alias("cell"),
        F.array("leaf").alias("leaves"),
    )
    routed_df = _route_queries(index, queries_df, k, leaf_visits, cell_rows).withColumn(
        "asks", lit(True)
    )
    combined_df = (
        indexed_df.withColumn("asks", lit(False))
        .unionByName(routed_df)
        .repartition("cell")
        .distinct()
    )
    sorted_df = combined_df.sortWithinPartitions("cell", "asks", col("leaves")[0])
    hit_type = "struct<shortfall: double, id: long, leaf: int>"
    top_k_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    return (
        map_batches(
            sorted_df, search_partition, f"id long, cell long, hits array<{hit_type}>"
        )
        .groupBy("id", floor(col("cell") / _CELLS_PER_MERGE))
        .agg(top_k_hits)
        .groupBy("id")
        .agg(top_k_hits)
        .select("id", posexplode("hits").alias("place", "hit"))
        .selectExpr(
            "id AS query_id",
            "place + 1 AS rank",
            "hit.id",
            "0 - hit.shortfall AS score",
            "hit.leaf",
        )
    )


def calibrate_leaf_visits(
    index: TreeIndex,
    queries_df: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = CALIBRATION_QUERIES,
    cell_rows: int = CELL_ROWS,
) -> int:
    """Estimate how many leaves the queries (`id`, `vector`) must visit to reach `recall` at `k`.

    An exhaustive search on at most `sample_queries` queries provides the ground truth. The number
    of visits then increases until the mean recall minus two standard errors meets the target.
    """
    tree = index.tree.value
    sample_df = materialize(_sample(queries_df, queries_df.count(), sample_queries))
    ground_truth = _search(index, sample_df, k, tree.leaves, cell_rows).groupBy(
        col("query_id").alias("id")
    )
    true_leaf_ranks = []
    for query in (
        ground_truth.agg(collect_list("leaf").alias("leaves"))
        .join(sample_df, "id")
        .collect()
    ):
        rank_by_leaf = np.argsort(list(tree.best_bins(np.array(query.vector, float))))
        true_leaf_ranks.append(rank_by_leaf[query.leaves])
    leaf_visits = 1
    while true_leaf_ranks and leaf_visits < tree.leaves:
        recalls = np.array([(ranks < leaf_visits).mean() for ranks in true_leaf_ranks])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            break
        leaf_visits = math.ceil(leaf_visits * _VISIT_GROWTH_FACTOR)
    return min(leaf_visits, tree.leaves)


def nearest_neighbours(
    index: TreeIndex,
    queries_df: DataFrame,
    k: int,
    recall: float = 0.95,
    key: str = "vec_id",
    vector: str = "embedding",
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find each query's approximate top `k` rows by inner product, or all rows if there are fewer.

    Returns `query_id`, a 1-based `rank`, the row's key, its exact `score` in double precision, and
    the calibrated number of `leaf_visits`. Ties go to the smaller key, and rows with the query's
    own key are excluded. Identical rows are deduplicated. Queries that fail the index's validity
    checks return no rows. Vectors with no cluster structure allow little pruning, in which case the
    search visits most of the tree.
    """
    valid_queries_df = _filter_valid_vectors(queries_df, key, vector).where(
        F.size("vector") == index.dimensions
    )
    leaf_visits = calibrate_leaf_visits(
        index, valid_queries_df, k, recall, cell_rows=cell_rows
    )
    neighbours_df = _search(index, valid_queries_df, k, leaf_visits, cell_rows)
    return neighbours_df.select(
        "query_id",
        "rank",
        col("id").alias(key),
        "score",
        lit(leaf_visits).alias("leaf_visits"),
    )
