"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 8
# Expected score of a node's best vector, in standard deviations above its centroid's score.
_OPTIMISM = 2.5


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) / 2 - vectors @ centroids.T).argmin(axis=1)


def _kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Partition the vectors into at most `k` non-empty clusters."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroid(vectors, centroids)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


class KMeansTree:
    """A k-means tree with consecutive IDs for sibling nodes and depth-first IDs for leaves."""

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        stddevs = [0.0]
        self.children: dict[int, range] = {}
        self.leaf_of_node: dict[int, int] = {}
        stack = [(0, sample)]
        while stack:
            node, vectors = stack.pop()
            k = min(branching, -(-len(vectors) // leaf_size))
            clusters = _kmeans(vectors, k, rng) if k > 1 else []
            if len(clusters) < 2:
                self.leaf_of_node[node] = len(self.leaf_of_node)
                continue
            self.children[node] = range(len(centroids), len(centroids) + len(clusters))
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            stddevs += [np.sqrt(cluster.var(axis=0).mean()) for cluster in clusters]
            stack += zip(self.children[node], clusters)
        self.centres = np.array(centroids)
        self.reach = _OPTIMISM * np.array(stddevs)

    @property
    def leaves(self) -> int:
        return len(self.leaf_of_node)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at each level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children.get(node):
                nearest = _nearest_centroid(
                    vectors[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaf_ids[rows] = self.leaf_of_node[node]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order.

        Unexplored branches are kept in a priority queue, ordered by the expected inner product of
        their best vector with the query.
        """
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children.get(node):
                child_slice = slice(children.start, children.stop)
                scores = (
                    self.centres[child_slice] @ query
                    + query_norm * self.reach[child_slice]
                )
                for entry in zip((-scores).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield self.leaf_of_node[node]
