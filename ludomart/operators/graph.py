"""Graph algorithms on DataFrames.

Nodes are adjacent if they belong to the same team, so a team of n implies n * (n - 1) / 2 edges.
Only `count_teammates` enumerates any of them, and it distributes that work with a block join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ludomart.operators.dedupe import keep_first, keep_last
from ludomart.operators.joins import join_in_blocks
from ludomart.session import checkpoint, materialize, release_materialized

ITERATIONS_PER_CHECKPOINT = 4
TEAMS_PER_SALT_BUCKET = 10_000


def _relabel_edges(edges: DataFrame, labels: DataFrame, endpoint: str) -> DataFrame:
    return (
        edges.join(labels.toDF(endpoint, "label"), endpoint)
        .drop(endpoint)
        .withColumnRenamed("label", endpoint)
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest seeded hash within two hops.

    One hop would only halve a star graph in each iteration; two hops contract it at once.
    """

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        return checkpoint(
            keep_first(candidates, ["node"], [xxhash64(lit(seed), "label")])
        )

    endpoints = edges.withColumn("node", explode(array("a", "b")))
    neighbours = endpoints.select("node", explode(array("a", "b")).alias("other"))
    return select_min_hash_label(
        _relabel_edges(
            neighbours, select_min_hash_label(neighbours.toDF("node", "label")), "other"
        ).toDF("node", "label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in the edge list (`a`, `b`) a `label` identifying its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node is relabelled with a nearby representative, and the graph of
    representatives, smaller by a constant factor, is contracted in turn. Even a single long path
    needs only a logarithmic number of iterations.
    """
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        labels = _choose_representatives(edges, seed=len(contractions))
        contractions.append(labels)
        contracted = _relabel_edges(
            _relabel_edges(edges, labels, "a"), labels, "b"
        ).where("a != b")
        sorted_endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
        previous_edges = edges
        edges = materialize(contracted.select(*sorted_endpoints).distinct())
        if len(contractions) > 1:
            release_materialized(previous_edges)

    components = contractions.pop()
    for labels in reversed(contractions):
        components = labels.join(
            components.toDF("label", "later"), "label", "left"
        ).select("node", coalesce("later", "label").alias("label"))
    return components


def _build_salted_memberships(memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Key memberships by node `id` and salt (`lane`), adding one private team per node."""
    shared_memberships = memberships.join(nodes, "node").withColumn(
        "private", lit(False)
    )
    private_memberships = nodes.withColumns(
        {"team": col("id"), "private": lit(True), "weight": -col("own_weight")}
    )
    all_memberships = shared_memberships.unionByName(
        private_memberships, allowMissingColumns=True
    )
    salt = pmod(xxhash64("team"), "lanes").alias("lane")
    return all_memberships.select(
        "id", salt, "lanes", "strength", "team", "private", "weight"
    )


def compute_team_pagerank(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, normalized to a mean of 1.

    `memberships` has one row per `team` and `node`, with the team's `size` (at least 2) and its
    `weight`. Each node contributes its score to its teams and receives their totals, minus its own
    contribution. That contribution is subtracted through a private team with negative weight, so
    each iteration reads the scores once and is linear in the number of memberships. Nodes with
    very many teams are salted, and their score is replicated to every salt bucket.
    """
    nodes = memberships.groupBy("node").agg(
        F.sum(col("weight") * (col("size") - 1)).alias("strength"),
        F.sum("weight").alias("own_weight"),
        ceil(count("*") / TEAMS_PER_SALT_BUCKET).alias("lanes"),
    )
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    salted_memberships = materialize(_build_salted_memberships(memberships, nodes))
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    team_total = F.sum(col("score") / col("strength")).alias("total")
    updated_score = (1 - damping + damping * F.sum(col("weight") * col("total"))).alias(
        "score"
    )

    scores = nodes.select("id", "lanes", lit(1.0).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = salted_memberships.join(
            scores.withColumn("lane", all_salts), ["id", "lane"]
        )
        totals = contributions.groupBy("team", "private").agg(team_total)
        scores = (
            salted_memberships.join(totals, ["team", "private"])
            .groupBy("id", "lanes")
            .agg(updated_score)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "id").select("node", "score")


def count_teammates(memberships: DataFrame) -> DataFrame:
    """Count the distinct `teammates` of each `node` exactly.

    See `compute_team_pagerank` for the input schema.

    Two optimizations avoid generating every pair in a large team. First, a node's largest team
    (`home`) is counted from its size, and only its other teams are joined. Second, nodes with the
    same set of teams, identified by a 128-bit fingerprint (`kind`), are processed once as an
    equivalence class. A block join spreads the remaining class pairs across many tasks.
    """
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "team")) for seed in (1, 2)))
    nodes = materialize(
        keep_last(
            memberships.select("node", "team", "size"),
            ["node"],
            ["size", "team"],
            kind=fingerprint,
        ).withColumnRenamed("team", "home")
    )
    node_classes = materialize(
        keep_first(nodes, ["kind"], ["node"], members=count("*"))
    )
    class_memberships = materialize(
        memberships.select("team", "node").join(node_classes, "node")
    )
    peer_classes = class_memberships.select(
        "team", col("kind").alias("other"), "members"
    )
    secondary_memberships = class_memberships.where(col("team") != col("home")).select(
        "team", "kind", "home"
    )
    secondary_counts = (
        join_in_blocks(secondary_memberships, peer_classes, "team")
        .select("kind", col("home").alias("team"), "other", "members")
        .join(peer_classes, ["team", "other"], "left_anti")
        .distinct()
        .groupBy("kind")
        .agg(F.sum("members").alias("elsewhere"))
    )
    teammate_count = col("size") - 1 + coalesce("elsewhere", lit(0))
    return nodes.join(materialize(secondary_counts), "kind", "left").select(
        "node", teammate_count.alias("teammates")
    )
