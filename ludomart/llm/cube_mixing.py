"""Mix sources to target weights by balanced sampling.

A source sampled for 1.4 epochs contributes every document once, and a second time with probability
0.4. With independent draws, a few long documents could push the total far from the target. The cube
method (Deville and Tillé, "Efficient balanced sampling", 2004) instead runs a random walk on the
inclusion probabilities, preserving the source's expected word and document counts, until nearly all
probabilities are 0 or 1.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from ludomart.llm.columns import WORD_PATTERN, null_to_empty
from ludomart.llm.lookups import broadcast_if_small
from ludomart.llm.tasks import ship_library
from ludomart.operators.numbering import number_rows
from ludomart.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

DOCS_PER_SHARD = 4096
LANDING_SIZE = 14
_PROBABILITY_EPSILON = 1e-9
_WORD_TOLERANCE = 0.02
_OUTLIER_SIZE_FACTOR = 3


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of probabilities forward or backward along its direction until one is 0 or 1.

    The sign is drawn so that the expected value of every probability is unchanged.
    """
    with np.errstate(divide="ignore"):
        forward_step = (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(
            axis=1
        )
        backward_step = (
            np.where(direction > 0, probs, 1 - probs) / abs(direction)
        ).min(axis=1)
    is_forward = rng.random(len(probs)) * (forward_step + backward_step) < backward_step
    updated = (
        probs + np.where(is_forward, forward_step, -backward_step)[:, None] * direction
    )
    return np.where(
        abs(updated - updated.round()) < _PROBABILITY_EPSILON, updated.round(), updated
    )


def _round_outliers(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the probabilities of unusually long documents while the rest can still compensate.

    Each step treats three groups as a triplet: the longest document, and the longer and shorter
    halves of the rest.
    """
    probs = probs.copy()
    size_order = np.argsort(-sizes, kind="stable")
    while (
        len(pending := size_order[_fractional_indices(probs[size_order])])
        > LANDING_SIZE
    ):
        pending_sizes = sizes[pending]
        if pending_sizes[0] <= _OUTLIER_SIZE_FACTOR * pending_sizes.mean():
            break
        groups = np.digitize(
            np.arange(len(pending_sizes)), [1, len(pending_sizes) // 2]
        )
        direction = np.cross(np.bincount(groups, pending_sizes), np.bincount(groups))[
            groups
        ]
        probs[pending] = _step(probs[None, pending], direction[None], rng)[0]
    return probs


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most `LANDING_SIZE` probabilities, preserving word and document totals.

    Two constraints on three documents leave a one-dimensional null space, which gives the triplet's
    step direction. Disjoint triplets are updated simultaneously.
    """
    probs = _round_outliers(probs, sizes, rng)
    while len(pending := _fractional_indices(probs)) > LANDING_SIZE:
        n_triplets = min(len(pending) // 3, len(pending) - LANDING_SIZE)
        triplets = pending[: 3 * n_triplets].reshape(n_triplets, 3)
        direction = np.cross(sizes[triplets], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        probs[triplets] = _step(probs[triplets], direction, rng)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the few fractional probabilities that remain after the flight phase.

    Enumerates all roundings, keeps those closest to the expected word count and then to the
    expected document count, and samples one in proportion to its likelihood.
    """
    pending = _fractional_indices(probs)
    if not len(pending):
        return probs
    pending_probs = probs[pending]
    pending_sizes = sizes[pending]
    roundings = (
        np.arange(1 << len(pending_probs))[:, None] >> np.arange(len(pending_probs)) & 1
    )
    for measure, tolerance in (
        (pending_sizes, _WORD_TOLERANCE * np.median(pending_sizes)),
        (1, 1),
    ):
        error = abs(((roundings - pending_probs) * measure).sum(axis=1))
        roundings = roundings[error <= error.min() + tolerance]
    likelihood = np.where(roundings, pending_probs, 1 - pending_probs).prod(axis=1)
    rounded = probs.copy()
    rounded[pending] = rng.choice(roundings, p=likelihood / likelihood.sum())
    return rounded


def _sample_shard(seed: Sequence[int], shard: pa.Table) -> pa.Table:
    """Run the flight phase on a shard, then the landing phase if it is its source's only shard."""
    shard = shard.sort_by([("size", "descending"), ("lot", "ascending")])
    rng = np.random.default_rng(
        [*seed, shard["rank"][0].as_py(), shard["lane"][0].as_py()]
    )
    sizes = shard["size"].to_numpy().astype(float)
    probs = run_flight_phase(shard["chance"].to_numpy(), sizes, rng)
    if shard["lanes"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes, rng)
    return shard.set_column(
        shard.column_names.index("chance"), "chance", pa.array(probs)
    )


def _digest(key: str, source: str, text: str) -> Column:
    return xxhash64(key, source, null_to_empty(text)).alias("digest")


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return lit(list(map(float, weights)))[(col("rank") % len(weights)).cast("int")]


def compute_source_targets(
    sizes: DataFrame, weights: Weights, max_epochs: float
) -> DataFrame:
    """Return one row per `source` with its `rank` by name, `documents`, `source_size` and `target`.

    The total `size` is allocated to sources by weight. Each target is capped at `max_epochs` times
    its source's size, and the excess is redistributed until no target exceeds its cap. Only
    aggregates are collected to the driver.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = number_rows(totals, [asc_nulls_last("source")], "rank", start=0)
    weight = _source_weight(weights)
    cap = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_size, uncapped_weight = sources.agg(
            F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")).cast("double"),
        ).first()
        if not uncapped_weight or remaining_size / uncapped_weight <= size_per_weight:
            return sources.withColumn("target", least(cap, weight * size_per_weight))
        size_per_weight = remaining_size / uncapped_weight


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_epochs: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    docs_per_lane: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weights` maps source names to weights (unlisted sources get 0), or is a list that is cycled
    over the sources in code-point order. Null is treated as a separate source and sorts last.

    Returns one row per input row, including duplicates: the key, `source`, `size` in words (0 for
    null text), `source_size`, `target`, `copies` (at most `max_epochs`), `taken` (sampled words)
    and a `digest` of the key, source and text. Documents are never truncated, so a source dominated
    by one document can miss its target by half that document's size; other sources are within a few
    words. A source with no words contributes nothing, and empty input yields an empty plan.
    Sampling depends on the seed and the rows, not on their partitioning.

    The flight phase runs on shards (lanes) of about `docs_per_lane` documents per source. Rows that
    remain fractional are regrouped into fewer shards each round, until a single shard runs the
    landing phase. Texts are read once and never shuffled.
    """
    if docs_per_lane < 2 * LANDING_SIZE:
        raise ValueError(f"A lane must hold at least {2 * LANDING_SIZE} documents")
    ship_library(docs.sparkSession)
    word_count = regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")
    doc_stats = docs.select(key, source, word_count, _digest(key, source, text))
    sizes = materialize(doc_stats.toDF("key", "source", "size", "digest"))
    targets = materialize(compute_source_targets(sizes, weights, max_epochs))
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    candidates = (
        _with_shard_hash(sizes)
        .join(targets.withColumnRenamed("source", "named"), expr("source <=> named"))
        .select(
            *(
                "key",
                "source",
                "size",
                "source_size",
                "target",
                "digest",
                "rank",
                "lot",
            ),
            floor(epochs).alias("certain"),
            (epochs - floor(epochs)).alias("chance"),
            ceil(col("documents") / docs_per_lane).alias("lanes"),
        )
    )

    fan_in = docs_per_lane // LANDING_SIZE
    max_shards = math.ceil(
        (targets.agg(F.max("documents")).first()[0] or 1) / docs_per_lane
    )
    is_resolved = col("chance").isin(0.0, 1.0)
    resolved_dfs = []
    while max_shards > 1:
        sampled = materialize(_run_cube_sampling(candidates, (seed, len(resolved_dfs))))
        resolved_dfs.append(sampled.where(is_resolved))
        candidates = sampled.where(~is_resolved).withColumn(
            "lanes", ceil(col("lanes") / fan_in)
        )
        max_shards = math.ceil(max_shards / fan_in)
    resolved_dfs.append(_run_cube_sampling(candidates, (seed, len(resolved_dfs))))

    copies = col("certain") + col("chance").cast("long")
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        col("key").alias(key),
        *("source", "size", "source_size", "target"),
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "digest",
    )


def _with_shard_hash(sizes: DataFrame) -> DataFrame:
    """Add a per-row hash, salted so that duplicate rows spread across shards."""
    row_counts = sizes.groupBy(*sizes.columns).count()
    numbered = row_counts.withColumn("repeat", explode(sequence(lit(1), "count")))
    return numbered.select(*sizes.columns, xxhash64("digest", "repeat").alias("lot"))


def _run_cube_sampling(candidates: DataFrame, seed: Sequence[int]) -> DataFrame:
    def sample_group(shard: pa.Table) -> pa.Table:
        return _sample_shard(seed, shard)

    sharded = candidates.withColumn("lane", pmod("lot", "lanes"))
    schema = ", ".join(f"{name} {dtype}" for name, dtype in sharded.dtypes)
    return sharded.groupBy("rank", "lane").applyInArrow(sample_group, schema)


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each document, unchanged, as many times as the plan specifies.

    The join key is `digest`, so document keys may be null or duplicated. Rows with the same key,
    source and text share their planned total: each gets the same number of copies, and the row that
    sorts first gets the remainder.
    """
    rows = docs.select(struct("*").alias("row"), _digest(key, source, text))
    planned = materialize(plan.select("digest", col("copies").cast("int")))
    bounds = F.min("copies").alias("least"), F.max("copies").alias("most")
    copy_counts = broadcast_if_small(
        planned.groupBy("digest").agg(*bounds).where("most > 0")
    )
    selected = rows.join(copy_counts, "digest")
    mixed = selected.select("row", explode(array_repeat(lit(0), col("least")))).select(
        "row"
    )
    if not copy_counts.where("most > least").isEmpty():
        first_row = min_by("row", to_json("row")).alias("row")
        remainder_rows = materialize(
            selected.where("most > least").groupBy("digest", "least").agg(first_row)
        )
        mixed = mixed.union(
            planned.join(remainder_rows, "digest").where("copies > least").select("row")
        )
    return mixed.select("row.*")
