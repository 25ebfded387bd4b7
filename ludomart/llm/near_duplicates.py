"""Cluster near duplicates by weighted Jaccard similarity, using MinHash and LSH banding.

Candidate pairs are never materialized. Texts with identical shingle multisets are deduplicated
first. Texts that share a band are partitioned into blocks around a hub (the most central text they
share a band with), and each block is verified in a single task. This step alone clusters a group of
duplicates of any size in linear time. Buckets that still contain several classes are then searched
tile by tile, so no candidate is dropped. That search is quadratic for large buckets of texts just
below the threshold, but it compares compact sketches across many tasks and only forwards a text for
exact verification when a match is highly likely. Connected components of the verified links form
the final classes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from ludomart.llm.bag_minhash import build_shingle_bags, compute_signatures
from ludomart.llm.columns import null_to_empty
from ludomart.llm.lookups import broadcast_if_small
from ludomart.llm.parity_sketches import filter_candidate_pairs, sketch
from ludomart.llm.tasks import (
    Batches,
    map_batches,
    find_runs,
    slice_batches,
    align_batches_to_groups,
)
from ludomart.operators.graph import connected_components
from ludomart.session import materialize

_SLICE_BYTES = 1 << 18
_SLOT_BYTES = 2


@dataclass(frozen=True)
class DedupSettings:
    """Similarity threshold, LSH parameters and block size limits for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability
    `(1 - threshold ** rows) ** bands`, which is three in a million by default. A block holds about
    `block_texts` texts, or fewer if they have over `shingles_per_text` shingles each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    block_texts: int = 256
    shingles_per_text: int = 1024

    @property
    def slots(self) -> int:
        return self.bands * self.rows


def compute_text_signatures(
    texts_df: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Compute the shingle multiset's `digest`, `size` and `signature` per (`id`, `text`) row."""

    def compute_partition_signatures(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            for start in range(0, len(batch), settings.block_texts):
                chunk = batch.slice(start, settings.block_texts)
                bags = build_shingle_bags(chunk["text"], settings.shingle_words)
                yield pa.record_batch(
                    {
                        "id": chunk["id"],
                        "digest": [row.tobytes() for row in bags.digests()],
                        "size": bags.totals(bags.counts),
                        "signature": [
                            row.tobytes()
                            for row in compute_signatures(bags, settings.slots)
                        ],
                    }
                )

    return map_batches(
        texts_df,
        compute_partition_signatures,
        "id long, digest binary, size long, signature binary",
    )


def _find_candidate_buckets(
    signatures_df: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return each `id` and `size` per LSH `bucket` whose member count (`crowd`) is at least two."""
    band_bytes = settings.rows * _SLOT_BYTES
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(settings.bands)
    ]
    banded_df = signatures_df.select(
        "id", "size", explode(array(*bucket_keys)).alias("bucket")
    )
    bucket_sizes_df = (
        banded_df.groupBy("bucket").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    return banded_df.join(broadcast_if_small(bucket_sizes_df), "bucket")


def _assign_blocks(members_df: DataFrame, settings: DedupSettings) -> DataFrame:
    """Assign each `id` a `hub` and `block`. A text's centrality is its bucket collision count."""
    centrality_df = members_df.groupBy("id").agg(
        F.sum(col("crowd") - 1).alias("centrality")
    )
    candidates_df = members_df.join(materialize(centrality_df), "id")
    pivots_df = candidates_df.groupBy("bucket").agg(
        F.max(struct("centrality", "id")).alias("pivot")
    )
    hubs_df = materialize(
        members_df.join(materialize(pivots_df), "bucket")
        .groupBy("id")
        .agg(F.max("pivot")["id"].alias("hub"), F.max("size").alias("size"))
    )
    hub_load = F.sum(greatest("size", lit(settings.shingles_per_text)))
    num_blocks = ceil(
        hub_load / (settings.block_texts * settings.shingles_per_text)
    ).alias("blocks")
    block_id = xxhash64("hub", pmod(xxhash64("id"), "blocks")).alias("block")
    return hubs_df.join(
        materialize(hubs_df.groupBy("hub").agg(num_blocks)), "hub"
    ).select("id", "hub", block_id)


def _merge_similar_classes(
    shingle_sets: list[np.ndarray], labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the labels of similar sets into the earliest one. Same-label pairs are skipped."""
    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shared_shingles = [
        ids[doc_freqs[ids] > 1] for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
    ]
    shared_counts = np.array([len(ids) for ids in shared_shingles])
    in_current_set = np.zeros(len(doc_freqs), bool)

    def meets_threshold(
        overlap: np.ndarray, i: int, others: np.ndarray | slice
    ) -> np.ndarray:
        return overlap / (sizes[i] + sizes[others] - overlap) >= threshold

    for i in range(len(shingle_sets) - 1):
        remaining = slice(i + 1, None)
        could_match = meets_threshold(
            np.minimum(shared_counts[remaining], shared_counts[i]), i, remaining
        )
        candidates = (
            i + 1 + np.flatnonzero(could_match & (labels[remaining] != labels[i]))
        )
        if len(candidates):
            in_current_set[shared_shingles[i]] = True
            hits = in_current_set.take(
                np.concatenate([shared_shingles[j] for j in candidates.tolist()])
            )
            in_current_set[shared_shingles[i]] = False
            overlap = np.add.reduceat(
                hits,
                np.cumsum(shared_counts[candidates]) - shared_counts[candidates],
                dtype=np.int32,
            )
            if len(matches := candidates[meets_threshold(overlap, i, candidates)]):
                merge_mask = np.isin(labels, [labels[i], *labels[matches]])
                labels[merge_mask] = labels[merge_mask.argmax()]
    return labels


def _partition_by_tile(df: DataFrame, *order: Column | str) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", *order)


def _verify_tiles(
    assignments_df: DataFrame, texts_df: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Compare the texts assigned to each `tile` by exact similarity.

    Each assignment has an `id`, its current `label`, and a `leads` flag that sorts it first in the
    tile. Returns (`label`, `merged`) rows for the labels that a tile merged into another.
    """

    def verify_partition(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(
            slice_batches(batches, "text", _SLICE_BYTES), "tile"
        ):
            shingle_sets = build_shingle_bags(
                batch["text"], settings.shingle_words
            ).as_sets()
            labels = batch["label"].to_numpy()
            merged_labels = np.concatenate(
                [
                    _merge_similar_classes(
                        shingle_sets[start:end], labels[start:end], settings.threshold
                    )
                    for start, end in find_runs(batch["tile"].to_numpy())
                ]
            )
            yield pa.record_batch({"label": labels, "merged": merged_labels}).filter(
                labels != merged_labels
            )

    tiled_df = _partition_by_tile(
        texts_df.join(broadcast_if_small(assignments_df), "id"), desc("leads"), "id"
    )
    return map_batches(tiled_df, verify_partition, "label long, merged long")


def _verify_blocks(
    blocks_df: DataFrame, texts_df: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Verify each block together with its hub."""
    assignments_df = blocks_df.select(
        "block", "hub", explode(array("id", "hub")).alias("id")
    ).distinct()
    assignments_df = assignments_df.selectExpr(
        "block AS tile", "id", "id AS label", "id = hub AS leads"
    )
    return _verify_tiles(assignments_df, texts_df, settings)


def _sketch_texts(texts_df: DataFrame, settings: DedupSettings) -> DataFrame:
    def sketch_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingle_sets = build_shingle_bags(
                batch["text"], settings.shingle_words
            ).as_sets()
            sizes = list(map(len, shingle_sets))
            sketches = list(map(sketch, shingle_sets))
            yield pa.record_batch(
                {"id": batch["id"], "size": sizes, "sketch": sketches}
            )

    return map_batches(texts_df, sketch_partition, "id long, size long, sketch binary")


def _find_cross_block_candidates(
    tile: pa.RecordBatch, threshold: float
) -> set[tuple[int, int]]:
    """Return (row index, block) pairs where a row's sketch may match a text in another block."""
    labels, blocks, sizes = (
        tile[name].to_numpy() for name in ("label", "block", "size")
    )
    is_query = tile["asks"].to_numpy(zero_copy_only=False)
    needs_comparison = (
        is_query[:, None]
        & ~is_query
        & (labels[:, None] != labels)
        & (blocks[:, None] != blocks)
    )
    is_candidate = filter_candidate_pairs(
        tile["sketch"].to_pylist(), sizes, needs_comparison, threshold
    )
    row_indices, match_indices = np.nonzero(is_candidate | is_candidate.T)
    return set(zip(row_indices.tolist(), blocks[match_indices].tolist()))


def _assign_cross_block_tiles(
    members_df: DataFrame, texts_df: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Assign likely matches that share a bucket, but no block or label, to the same tile.

    `members_df` has `bucket`, `id`, `block` and `label`. In each bucket, texts outside the largest
    class are compared with all of the bucket's texts in a grid of tiles, using sketches only.
    """
    class_stats_df = members_df.groupBy("bucket", "label").agg(
        count("*").alias("texts"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    bucket_stats_df = class_stats_df.groupBy("bucket").agg(
        F.max(struct("texts", "label"))["label"].alias("largest"),
        ceil((F.sum("texts") - F.max("texts")) / settings.block_texts).alias("height"),
        ceil(F.sum("texts") / settings.block_texts).alias("width"),
        (F.min("low") < F.max("high")).alias("spans_blocks"),
    )

    def build_tiles(is_query: bool) -> Column:
        hashed_dim, replicated_dim = (
            ("height", "width") if is_query else ("width", "height")
        )
        hashed_index = pmod(xxhash64("id"), hashed_dim)

        def build_tile(replica_index: Column) -> Column:
            coordinates = (
                (hashed_index, replica_index)
                if is_query
                else (replica_index, hashed_index)
            )
            return struct(
                xxhash64("bucket", *coordinates).alias("tile"),
                lit(is_query).alias("asks"),
            )

        return transform(sequence(lit(0), col(replicated_dim) - 1), build_tile)

    def search_partition(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "tile"):
            candidates = [
                (start + row, other_block)
                for start, end in find_runs(batch["tile"].to_numpy())
                for row, other_block in _find_cross_block_candidates(
                    batch.slice(start, end - start), settings.threshold
                )
            ]
            if candidates:
                row_indices, other_blocks = map(pa.array, zip(*candidates))
                candidate_rows = batch.select(["id", "label", "block"]).take(
                    row_indices
                )
                yield candidate_rows.append_column("other", other_blocks)

    is_outside_largest = col("label") != col("largest")
    assigned_tiles = when(
        is_outside_largest, concat(build_tiles(True), build_tiles(False))
    ).otherwise(build_tiles(False))
    grid_df = (
        members_df.join(
            materialize(bucket_stats_df.where("height > 0 AND spans_blocks")), "bucket"
        )
        .drop("size")
        .join(_sketch_texts(texts_df, settings), "id")
        .select("id", "label", "block", "size", "sketch", inline(assigned_tiles))
    )
    candidates_df = map_batches(
        _partition_by_tile(grid_df),
        search_partition,
        "id long, label long, block long, other long",
    )
    tile_id = xxhash64(least("block", "other"), greatest("block", "other"))
    return candidates_df.select(
        tile_id.alias("tile"), "id", "label", (col("id") == col("label")).alias("leads")
    ).distinct()


def _remap_column(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace a column's values using a two-column mapping, leaving unmapped values unchanged."""
    joined_df = df.join(mapping_df.toDF(column, "mapped"), column, "left")
    return joined_df.withColumn(column, coalesce("mapped", column)).drop("mapped")


def near_duplicate_classes(
    docs: DataFrame,
    settings: DedupSettings = DedupSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's integer key and `class_id`, the smallest key in its class.

    Two texts are linked if the weighted Jaccard similarity of their word shingles meets the
    threshold, and each class is a connected component. Every link is verified on the full texts,
    with shingles identified by 64-bit hashes. Words are split on whitespace and compared exactly.

    A text shorter than one shingle only matches texts with the same words, so null, empty and blank
    texts form one class. Rows with the same key are treated as one document and share its class.
    Rows with a null key are not compared and get a null class. Empty input returns no rows.
    """
    input_df = docs.select(
        col(key).cast("long").alias("id"), null_to_empty(text).alias("text")
    )
    all_signatures_df = materialize(compute_text_signatures(input_df, settings))
    signatures_df = all_signatures_df.where("id IS NOT NULL")
    grouped_by_bag = signatures_df.groupBy("digest", "size", "signature")
    distinct_df = materialize(
        grouped_by_bag.agg(F.min("id").alias("id"), count("*").alias("copies"))
    )

    members_df = materialize(_find_candidate_buckets(distinct_df, settings))
    blocks_df = materialize(_assign_blocks(members_df, settings))
    texts_df = materialize(
        input_df.join(
            broadcast_if_small(blocks_df.select("id")), "id", "left_semi"
        ).distinct()
    )
    block_edges_df = materialize(_verify_blocks(blocks_df, texts_df, settings))
    initial_labels_df = block_edges_df.groupBy("label").agg(F.min("merged"))
    labelled_df = _remap_column(
        blocks_df.withColumn("label", col("id")), "label", initial_labels_df
    )
    assignments_df = _assign_cross_block_tiles(
        members_df.join(labelled_df, "id"), texts_df, settings
    )
    cross_block_edges_df = _verify_tiles(assignments_df, texts_df, settings)

    duplicate_digests_df = broadcast_if_small(
        distinct_df.where("copies > 1").select("digest", "id")
    )
    exact_duplicates_df = signatures_df.select("digest", col("id").alias("copy")).join(
        duplicate_digests_df, "digest"
    )
    edges_df = (
        block_edges_df.union(cross_block_edges_df)
        .union(exact_duplicates_df.select("copy", "id"))
        .toDF("a", "b")
    )
    components_df = materialize(
        connected_components(materialize(edges_df.where("a != b")))
    )
    min_ids_df = materialize(
        components_df.groupBy("label").agg(F.min("node").alias("least"))
    )
    classes_df = components_df.join(min_ids_df, "label").select("node", "least")
    default_classes_df = all_signatures_df.select(
        col("id"), col("id").alias("class_id")
    )
    return _remap_column(default_classes_df, "class_id", classes_df).select(
        col("id").alias(key), "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: DedupSettings = DedupSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each class, unchanged, and all rows with a null key.

    If several rows share the smallest key, keep the one whose JSON representation sorts first.
    """
    classes_df = near_duplicate_classes(docs, settings, key, text).toDF(
        "id", "class_id"
    )
    keyed_df = docs.select(struct("*").alias("row"), col(key).cast("long").alias("id"))
    key_counts_df = classes_df.where("id IS NOT NULL").groupBy("id", "class_id").count()
    duplicates_df = broadcast_if_small(
        key_counts_df.where("id != class_id OR count > 1")
    )
    deduplicated_df = keyed_df.join(duplicates_df, "id", "left_anti")
    repeated_keys_df = duplicates_df.where("id = class_id")
    if not repeated_keys_df.isEmpty():
        first_row = min_by("row", to_json("row")).alias("row")
        deduplicated_df = deduplicated_df.unionByName(
            keyed_df.join(repeated_keys_df, "id", "left_semi")
            .groupBy("id")
            .agg(first_row)
        )
    return deduplicated_df.select("row.*")
