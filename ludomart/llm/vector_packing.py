"""Pack training examples into sequences under several limits at once.

Each sequence has a limit on tokens, segments and loss tokens, which makes this a vector bin
packing problem. Sequences are filled one at a time by the dot-product heuristic (Panigrahy, Talwar,
Uyeda and Wieder, "Heuristics for vector bin packing", 2011).
"""

import json
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ludomart.llm.columns import null_to_empty
from ludomart.llm.tasks import Batches, map_batches, slice_batches
from ludomart.llm.token_counts import SLICE_BYTES, broadcast_tokenizer
from ludomart.llm.transducers import compiled

SEGMENTS_PER_BUCKET = 4096
_BUCKET_SHIFT = 24
_SEGMENT_COLUMNS = (
    "start long, length long, loss_tokens long, doc_tokens long, ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


class SegmentPlacement(NamedTuple):
    """Target sequence and offset for `length` tokens of a segment, starting at token `skipped`."""

    piece: int
    skipped: int
    length: int
    loss_tokens: int
    sequence: int
    offset: int


def _fit_prefix(
    length: int, loss: int, token_budget: int, loss_budget: int
) -> tuple[int, int]:
    """Return the length and loss token count of the longest prefix that fits both budgets.

    Loss tokens are at the end of the segment.
    """
    masked_tokens = length - loss
    prefix_length = min(length, token_budget, masked_tokens + loss_budget)
    return prefix_length, max(0, prefix_length - masked_tokens)


def place(
    lengths: np.ndarray,
    losses: np.ndarray,
    limits: SequenceLimits,
    fill_gaps_from: int | None = None,
) -> Iterator[SegmentPlacement]:
    """Assign segments to sequences. Each segment must fit in an empty sequence.

    Among the segments that fit, pick the one whose demand vector has the largest dot product with
    the remaining capacity, breaking ties by lowest index. Each dimension is normalized by its limit
    and weighted by its total demand, so the most constrained dimension has the highest weight.
    """
    capacity = np.array(astuple(limits), float)
    demands = np.array([lengths, np.ones(len(lengths)), losses], float)
    weights = demands.sum(axis=1) / capacity**3
    pending = np.ones(len(lengths), bool)
    sequence = 0
    while pending.any():
        remaining = capacity.copy()
        while remaining[0] and remaining[1] and pending.any():
            candidates = np.flatnonzero(
                pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if len(candidates):
                scores = (
                    demands.take(candidates, axis=1) * (weights * remaining)[:, None]
                ).sum(axis=0)
                index = candidates[scores.argmax()]
            else:
                index = np.where(pending, demands[0], np.inf).argmin()
            pending_length = int(demands[0, index])
            pending_loss = int(demands[2, index])
            length, loss = _fit_prefix(
                pending_length, pending_loss, int(remaining[0]), int(remaining[2])
            )
            if length < min(pending_length, fill_gaps_from or pending_length):
                break
            offset = limits.tokens - int(remaining[0])
            yield SegmentPlacement(
                index, lengths[index] - pending_length, length, loss, sequence, offset
            )
            remaining -= (length, 1, loss)
            demands[:, index] -= (length, 0, loss)
            pending[index] = length < pending_length
        sequence += 1


def _split_examples(
    keys: pa.RecordBatch,
    examples: list[np.ndarray],
    prompt_lengths: list[int],
    limits: SequenceLimits,
):
    """Split examples into segments within `limits`, each with its example's columns from `keys`.

    Prompt tokens come first in each example and are excluded from the loss.
    """
    segments = []
    for row_index, (ids, prompt_tokens) in enumerate(zip(examples, prompt_lengths)):
        start, total = 0, len(ids)
        while start < total:
            remaining_loss = total - max(start, prompt_tokens)
            length, loss = _fit_prefix(
                total - start, remaining_loss, limits.tokens, limits.loss_tokens
            )
            segments.append(
                (
                    row_index,
                    start,
                    length,
                    loss,
                    total,
                    ids[start : start + length].tobytes(),
                )
            )
            start += length
    row_indices, *columns = map(pa.array, zip(*segments))
    names = [*keys.column_names, "start", "length", "loss_tokens", "doc_tokens", "ids"]
    return pa.record_batch([*keys.take(row_indices).columns, *columns], names=names)


def _number_duplicates(row_hashes: list[int], seen: Counter) -> Iterator[int]:
    """Yield the number of previous occurrences of each row hash.

    A task retry produces the same numbers for each hash regardless of row order.
    """
    for row_hash in row_hashes:
        yield seen[row_hash]
        seen[row_hash] += 1


def _pack_bucket(
    segments: pa.Table,
    limits: SequenceLimits,
    fill_gaps_from: int | None,
    id_dtype: str,
):
    sort_columns = ("key", "start", "doc_tokens", "loss_tokens", "ids")
    segments = segments.sort_by([(column, "ascending") for column in sort_columns])
    sizes = (segments[column].to_numpy() for column in ("length", "loss_tokens"))
    placements = SegmentPlacement(
        *np.array(list(place(*sizes, limits, fill_gaps_from)), np.int64).T
    )
    id_buffers = segments["ids"].take(placements.piece).to_pylist()
    ids = [
        np.frombuffer(buffer, id_dtype)[skipped : skipped + length]
        .astype("<u4")
        .tobytes()
        for buffer, skipped, length in zip(
            id_buffers, placements.skipped, placements.length
        )
    ]
    return pa.table(
        {
            "key": segments["key"].take(placements.piece),
            "start": segments["start"].to_numpy()[placements.piece]
            + placements.skipped,
            "length": placements.length,
            "loss_tokens": placements.loss_tokens,
            "doc_tokens": segments["doc_tokens"].take(placements.piece),
            "ids": pa.array(ids, segments["ids"].type),
            "sequence_id": (segments["lane"][0].as_py() << _BUCKET_SHIFT)
            + placements.sequence,
            "offset": placements.offset,
        }
    )


def pack_examples(
    examples: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    fill_gaps_from: int | None = None,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    pieces_per_lane: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, placing every token exactly once.

    An example consists of its `prompt` (excluded from the loss), its `text` and `end_id`. It is
    split only if it exceeds a limit on its own, or to fill a gap of at least `fill_gaps_from` tokens
    in which no whole segment fits. Leave that unset for instruction data and set it for plain
    documents.

    Returns one row per segment: the key, `start` within the example, `length`, `loss_tokens` (the
    number of trailing tokens included in the loss), the example's `doc_tokens`, `ids` as
    little-endian 32-bit integers, `sequence_id` (unique but not consecutive) and `offset`. Null text
    is treated as empty, so such an example is just `end_id`. Duplicate rows are each packed, and
    null keys are preserved. Empty input produces empty output.

    Segments are hash-partitioned into buckets of about `pieces_per_lane`, which are packed
    independently after one shuffle. Duplicate rows are salted with their occurrence number within
    the task so that they also spread across buckets. Without duplicates, the result does not depend
    on how the input is partitioned.
    """
    tokenizer_broadcast = broadcast_tokenizer(examples.sparkSession, tokenizer)
    spec = json.loads(tokenizer_broadcast.value)
    vocab_ids = [
        end_id,
        *spec["model"]["vocab"].values(),
        *(t["id"] for t in spec["added_tokens"]),
    ]
    id_dtype = "<u2" if max(vocab_ids) < 1 << 16 else "<u4"
    input_df = examples.select(
        col(key).alias("key"),
        null_to_empty(prompt or lit("")).alias("prompt"),
        null_to_empty(text).alias("text"),
    )
    num_bytes = octet_length("prompt") + octet_length("text")
    max_segments_df = input_df.agg(
        F.sum(1 + floor(num_bytes / min(limits.tokens, limits.loss_tokens)))
    )
    num_buckets = math.ceil((max_segments_df.first()[0] or 1) / pieces_per_lane)

    def tokenize(batches: Batches) -> Batches:
        encoder = compiled(tokenizer_broadcast.value)
        end_token = np.array([end_id], np.uint32)
        seen = Counter()
        for batch in slice_batches(
            slice_batches(batches, "text", SLICE_BYTES), "prompt", SLICE_BYTES
        ):
            prompts, texts = (
                encoder.encode(batch[c].to_pylist()) for c in ("prompt", "text")
            )
            ids = [
                np.concatenate([*pair, end_token], dtype=id_dtype)
                for pair in zip(prompts, texts)
            ]
            salts = pa.array(_number_duplicates(batch["lot"].to_pylist(), seen))
            keys = batch.select(["key", "lot"]).append_column("repeat", salts)
            yield _split_examples(keys, ids, list(map(len, prompts)), limits)

    def pack(bucket: pa.Table) -> pa.Table:
        return _pack_bucket(bucket, limits, fill_gaps_from, id_dtype)

    key_ddl = f"key {input_df.dtypes[0][1]}"
    hashed_df = input_df.withColumn("lot", xxhash64(*input_df.columns))
    return (
        map_batches(
            hashed_df, tokenize, f"{key_ddl}, lot long, repeat long, {_SEGMENT_COLUMNS}"
        )
        .withColumn("lane", pmod(xxhash64("lot", "repeat", "start"), lit(num_buckets)))
        .groupBy("lane")
        .applyInArrow(
            pack, f"{key_ddl}, {_SEGMENT_COLUMNS}, sequence_id long, offset long"
        )
        .withColumnRenamed("key", key)
    )


def assemble_sequences(segments_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with unpadded `ids` and segment `lengths` and `losses`."""
    segment = struct("offset", "length", "loss_tokens", "ids")
    segments = col("segments")
    return (
        segments_df.groupBy("sequence_id")
        .agg(sort_array(collect_list(segment)).alias("segments"))
        .select(
            "sequence_id",
            aggregate(segments["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            segments["length"].alias("lengths"),
            segments["loss_tokens"].alias("losses"),
        )
    )
