"""Compute exact token counts with a tokenizer compiled into finite-state transducers.

Long texts are split into chunks at arbitrary offsets, and any task can process any chunk without
knowing its entry state. A space or newline after a word resets the transducers to the start state,
so a chunk's state map has three parts: the `head` up to the first such boundary, whose output
depends on the entry state; the count of `tokens` emitted after it; and the `tail`, the pending
input that represents the exit state. A prefix scan over a text's state maps gives each head its
entry state.
"""

import json
import os
import re
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lag,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ludomart.llm.columns import null_to_empty
from ludomart.llm.tasks import Batches, map_batches, slice_batches
from ludomart.llm.transducers import PRETOKEN_BOUNDARY, compiled, keeps_spaces

SLICE_BYTES = 1 << 22
CHUNK_CHARS = 1 << 15

_LAST_BOUNDARY_RE = re.compile(f"(?s).*(?={PRETOKEN_BOUNDARY.pattern})")
_DOCUMENT_COLUMNS = ("key", "digest", "n_bytes")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast a tokenizer file, or raise `ValueError` if it cannot be compiled.

    The broadcast size depends on the vocabulary, not on the corpus.
    """
    definition = Path(path).read_text("utf-8")
    keeps_spaces(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


def _tokenize_rows(df: DataFrame, definition: Broadcast) -> DataFrame:
    """Replace `text` with `tokens`, the number of tokens it emits from the start state."""

    def count_batch_tokens(batches: Batches) -> Batches:
        tokenizer = compiled(definition.value)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            token_counts = pa.array(tokenizer.count(batch["text"].to_pylist()))
            yield batch.drop_columns("text").append_column("tokens", token_counts)

    passthrough_fields = [" ".join(column) for column in df.drop("text").dtypes]
    return map_batches(
        df, count_batch_tokens, ", ".join([*passthrough_fields, "tokens long"])
    )


def _split_chunk(chunk: str) -> tuple[str, str, str | None]:
    """Split a chunk into head, body and tail. Without a boundary, the whole chunk is the head."""
    if not (first_match := PRETOKEN_BOUNDARY.search(chunk)):
        return chunk, "", None
    tail_start = _LAST_BOUNDARY_RE.match(chunk).end()
    return (
        chunk[: first_match.start()],
        chunk[first_match.start() : tail_start],
        chunk[tail_start:],
    )


def _compute_chunk_state_maps(chunks: DataFrame, definition: Broadcast) -> DataFrame:
    def compute_state_maps(batches: Batches) -> Batches:
        tokenizer = compiled(definition.value)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            heads, bodies, tails = zip(*map(_split_chunk, batch["text"].to_pylist()))
            key_columns = {name: batch[name] for name in (*_DOCUMENT_COLUMNS, "chunk")}
            boundary_columns = {
                "head": pa.array(heads),
                "tail": pa.array(tails, pa.string()),
            }
            yield pa.record_batch(
                key_columns | boundary_columns | {"tokens": tokenizer.count(bodies)}
            )

    key_schema = f"key {chunks.dtypes[0][1]}, digest long, n_bytes long, chunk int"
    return map_batches(
        chunks,
        compute_state_maps,
        f"{key_schema}, head string, tail string, tokens long",
    )


def _count_tokens_chunked(
    df: DataFrame, definition: Broadcast, chunk_chars: int
) -> DataFrame:
    # Append an empty chunk so that the final tail is flushed.
    chunk_array = array_append(
        regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0), ""
    )
    chunks = df.withColumn("digest", xxhash64("text")).select(
        *_DOCUMENT_COLUMNS, posexplode(chunk_array).alias("chunk", "text")
    )
    state_maps = _compute_chunk_state_maps(
        chunks.repartition("key", "digest", "chunk"), definition
    )

    # A `seam` is a span across chunks, from one start state to the next: a tail and the heads after it.
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("chunk")
    span_id = count("tail").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    fragment = struct(
        "chunk", concat_ws("", lag("tail").over(doc_window), "head").alias("text")
    )
    boundary_spans = (
        state_maps.groupBy(*state_maps.columns)
        .agg(count("*").alias("repeats"))
        .withColumns({"seam": span_id, "read": fragment})
        .groupBy(*_DOCUMENT_COLUMNS, "repeats", "seam")
        .agg(
            F.sum("tokens").alias("inner"),
            array_join(sort_array(collect_list("read"))["text"], "").alias("text"),
        )
    )
    return (
        _tokenize_rows(boundary_spans, definition)
        .groupBy(*_DOCUMENT_COLUMNS, "repeats")
        .agg(F.sum(col("inner") + col("tokens")).alias("tokens"))
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
        .select("key", "n_bytes", "tokens")
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path,
    key: str = "doc_id",
    text: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Return the key, `n_bytes` (UTF-8) and `n_tokens` of every input row, including duplicates.

    `tokenizer` is the path of a `tokenizers` JSON file. Counts match that library without added
    special tokens, truncation or padding; a special token string inside a text counts as one
    token. Null and empty texts count as 0, and null keys are preserved. Long texts are counted in
    full, and `chunk_chars` does not affect the result. A text that fits in one chunk has no state
    maps to compose and is not shuffled.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)
    df = docs.select(col(key).alias("key"), null_to_empty(text).alias("text"))
    df = df.withColumn("n_bytes", octet_length("text").cast("long"))
    fits_one_chunk = col("n_bytes") <= chunk_chars
    chunked_counts = _count_tokens_chunked(
        df.where(~fits_one_chunk), definition, chunk_chars
    )
    return (
        _tokenize_rows(df.where(fits_one_chunk), definition)
        .union(chunked_counts)
        .toDF(key, "n_bytes", "n_tokens")
    )
