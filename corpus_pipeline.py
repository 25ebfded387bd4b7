"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage except the last preserves the `documents` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ludomart.llm.cube_mixing import apply_mix, plan_mix
from ludomart.llm.near_duplicates import drop_near_duplicates
from ludomart.llm.personal_data import find_personal_data, redact
from ludomart.llm.quality_ledger import filter_by_policy
from ludomart.llm.queries import SOURCE_WEIGHTS, pack_documents, read_table
from ludomart.session import materialize_with_cleanup, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return filter_by_policy(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redact(docs, find_personal_data(docs)).withColumn("n_chars", text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target share of words."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their IDs, into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage.

    Only the current stage's input, temporary tables and output occupy storage at any time.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
