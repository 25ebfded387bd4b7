"""Queries that run each training-data operator on a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from ludomart.llm import cube_mixing, personal_data, quality_ledger
from ludomart.llm.language_spans import fit_language_model, label_languages
from ludomart.llm.near_duplicates import near_duplicate_classes
from ludomart.llm.neighbours import build_index, nearest_neighbours
from ludomart.llm.style_tree import extract_main_text
from ludomart.llm.token_counts import count_tokens, resolve_tokenizer_path
from ludomart.llm.vector_packing import pack_examples

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
FOLDS, HELD_OUT_FOLD = 4, 2
TOKENIZER_FILENAME = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
EOS_TOKEN_ID = 2
FILL_GAPS_FROM = 32
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(build_index(vectors), queries, NUM_NEIGHBOURS)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the context limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and current policies."""
    ledger = quality_ledger.build_quality_ledger(
        read_table(spark, data_dir, "documents")
    )
    base_failed = ~quality_ledger.BASE_POLICY.keeps(col("failure_bits"))
    return quality_ledger.apply_policy(ledger).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *(
            "kept",
            "n_lines",
            "n_letters",
            "n_capitals",
            "failure_bits",
            "policy_version",
        ),
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by removing each rule from each quality policy."""
    return quality_ledger.compute_rule_ablations(
        quality_ledger.build_quality_ledger(read_table(spark, data_dir, "documents"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, training on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    return label_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "spans",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's recognised PII counts by kind, a hash of those spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    all_spans = personal_data.find_personal_data(docs)
    docs_with_spans = personal_data.with_spans(docs, all_spans, carried=["doc_id"])
    recognised_spans = F.filter("spans", lambda span: ~span["discovered"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        by_kind = concat(
            *(
                filter_by_kind(spans, recogniser.kind)
                for recogniser in personal_data.RECOGNISERS
            )
        )
        parts = transform(
            by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return docs_with_spans.select(
        "row.doc_id",
        *(
            size(filter_by_kind(recognised_spans, recogniser.kind))
            .cast("long")
            .alias(f"n_{recogniser.kind}")
            for recogniser in personal_data.RECOGNISERS
            if recogniser.conclusive
        ),
        sha2(serialize_spans(recognised_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a mix with source weights cycling 5, 2, 1."""
    plan = cube_mixing.plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece's token ids and their CRC."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    return pack_examples(
        docs, tokenizer_path, EOS_TOKEN_ID, fill_gaps_from=FILL_GAPS_FROM
    ).select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "loss_tokens", "ids"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, without token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn("kept", col("doc_id") == col("class_id"))
