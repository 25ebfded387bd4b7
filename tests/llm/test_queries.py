"""Integration tests for the queries and the corpus pipeline on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ludomart.llm import queries
from ludomart.llm.__main__ import main
from ludomart.llm.token_counts import resolve_tokenizer_path
from ludomart.llm.vector_packing import SequenceLimits
from ludomart.session import materialize
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_personal_data import brute_force_spans
from tests.llm.test_quality_ledger import measured
from tests.llm.test_vector_packing import validate_sequence_lengths


def column(sample_dir, table_name, column_name):
    """Read a column into a dict keyed and sorted by the table's first column."""
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "text")


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    )
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def test_main_texts_match_article_content(spark, sample_dir):
    pages = column(sample_dir, "pages", "html")
    for row in queries.main_texts(spark, sample_dir).collect():
        article = re.search(
            "<article>(.*)</article>", pages.pop(row.page_id), re.DOTALL
        )[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]+>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
    assert not pages


def test_neighbours_meet_recall_target(spark, sample_dir):
    vectors = np.array(list(column(sample_dir, "embeddings", "embedding").values()))
    neighbours = queries.embedding_neighbours(spark, sample_dir).collect()
    assert (
        len(neighbours) == len(vectors)
        and compute_recall(neighbours, vectors, 20) >= 0.9
    )


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts, token_ids):
    assert_rows_equal(
        queries.token_counts(spark, sample_dir),
        [
            (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
            for doc_id, ids in token_ids.items()
        ],
    )


def test_quality_verdicts_match_labels(spark, sample_dir, texts):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    labels = column(sample_dir, "labels", "quality")
    assert_rows_equal(
        [row[:6] for row in rows],
        [(doc_id, *measured(text)) for doc_id, text in texts.items()],
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))


def test_ablations_count_documents_rejected_by_a_single_rule(spark, sample_dir, texts):
    word_counts = [
        (n_words, n_repeated)
        for n_words, *_, n_repeated in map(measured, texts.values())
    ]
    only_too_short = [
        2 * n_repeated <= n_words for n_words, n_repeated in word_counts if n_words < 50
    ]
    ablations_df = queries.rule_ablations(spark, sample_dir).where("policy_version = 1")
    assert_rows_equal(
        ablations_df.where("rule = 'too_short'").select("failing", "regained"),
        [(len(only_too_short), sum(only_too_short))],
    )


def test_predicts_languages_of_held_out_documents(spark, sample_dir):
    languages = column(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_detects_pii_and_discovers_secrets(spark, sample_dir, texts):
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    num_secrets = 0
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force_spans(texts[row.doc_id])
        kind_counts = Counter(kind for kind, *_ in spans)
        formatted_spans = ["%s:%d:%d" % span for span in spans]
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row.spans.startswith(",".join(formatted_spans))
        for start, end in re.findall(r"secret:(\d+):(\d+)", row.spans):
            assert re.fullmatch(
                "[0-9a-f]{16,}", texts[row.doc_id][int(start) : int(end)]
            )
            num_secrets += 1
    assert num_secrets


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir, texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(
        sum(len(text.split()) for text in texts.values())
    )
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.02
        )


def test_packed_chunks_cover_every_document(spark, sample_dir, token_ids):
    chunks = sorted(queries.packed_pieces(spark, sample_dir).collect())
    covered_tokens = Counter()
    for chunk in chunks:
        ids = np.array([*token_ids[chunk.doc_id], queries.EOS_TOKEN_ID], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            covered_tokens[chunk.doc_id],
            len(ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        covered_tokens[chunk.doc_id] += chunk.length
    assert covered_tokens == {doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()}
    assert np.mean(validate_sequence_lengths(chunks, SequenceLimits())) > 0.99 * 4096


def test_duplicate_clusters_match_brute_force(spark, sample_dir, texts):
    clusters = enumerate(brute_force_clusters(list(texts.values())))
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id) for doc_id, cluster_id in clusters
    ]
    assert_rows_equal(queries.duplicate_classes(spark, sample_dir), expected)


def test_job_runs_from_command_line(spark, sample_dir, texts, tmp_path):
    main(["quality_verdicts", sample_dir, str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out").num_rows == len(texts)


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    pii_text = f"{generate_text(1, 99)} nobody@mail.example"
    rows = [(n, generate_text(n, 100), "en", "ab"[n % 2], 0) for n in range(100, 113)]
    rows += [
        (113, pii_text, None, "b", None),
        (114, f"{pii_text} too", "en", "a", 0),
        rows[0],
    ]
    rows += [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = documents(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, []).dtypes
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        stage_outputs.append(docs_df.collect())
    filtered, deduped, redacted, mixed, packed = stage_outputs
    assert sorted(row.doc_id for row in filtered) == [100, *range(100, 115)]
    assert sorted(row.doc_id for row in deduped) == list(range(100, 114))
    expected_texts = {row.doc_id: row.text for row in deduped} | {
        113: f"{generate_text(1, 99)} [EMAIL]"
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert Counter(row.source for row in mixed) == {"a": 10, "b": 4}
    assert Counter(chunk.doc_id for chunk in packed if not chunk.start) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_cleans_up_intermediate_tables_and_preserves_input(
    spark, tmp_path, new_scratch_tables
):
    rows = [(n, generate_text(n % 3, 100), "en", "a", 0) for n in range(6)]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert new_scratch_tables() == 1
    assert_rows_equal(chunks_df.select("doc_id"), zip(range(3)))
    assert_rows_equal(queries.read_table(spark, str(tmp_path), "documents"), rows)


def test_pipeline_handles_empty_table(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
