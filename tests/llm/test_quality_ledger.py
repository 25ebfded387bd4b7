import random
import re
from collections import Counter

import pytest

from ludomart.llm import quality_ledger as quality
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "ab", "#", "🎲", " ", " ", " ", "\n", "\r\n", "\x0b", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=n % 80)) for n in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(words(1, 100_000, vocabulary=90)),
    ]
    rows = [*enumerate(texts), (0, ""), (None, "no key")]
    assert_rows_equal(
        quality.build_quality_ledger(documents(spark, rows)).select(
            "doc_id", *BASE_METRICS
        ),
        [(doc_id, *measured(text or "")) for doc_id, text in rows],
    )


def test_filter_drops_low_quality_rows_and_keeps_clean_rows_unchanged(spark):
    clean_words = words(2, 80)
    low_quality_texts = [
        None,
        " ".join(clean_words[:49]),
        " ".join(clean_words[:10] * 8),
        " | ".join(clean_words),
        "!! ".join(clean_words).upper(),
        "\n".join(f"{word}\nyes\nno" for word in clean_words),
        " ".join(map(str, range(1000, 1080))),
    ]
    docs_df = documents(
        spark,
        enumerate([generate_text(1, 50), generate_text(2, 30_000), *low_quality_texts]),
    )
    filtered_df = quality.filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df, docs_df.where("doc_id < 2"))


def test_filter_computes_metrics_once_without_shuffle_or_udfs(spark, sample_dir):
    filtered_df = quality.filter_by_policy(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_policies_and_ablations_are_computed_from_failure_bits(spark):
    short_mask = quality.TOO_SHORT.mask
    caps_mask = quality.EXCESSIVE_CAPS.mask
    repeats_mask = quality.SOME_REPEATS.mask
    symbols_mask = quality.SOME_SYMBOLS.mask
    bitmasks = [
        0,
        short_mask,
        short_mask | caps_mask,
        caps_mask,
        caps_mask,
        repeats_mask,
        repeats_mask | symbols_mask,
    ]
    ledger_df = make_df(
        spark, "failure_bits long, n_words long", [(mask, 10) for mask in bitmasks]
    )
    assert_rows_equal(
        quality.apply_policy(ledger_df).where("kept"),
        [(0, 10, True, 2), (repeats_mask, 10, True, 2)],
    )
    assert (
        quality.apply_policy(ledger_df, quality.BASE_POLICY).where("kept").count() == 5
    )
    assert_rows_equal(
        quality.compute_rule_ablations(ledger_df, [quality.CURRENT_POLICY]).where(
            "failing > 0"
        ),
        [
            (2, "too_short", 2, 1, 10, short_mask),
            (2, "shouting", 3, 2, 20, caps_mask),
            (2, "some_repeats", 2, 1, 10, repeats_mask),
            (2, "some_symbols", 1, 1, 10, repeats_mask | symbols_mask),
        ],
    )


def test_rejects_rules_that_share_a_bit(spark):
    with pytest.raises(ValueError, match="bit"):
        quality.failure_bits(
            [quality.TOO_SHORT, quality.QualityRule(0, "other", "true")]
        )


def test_empty_table_returns_empty_ledger(spark):
    assert quality.compute_rule_ablations(
        quality.build_quality_ledger(documents(spark, []))
    ).isEmpty()
