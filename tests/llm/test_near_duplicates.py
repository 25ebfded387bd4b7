import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ludomart.llm import lookups
from ludomart.llm.bag_minhash import (
    ShingleBags,
    mix64,
    build_shingle_bags,
    compute_signatures,
)
from ludomart.llm.near_duplicates import (
    DedupSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from ludomart.llm.parity_sketches import filter_candidate_pairs, sketch
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words


def bag(text):
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    )


def brute_force_clusters(texts):
    bags, labels = list(map(bag, texts)), list(range(len(texts)))
    inverted_index = defaultdict(list)
    for doc_index, shingles in enumerate(bags):
        for shingle in shingles:
            inverted_index[shingle].append(doc_index)
    groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        if labels[a] != labels[b]:
            if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels


def edited(tokens, num_edits, seed):
    edited_tokens = list(tokens)
    for pos in random.Random(seed).sample(range(len(edited_tokens)), num_edits):
        edited_tokens[pos] = f"edit{seed}"
    return edited_tokens


def test_shingle_counts_are_independent_of_batch_position():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a b " * 9,
        "y" * 300_000,
        generate_text(1, 40_000),
    ] * 2
    bags = build_shingle_bags(pa.array(["skipped", *texts]).slice(1), 5)
    counts = np.split(bags.counts, np.cumsum(bags.sizes)[:-1])
    assert [sorted(text_counts) for text_counts in counts] == [
        sorted(bag(text).values()) for text in texts
    ]
    first, second = np.split(bags.digests(), 2)
    assert (first == second).all() and len(np.unique(first, axis=0)) == len(first) - 2


@pytest.mark.parametrize(
    "weights",
    [
        ([1] * 40, [1] * 30 + [0] * 10),
        ([3, 1, 7], [1, 2, 5]),
        ([1000], [700]),
        ([100_000, 5, 1], [30_000, 9, 0]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(weights):
    trials = 150
    signature_length = 64
    weights = np.array(weights)
    shingles = mix64(np.arange(trials * weights.shape[1], dtype=np.uint64)).reshape(
        trials, 1, -1
    )
    shingles, counts = np.broadcast_arrays(shingles, weights)
    nonzero = counts > 0
    signatures = compute_signatures(
        ShingleBags(shingles[nonzero], counts[nonzero], nonzero.sum(axis=2).ravel()),
        signature_length,
    )
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert estimates.mean() == pytest.approx(similarity, abs=0.02)
    assert estimates.var() == pytest.approx(
        similarity * (1 - similarity) / signature_length, rel=0.4
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        "",
        "one",
        generate_text(1, 6),
        generate_text(2, 40),
        generate_text(3, 5000),
        "ha " * 300,
    ]
    batched = compute_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


def test_each_union_signature_slot_matches_one_of_its_subsets():
    shingles = mix64(np.arange(40, dtype=np.uint64))
    bags = ShingleBags(
        np.tile(shingles, 2), np.ones(80, np.int64), np.array([1, 39, 40])
    )
    single, others, union = compute_signatures(bags, 640)
    assert ((union == single) | (union == others)).all() and (union == single).any()


def test_parity_sketches_have_no_false_negatives_and_few_false_positives():
    texts = [" ".join(edited(words(1, 250 + n % 20), n % 9, n)) for n in range(80)]
    sets = build_shingle_bags(pa.array(texts), 5).as_sets()
    sizes = np.array(list(map(len, sets)))
    all_pairs = np.ones((80, 80), bool)
    overlaps = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    similarity = overlaps / (sizes[:, None] + sizes - overlaps)
    is_candidate = filter_candidate_pairs(
        list(map(sketch, sets)), sizes, all_pairs, 0.8
    )
    assert (
        is_candidate[similarity >= 0.8].all()
        and is_candidate[similarity < 0.78].mean() < 0.01
    )


def test_clusters_match_brute_force_when_groups_span_many_blocks(spark):
    base_words = words(1, 120)
    chain = [words(2, 100)]
    shared_prefix = generate_text(3, 60)
    for step in range(12):
        chain.append(edited(chain[-1], 1, 100 + step))
    texts = [" ".join(edited(base_words, 1 + n % 3, n)) for n in range(70)]
    texts += [" ".join(revision) for revision in chain]
    texts += [f"{shared_prefix} {generate_text(200 + n, 3 + n)}" for n in range(30)]
    texts += [
        generate_text(4, 54),
        " ".join(words(4, 54)[:44]),
        generate_text(5, 54),
        " ".join(words(5, 54)[:43]),
    ]
    texts += [
        "ha " * 100,
        "ha " * 90,
        "ha " * 20,
        generate_text(6, 30_000),
        generate_text(6, 29_000),
    ]
    texts += [*EDGE_CASE_TEXTS, "1  2\n3 4", *[generate_text(7, 30)] * 60]
    random.Random(0).shuffle(texts)
    clusters_df = near_duplicate_classes(
        documents(spark, enumerate(texts)), DedupSettings(block_texts=6)
    )
    assert_rows_equal(clusters_df, enumerate(brute_force_clusters(texts)))


def test_keeps_one_unchanged_row_per_cluster_with_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", -1)
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected_rows = [(2, text), (3, other_text), (7, None), (None, text), (None, text)]
    docs_df = documents(
        spark,
        [
            *expected_rows,
            (5, f"{text} more"),
            (3, other_text),
            (4, other_text),
            (8, " "),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df, documents(spark, expected_rows))
