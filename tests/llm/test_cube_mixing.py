from collections import Counter

import numpy as np
import pytest

from ludomart.llm.cube_mixing import (
    LANDING_SIZE,
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
    compute_source_targets,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.append(rng.lognormal(5, 1, 54).round(), [0, 0, 0, 7, 7, 7])
    probs = rng.uniform(0.1, 0.9, len(sizes))
    flight_probs = np.array([run_flight_phase(probs, sizes, rng) for _ in range(1500)])
    assert np.allclose(flight_probs @ sizes, probs @ sizes)
    assert np.allclose(flight_probs.sum(axis=1), probs.sum())
    assert ((flight_probs > 0) & (flight_probs < 1)).sum(axis=1).max() <= LANDING_SIZE
    assert abs(flight_probs.mean(axis=0) - probs).max() < 0.05


def test_landing_phase_error_is_far_below_independent_sampling():
    rng = np.random.default_rng(1)
    sizes = rng.lognormal(5, 1, 500).round()
    probs = np.full(500, 0.3)
    samples = np.array(
        [
            run_landing_phase(run_flight_phase(probs, sizes, rng), sizes, rng)
            for _ in range(30)
        ]
    )
    assert set(np.unique(samples)) == {0, 1}
    assert abs((samples - probs) @ sizes).mean() < 0.02 * np.sqrt(0.21 * sizes @ sizes)
    assert abs(samples.sum(axis=1) - 150).mean() < 2


def test_sample_stays_balanced_and_unbiased_with_outlier_document():
    rng = np.random.default_rng(2)
    sizes = np.append(20_000, rng.lognormal(5, 1, 600).round())
    probs = np.full(601, 0.4)
    samples = np.array(
        [
            run_landing_phase(run_flight_phase(probs, sizes, rng), sizes, rng)
            for _ in range(60)
        ]
    )
    assert abs((samples - probs) @ sizes).max() < 0.01 * probs @ sizes
    assert samples[:, 0].mean() == pytest.approx(0.4, abs=0.15)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes_df = make_df(
        spark,
        "source string, size long",
        [("B", 10), ("a", 150), ("é", 840), (None, 0)],
    )
    targets_df = compute_source_targets(sizes_df, (5, 2, 1), max_epochs=3).select(
        "source", "target"
    )
    assert_rows_equal(
        targets_df, [("B", 30.0), ("a", 450.0), ("é", 520.0), (None, 0.0)]
    )
    named_targets_df = compute_source_targets(
        sizes_df, {"a": 1, "é": 3}, max_epochs=3
    ).select("source", "target")
    assert_rows_equal(
        named_targets_df, [("B", 0.0), ("a", 250.0), ("é", 750.0), (None, 0.0)]
    )


def test_skewed_source_is_sampled_in_buckets_and_meets_its_target(spark):
    sources = ["hot", "hot", "hot", "other", None]
    rows = [
        (n, "w " * (n * 37 % 101) if n % 50 else None, None, sources[n % 5])
        for n in range(900)
    ]
    rows += [(900, "w " * 1000, None, "hot"), (901, None, None, "wordless")]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, (5, 2, 1), docs_per_lane=60)
    plan_rows = plan_df.collect()
    assert sorted((row.doc_id, row.size) for row in plan_rows) == [
        (doc_id, len((text or "").split())) for doc_id, text, *_ in rows
    ]
    for source, target in {(row.source, row.target) for row in plan_rows}:
        source_rows = [row for row in plan_rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=0.02 * target
        )
        assert np.ptp([row.copies for row in source_rows]) <= 1
    assert all(
        row.taken == row.copies * row.size and row.copies <= 3 for row in plan_rows
    )
    assert_rows_equal(
        plan_mix(docs_df.repartition(3), (5, 2, 1), docs_per_lane=60), plan_rows
    )

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected_copies = Counter({row.doc_id: row.copies for row in plan_rows})
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_duplicate_rows_are_planned_individually(spark):
    rows = [(1, "a b", None, "x")] * 40 + [(None, "c d", None, "y")] * 40
    counts_df = (
        plan_mix(documents(spark, rows), (3, 1)).groupBy("source", "copies").count()
    )
    assert_rows_equal(
        counts_df, [("x", 1, 20), ("x", 2, 20), ("y", 0, 20), ("y", 1, 20)]
    )


def test_apply_mix_follows_plan_for_null_and_duplicate_keys(spark):
    rows = [(1, "a b", None, "x")] * 45 + [
        (None, "w " * n, None, "xy"[n % 2]) for n in range(40)
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, (3, 1))
    expected_copies = Counter()
    for row in plan_df.collect():
        expected_copies[row.doc_id, row.source, row.size] += row.copies
    mixed_rows = apply_mix(docs_df, plan_df).collect()
    assert expected_copies[1, "x", 2] % 45
    assert (
        Counter((row.doc_id, row.source, len(row.text.split())) for row in mixed_rows)
        == expected_copies
    )


def test_empty_table_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), (1,)).isEmpty()
