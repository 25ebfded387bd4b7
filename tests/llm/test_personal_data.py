"""All addresses, numbers and secrets in these tests are synthetic."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, xxhash64

from ludomart.llm import personal_data
from ludomart.llm.columns import running_totals
from ludomart.llm.personal_data import find_personal_data, redact
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_terms = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        16 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_running_totals(spark):
    arrays = [list(range(length)) for length in (0, 1, 255, 256, 257, 1000)]
    totals_df = make_df(spark, "n array<int>", zip(arrays)).select(
        running_totals(col("n"))
    )
    assert_rows_equal(totals_df, [(list(accumulate(numbers)),) for numbers in arrays])


def test_rule_based_spans_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        *"a@.-+ (🎲\n07",
        "255",
        "256",
        "0001",
        "1.2.3",
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(1500)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.1.1.1 " * 3000]),
        *[(None, "a@b.c")] * 2,
    ]
    expected = {
        (doc_id, *span) for doc_id, text in rows for span in brute_force_spans(text)
    }
    assert {kind for _, kind, _, _ in expected} == set(PII_PATTERNS)

    long_prefixes = ["a" * 200_000, "1" * 200_000, "1-" * 100_000, "a." * 100_000]
    rows += [(-1 - n, f"{prefix} x@y.z") for n, prefix in enumerate(long_prefixes)]
    expected |= {(-1 - n, "email", 200_001, 200_006) for n in range(len(long_prefixes))}
    spans_df = find_personal_data(documents(spark, rows)).where("NOT discovered")
    assert_rows_equal(spans_df.select("doc_id", "kind", "start", "end"), expected)


@pytest.mark.parametrize("broadcast_patterns", [1000, -1])
def test_patterns_bootstrapped_from_seeds_discover_unseen_identifiers(
    spark, monkeypatch, broadcast_patterns
):
    monkeypatch.setattr(personal_data, "BROADCAST_PATTERNS", broadcast_patterns)
    local_numbers = [f"555-01{n}0" for n in range(4)]
    texts = [f"Call me on +44 20 7946 000{n} soon" for n in range(12)]
    texts += [f"so CALL ME ON {number}." for number in local_numbers]
    texts += [f"hotline: {number}" for number in [*local_numbers, "0800/12345"]]
    texts += ["It is 0800/12345 again"]
    negatives = [f"the 10.0.0.{n} and the cat and the dog" for n in range(5)] + [
        "the AB123456"
    ]
    negatives += ["seen at 10.1.1.1"] * 20 + [
        "seen at XY987654",
        "call me on 2026-01-05",
    ]
    spans_df = find_personal_data(documents(spark, enumerate(texts + negatives))).where(
        "discovered"
    )
    actual = [
        (row.kind, (texts + negatives)[row.doc_id][row.start : row.end])
        for row in spans_df.collect()
    ]
    assert sorted(actual) == [
        ("phone", number) for number in sorted([*local_numbers, "0800/12345"] * 2)
    ]


def test_seeds_of_every_format_count_once_towards_pattern_confidence(spark):
    cases = [
        ("call me on", "+1 (415) 555-010{}", "555-0199", "phone"),
        ("dial", "+1 41{}-555-0100", "555-0198", "phone"),
        ("fax", "+44 20 7946 000{}", "555-0197", "phone"),
        ("server", "//10.0.0.{}", "node-0196", "ip"),
        ("token", "0123456789abcdef{}", "0123456789abcdef0-v2", "secret"),
    ]
    texts = [
        f"{context} {seed.format(n)}" for context, seed, _, _ in cases for n in range(6)
    ]
    texts += [f"{context} {unseen}" for context, _, unseen, _ in cases] + [
        "won +1 410 points"
    ]
    spans = (
        find_personal_data(documents(spark, enumerate(texts)))
        .where("discovered")
        .collect()
    )
    actual = [
        (texts[row.doc_id][row.start : row.end], row.kind, row.confidence)
        for row in spans
    ]
    expected = [(f"0123456789abcdef{n}", "secret", 6 / 7) for n in range(6)]
    # The longer token starts with a known seed, so it adds no distinct value to its context.
    expected += [("0123456789abcdef0-v2", "secret", 6 / 7)]
    # In the other contexts, six of seven values are seeds; the seventh also counts once discovered.
    for context, _, unseen, kind in cases[:-1]:
        num_patterns = len(context.split())
        initial_confidence = 1 - (1 - 6 / 8) ** num_patterns
        expected.append(
            (unseen, kind, 1 - (1 - (6 + initial_confidence) / 8) ** num_patterns)
        )
    assert_rows_equal(actual, expected)


def test_discovery_propagates_through_long_chain_of_contexts(spark):
    contexts = "alpha bravo charlie delta echo".split()
    known_values, rows = [f"user{n}@mail.example" for n in range(3)], []
    # Each later context has two seeds and needs the previous discovery to reach minimum support.
    for step, context in enumerate(contexts):
        unseen = f"handle-{step}"
        rows += [(step, f"{context} {value}") for value in (*known_values, unseen)]
        known_values[-1] = unseen
    docs_df = documents(spark, rows)
    redacted_df = redact(docs_df, find_personal_data(docs_df)).select("doc_id", "text")
    assert_rows_equal(
        redacted_df, [(step, f"{contexts[step]} [EMAIL]") for step, _ in rows]
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, "🎲 0123456789 end"),
        (1, "🎲 0123456789 end"),
        (2, "clean"),
        (3, None),
        (None, "abcd"),
    ]
    spans = [
        (1, "ip", 2, 8),
        (1, "card", 3, 5),
        (1, "phone", 6, 10),
        (1, "email", 10, 12),
    ]
    schema = "doc_id long, kind string, start int, end int, discovered boolean"
    expected_rows = [
        *[(1, "🎲 [IP][EMAIL] end")] * 2,
        (2, "clean"),
        (3, None),
        (None, "[IP]"),
    ]
    text_by_id = dict(rows)
    span_rows = [(text_by_id[span[0]], *span) for span in [*spans, (None, "ip", 0, 4)]]
    spans_df = make_df(spark, f"text string, {schema}", span_rows).withColumn(
        "digest", xxhash64("text")
    )
    assert_rows_equal(
        redact(documents(spark, rows), spans_df), documents(spark, expected_rows)
    )


def test_texts_with_duplicate_keys_are_redacted_independently(spark):
    cases = [
        ("a@b.example wrote", "[EMAIL] wrote"),
        ("nothing private in here", "nothing private in here"),
        ("\ufeffé at 10.0.0.1\ufeff\ufffe🎲", "\ufeffé at [IP]\ufeff\ufffe🎲"),
        (f"{'é' * 40} a@b.example " * 20_000, f"{'é' * 40} [EMAIL] " * 20_000),
        (None, None),
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id in (1, None) for text, _ in cases]
    )
    redacted_df = redact(docs_df, find_personal_data(docs_df)).select("doc_id", "text")
    assert_rows_equal(
        redacted_df,
        [(doc_id, expected) for doc_id in (1, None) for _, expected in cases],
    )
