import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ludomart.llm import queries, transducers
from ludomart.llm.token_counts import count_tokens, resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic fragments chosen to exercise tokenizer edge cases.
FRAGMENTS = [
    *"'stdm aAİΣß1²٣!>\n\t\0\x1c\x85\xa0 \u0338😀",
    *("re", "ll", "  ", "é", "日本", "한", "</w>", "the", "a" * 20),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    tokenizer_json = resolve_tokenizer_path(request.param).read_text("utf-8")
    return transducers.CompiledTokenizer(tokenizer_json), Tokenizer.from_str(
        tokenizer_json
    )


def assert_same_tokens(tokenizer_pair, texts):
    compiled, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in compiled.encode(texts)] == expected
    assert compiled.count(texts).tolist() == list(map(len, expected))


def generate_edge_case_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=n % 14)) for n in range(count)]


def test_edge_case_texts_match_reference_tokenizer(pair):
    assert_same_tokens(
        pair, [*generate_edge_case_texts(4000), "ab" * 20_000, " " * 5000, "!" * 5000]
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text()))
def test_arbitrary_texts_match_reference_tokenizer(pair, texts):
    assert_same_tokens(pair, texts)


def test_small_windows_and_full_transition_cache_do_not_change_tokens(
    pair, monkeypatch
):
    monkeypatch.setattr(transducers, "WINDOW_CHARS", 7)
    monkeypatch.setattr(transducers, "CACHED_TRANSITIONS", 64)
    compiled = transducers.CompiledTokenizer(pair[1].to_str())
    assert_same_tokens(
        (compiled, pair[1]),
        [*generate_edge_case_texts(200), "".join(generate_edge_case_texts(200))],
    )


@pytest.mark.parametrize("length", [0, 1, 2, 7, 64, 1001])
def test_prefix_scan_matches_sequential_execution(length):
    pre_tokenizer = transducers.PreTokenizerTransducer(keeps_spaces=True)
    state_maps = np.random.default_rng(length).choice(pre_tokenizer.map_of_kind, length)
    states = [transducers.BETWEEN]
    for state_map in state_maps:
        states.append(pre_tokenizer.exits[state_map, states[-1]])
    assert pre_tokenizer.entry_states(state_maps).tolist() == states[:-1]


def test_rejects_tokenizer_that_cannot_be_compiled(spark, tmp_path):
    spec = json.loads(
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME).read_text("utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="compile"):
        count_tokens(documents(spark, []), tmp_path / "other.json")


def test_counts_tokens_for_edge_case_duplicate_and_long_rows(spark):
    path = resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    reference = Tokenizer.from_file(str(path))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]),
        (3, "x"),
        (None, "no key"),
    ]
    expected = [
        (key, len((t or "").encode()), len(reference.encode(t or "").ids))
        for key, t in rows
    ]
    assert_rows_equal(count_tokens(documents(spark, rows), path), expected)
    assert count_tokens(documents(spark, []), path).isEmpty()


@pytest.mark.parametrize(
    ("name", "chunk_chars"), [("word_bpe_49k", 3), ("byte_bpe_50k", 11)]
)
def test_token_counts_are_independent_of_chunk_boundaries(spark, name, chunk_chars):
    path = resolve_tokenizer_path(f"{name}.json")
    reference = Tokenizer.from_file(str(path))
    rows = [
        (n % 50 or None, text)
        for n, text in enumerate(generate_edge_case_texts(300) * 2)
    ]
    counts_df = count_tokens(documents(spark, rows), path, chunk_chars=chunk_chars)
    assert_rows_equal(
        counts_df,
        [(key, len(t.encode()), len(reference.encode(t).ids)) for key, t in rows],
    )
