from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ludomart.llm import queries
from ludomart.llm.token_counts import resolve_tokenizer_path
from ludomart.llm.vector_packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def pack(examples_df, *args, **kwargs):
    return pack_examples(
        examples_df,
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
        *args,
        **kwargs
    )


def validate_sequence_lengths(pieces, limits):
    """Assert that every sequence is contiguous and within the limits, and return the lengths."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequence = sequences[piece.sequence_id]
        assert piece.offset == sum(other.length for other in sequence)
        sequence.append(piece)
        assert (
            piece.offset + piece.length <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(other.loss_tokens for other in sequence) <= limits.loss_tokens
    return [sum(piece.length for piece in sequence) for sequence in sequences.values()]


def count_packed_tokens(pieces):
    return Counter(
        (
            piece.doc_id,
            piece.start + pos,
            int(token),
            pos >= piece.length - piece.loss_tokens,
        )
        for piece in pieces
        for pos, token in enumerate(np.frombuffer(piece.ids, "<u4"))
    )


def test_dot_product_heuristic_pairs_examples_with_complementary_demands():
    lengths = np.array([50] * 8)
    loss_tokens = np.array([45] * 4 + [5] * 4)
    placements = list(place(lengths, loss_tokens, SequenceLimits(100, 8, 50)))
    assert [(p.sequence, p.loss_tokens) for p in placements] == [
        (n // 2, [45, 5][n % 2]) for n in range(8)
    ]


def test_fills_gaps_only_when_enabled():
    lengths = np.array([60] * 10)
    assert [p.length for p in place(lengths, lengths, SequenceLimits(100, 8, 100))] == [
        60
    ] * 10
    placements = place(lengths, lengths, SequenceLimits(100, 8, 100), fill_gaps_from=10)
    assert len({p.sequence for p in placements}) == 6


def test_packs_each_token_once_for_edge_case_duplicate_and_long_rows(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 9000),
        *(generate_text(n, n * 7 % 150) for n in range(300)),
    ]
    rows = [*enumerate(texts), *[(20, texts[20])] * 30, (None, "no key")]
    limits = SequenceLimits(512, 16, 512)
    pieces = pack(
        documents(spark, rows), limits, fill_gaps_from=8, pieces_per_lane=300
    ).collect()
    assert count_packed_tokens(pieces) == Counter(
        (key, pos, token, True)
        for key, text in rows
        for pos, token in enumerate([*encode(text), EOS_TOKEN_ID])
    )
    assert np.mean(validate_sequence_lengths(pieces, limits)) > 0.98 * limits.tokens


def test_instruction_examples_respect_all_limits_and_split_only_when_oversized(
    spark, encode
):
    # The prompts and answers are synthetic test data.
    rows = [
        (n, generate_text(n, n % 17) if n % 9 else None, generate_text(-n, n % 7))
        for n in range(200)
    ]
    rows.append((200, generate_text(1, 90), generate_text(2, 60)))
    examples_df = make_df(spark, "doc_id long, ask string, text string", rows)
    limits = SequenceLimits(200, 4, 60)
    packed_df = pack(examples_df, limits, prompt="ask")
    pieces = packed_df.collect()
    assert count_packed_tokens(pieces) == Counter(
        (key, pos, token, pos >= len(encode(prompt)))
        for key, prompt, text in rows
        for pos, token in enumerate([*encode(prompt), *encode(text), EOS_TOKEN_ID])
    )
    assert {piece.doc_id for piece in pieces if piece.length < piece.doc_tokens} == {
        200
    }
    lengths = sorted(validate_sequence_lengths(pieces, limits))
    assert (
        sorted(len(row.ids) // 4 for row in assemble_sequences(packed_df).collect())
        == lengths
    )
    assert_rows_equal(pack(examples_df.repartition(3), limits, prompt="ask"), pieces)


def test_empty_input_returns_no_pieces(spark):
    assert pack(documents(spark, [])).isEmpty()
