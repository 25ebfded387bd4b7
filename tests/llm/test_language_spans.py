import random
from itertools import pairwise, product

import numpy as np
import pytest

from ludomart.llm import language_spans
from ludomart.llm.language_spans import fit_language_model, label_languages, viterbi
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi tu", "bb": "sch ein ung ber", "cc": "да ни ро шу"}


def generate_language_text(language, count, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(language, 100, n), language)
        for n, language in enumerate([*SYLLABLES] * 3)
    ]
    return fit_language_model(
        documents(spark, [*rows, (9, "x", None), (10, None, "dd"), (11, "12", "ee")])
    )


def test_viterbi_matches_brute_force():
    lengths = np.array([4, 0, 1, 6, 6, 2, 0, 5] * 3)
    penalty = 1.0
    scores = np.random.default_rng(0).normal(size=(3, lengths.sum()))
    labels = viterbi(scores, lengths, penalty)

    def score_path(start, path):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[label, pos] for pos, label in enumerate(path, start))
            - penalty * switches
        )

    for start, end in pairwise([0, *np.cumsum(lengths)]):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=end - start)
        )
        assert score_path(start, labels[start:end]) == pytest.approx(best_score)


def test_mixed_text_is_split_into_spans_ignoring_isolated_foreign_word(spark, model):
    parts = [
        f"{generate_language_text('aa', 8)} schein {generate_language_text('aa', 7)}",
        generate_language_text("bb", 7).upper(),
        "дани",
    ]
    text = "🎲 " + ". ".join(parts)
    [row] = label_languages(documents(spark, [(1, text)]), model).collect()
    assert [(text[start:end], language) for start, end, language in row.spans] == list(
        zip(parts, SYLLABLES)
    )
    assert (row.language, row.score) == ("aa", pytest.approx(16 / 24))


def test_labels_edge_case_duplicate_and_long_rows(spark, model):
    assert model.languages == list(SYLLABLES)
    cases = [
        *((text, "und", 0.0) for text in (None, "", " 12 ½ \u0301 🎲")),
        *[("жэюя", "cc", 1.0)] * 2,
        ("日本語", "aa", 1 / 3),
        (generate_language_text("bb", 50_000), "bb", 1.0),
    ]
    labelled_df = label_languages(
        documents(spark, [(None, text) for text, *_ in cases]), model
    )
    assert_rows_equal(
        labelled_df.select("language", "score"), [expected for _, *expected in cases]
    )


def test_model_fitted_on_empty_table_predicts_undetermined(spark, model):
    empty_df = documents(spark, [])
    labelled_df = label_languages(
        documents(spark, [(1, "word")]), fit_language_model(empty_df)
    )
    assert_rows_equal(labelled_df, [(1, "und", 0.0, [])])
    assert label_languages(empty_df, model).isEmpty()


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_spans, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            documents(spark, [(1, "word", language) for language in "abc"])
        )


@pytest.mark.parametrize("lead", [0.0, 1.0, 3.0, 8.0])
def test_chunking_long_texts_preserves_optimal_score(lead):
    rng = np.random.default_rng(3)
    lengths = np.array([6000, 0, 267, 268, 700])
    penalty = 4.0
    true_labels = np.repeat(rng.integers(3, size=2000), rng.integers(1, 60, 2000))[
        : lengths.sum()
    ]
    scores = rng.normal(0, 2, (3, len(true_labels))) + lead * (
        np.arange(3)[:, None] == true_labels
    )
    bounds = np.cumsum(lengths)[:-1]
    labels_per_text = np.split(viterbi(scores, lengths, penalty), bounds)
    for text_scores, labels in zip(np.split(scores.T, bounds), labels_per_text):
        best_scores = np.zeros(3)
        for word_scores in text_scores:
            best_scores = word_scores + np.maximum(
                best_scores, best_scores.max() - penalty
            )
        switches = np.count_nonzero(np.diff(labels))
        path_score = (
            text_scores[np.arange(len(text_scores)), labels].sum() - penalty * switches
        )
        assert path_score == pytest.approx(best_scores.max(), abs=1e-6)
