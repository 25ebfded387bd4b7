"""Detect the language of each span of a text.

A word's Unicode script restricts its candidate languages, character trigrams score the candidates,
and Viterbi decoding finds the best label sequence given a penalty for each language switch.
"""

import sys
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from ludomart.llm.columns import null_to_empty
from ludomart.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    concat_ranges,
    find_runs,
    slice_batches,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 10.0

# Recognized Unicode scripts. All other letters are grouped into a single fallback script.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Georgian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati "
    "Oriya Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Khmer Ethiopic Hangul "
    "Hiragana Katakana Han"
).split()
_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
_SCRIPT_COUNT = _OTHER_SCRIPT + 1 + len(SCRIPTS)

_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
_SCATTER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 19
_WORDS_PER_CUT, _CUT_REACH = 256, 12
_MIN_SCRIPT_SHARE = 0.01
_BACKGROUND_SHARE = 0.01
# Word scores are clipped at _WORST_SCORE, unless the word's script rules out the language.
_WORST_SCORE, _RULED_OUT = -8.0, -1e4


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build script and lowercase lookup tables by code point (0 for non-word characters)."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    scripts = np.zeros(len(chars), np.uint8)
    lowercase = np.zeros(len(chars), np.uint32)
    char_classes = [
        r"\p{M}",
        r"\p{L}",
        *(rf"[\p{{L}}&&\p{{Script={name}}}]" for name in SCRIPTS),
    ]
    for script, char_class in enumerate(char_classes, _MARK):
        for match in regex.finditer(f"(?V1){char_class}+", chars):
            scripts[slice(*match.span())] = script
    lowercase[scripts > 0] = [
        ord(chr(code).lower()[0]) for code in np.flatnonzero(scripts).tolist()
    ]
    return scripts, lowercase


class _Words(NamedTuple):
    """Words extracted from concatenated texts. A word is a run of characters in one script."""

    features: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    text_starts: np.ndarray
    per_text: np.ndarray


def _extract_words(texts: list[str]) -> _Words:
    """Split texts into words and hash the trigram around each letter. Non-letters get feature 0."""
    script_table, lowercase_table = _build_code_point_tables()
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    scripts = script_table.take(code_points)
    letters = lowercase_table.take(code_points)
    if (is_mark := scripts == _MARK).any():
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_points))))
        ]
    hashes = (
        (letters[:-2] * _SCATTER + letters[1:-1]) * _SCATTER + letters[2:]
    ) * _SCATTER
    features = np.pad(hashes >> np.uint32(32 - _FEATURE_BITS), 1) * (
        scripts != _NO_LETTER
    )
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    start_indices = np.flatnonzero(scripts.take(boundaries))
    starts = boundaries.take(start_indices)
    ends = boundaries.take(start_indices + 1)
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    word_counts = np.diff(np.searchsorted(starts, text_offsets))
    return _Words(
        features.astype(np.intp),
        starts,
        ends,
        scripts[starts],
        text_offsets[:-1],
        word_counts,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language trigram feature `weights` and a mask of each language's scripts (`writes`)."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: _Words) -> np.ndarray:
        """Return a (languages, words) matrix of log odds relative to each word's best language."""
        scores = np.full((len(self.languages), len(words.starts)), -np.inf, np.float32)
        allowed = self.writes.take(words.scripts, axis=1)
        for language in np.flatnonzero(allowed.any(axis=1)):
            sums = np.add.reduceat(
                self.weights[language].take(words.features), words.starts
            )
            np.copyto(scores[language], sums, where=allowed[language])
        log_odds = np.maximum(scores - scores.max(axis=0), _WORST_SCORE)
        return np.where(allowed, log_odds, np.float32(_RULED_OUT))


def _count_features(batches: Batches) -> Batches:
    """Count a partition's features per language: trigrams first, then letters per script."""
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        batch = batch.sort_by("language")
        for start, end in find_runs(
            batch["language"].dictionary_encode().indices.to_numpy()
        ):
            language = batch["language"][start].as_py()
            counts = counts_by_language.setdefault(
                language, np.zeros(_FEATURES + _SCRIPT_COUNT, np.int64)
            )
            for chunk in slice_batches(
                [batch.slice(start, end - start)], "text", _SLICE_BYTES
            ):
                words = _extract_words(chunk["text"].to_pylist())
                counts[1:_FEATURES] += np.bincount(words.features, minlength=_FEATURES)[
                    1:
                ]
                np.add.at(counts[_FEATURES:], words.scripts, words.ends - words.starts)
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        languages = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {
                "language": languages,
                "feature": feature_ids,
                "count": counts[feature_ids],
            }
        )


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang"
) -> LanguageModel:
    """Fit a model on all rows that have a language label and a text with at least one letter.

    Rows are not deduplicated. The model takes half a megabyte per language, regardless of corpus
    size. Raises `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    training_df = (
        docs.select(col(language).cast("string"), text)
        .toDF("language", "text")
        .dropna()
    )
    counts_df = (
        map_batches(
            training_df, _count_features, "language string, feature long, count long"
        )
        .groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .groupBy("language")
        .agg(collect_list(struct("feature", "count")).alias("counts"))
    )
    table = counts_df.orderBy("language").limit(MAX_LANGUAGES + 1).toArrow()
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"Column {language} names more than {MAX_LANGUAGES} languages")
    counts = np.zeros((len(table), _FEATURES + _SCRIPT_COUNT), np.float32)
    for row, entries in zip(counts, table["counts"]):
        row[entries.values.field("feature").to_numpy()] = entries.values.field(
            "count"
        ).to_numpy()
    trigram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.split(counts, [_FEATURES], axis=1)
    )
    background = trigram_freqs.sum(axis=0) / max(len(table), 1) + 1 / _FEATURES
    # Each letter appears in three trigrams, so divide by 3 to avoid triple-counting it.
    weights = np.log(trigram_freqs + _BACKGROUND_SHARE * background) / 3
    weights[:, 0] = 0
    uses_script = script_freqs >= _MIN_SCRIPT_SHARE
    return LanguageModel(
        table["language"].to_pylist(), weights, uses_script | ~uses_script.any(axis=0)
    )


def _split_at_anchors(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split long texts where all optimal paths agree on the language, and pin it on both sides.

    Moving outwards from a split point, accumulate that language's margin over each word's best
    alternative. If the sum stays above `-penalty` and ends above `penalty` in both directions, any
    path with another language at the split point would score higher by switching to this one.
    """
    ends = np.cumsum(lengths)
    split_counts = np.maximum(lengths - _CUT_REACH, 0) // _WORDS_PER_CUT
    splits = np.repeat(ends - lengths, split_counts) + _WORDS_PER_CUT * concat_ranges(
        np.ones_like(split_counts), split_counts
    )
    window_offsets = np.array([-1 - np.arange(_CUT_REACH), np.arange(_CUT_REACH)])
    window_scores = scores[:, splits[:, None, None] + window_offsets]
    is_best = np.arange(len(scores))[:, None] == window_scores.sum(axis=(2, 3)).argmax(
        axis=0
    )
    best_scores, alternative_scores = (
        window_scores.max(axis=0, where=mask[..., None, None], initial=-np.inf)
        for mask in (is_best, ~is_best)
    )
    margins = np.cumsum(best_scores - alternative_scores, axis=2)
    is_anchor = ((margins.min(axis=2) > -penalty) & (margins[..., -1] > penalty)).all(
        axis=1
    )
    splits = splits[is_anchor]
    pinned_scores = scores.copy()
    pinned_scores[:, splits - 1] = pinned_scores[:, splits] = np.where(
        is_best[:, is_anchor], 0, -np.inf
    )
    return pinned_scores, np.diff(np.sort(np.append(ends, splits)), prepend=0)


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the highest-scoring labels for concatenated texts, subtracting `penalty` per switch.

    Decoding is vectorized across all texts and the independent segments of long ones, one word per
    step. Ties keep the current language, or otherwise go to the lowest language index.
    """
    scores, lengths = _split_at_anchors(scores, lengths, penalty)
    starts = np.cumsum(lengths) - lengths
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    step_order = starts[longest_first].take(
        concat_ranges(np.zeros_like(active_counts), active_counts)
    )
    step_order += np.repeat(np.arange(len(active_counts)), active_counts)
    path_scores = scores.take(step_order, axis=1)
    offset = 0
    for prev_count, count in zip(active_counts.tolist(), active_counts[1:].tolist()):
        prev_scores = path_scores[:, offset : offset + count]
        offset = offset + prev_count
        path_scores[:, offset : offset + count] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    best_labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= path_scores.max(axis=0) - penalty
    positions = np.arange(len(best_labels))
    for prev_count, count in zip(
        active_counts[-2::-1].tolist(), active_counts[:0:-1].tolist()
    ):
        next_labels = best_labels[offset : offset + count]
        offset = offset - prev_count
        np.copyto(
            best_labels[offset : offset + count],
            next_labels,
            where=keeps_label[next_labels, positions[offset : offset + count]],
        )
    labels = np.empty_like(best_labels)
    labels[step_order] = best_labels
    return labels


def _label_batch(
    texts: list[str], model: LanguageModel, penalty: float
) -> dict[str, pa.Array]:
    words = _extract_words(texts)
    language_names = pa.array([*model.languages, UNDETERMINED])
    text_labels = np.full(len(texts), len(model.languages))
    confidence = np.zeros(len(texts))
    text_indices = labels = span_first_words = span_last_words = np.zeros(0, np.intp)
    if model.languages and len(words.starts):
        scores = model.word_scores(words)
        labels = viterbi(scores, words.per_text, penalty)
        text_indices = np.repeat(np.arange(len(texts)), words.per_text)
        has_words = words.per_text > 0
        text_label_keys = text_indices * len(scores) + labels
        span_first_words = np.flatnonzero(np.diff(text_label_keys, prepend=-1))
        span_last_words = np.append(span_first_words[1:], len(text_label_keys)) - 1
        votes = np.bincount(text_label_keys, minlength=len(texts) * len(scores))
        votes = votes.reshape(len(texts), -1)[has_words]
        text_labels[has_words] = votes.argmax(axis=1)
        text_first_words = (np.cumsum(words.per_text) - words.per_text)[has_words]
        log_odds = np.add.reduceat(
            scores * (labels == text_labels[text_indices]), text_first_words, axis=1
        )
        odds = np.exp(log_odds - log_odds.max(axis=0), dtype=float)
        posterior = odds[text_labels[has_words], np.arange(len(votes))] / odds.sum(
            axis=0
        )
        confidence[has_words] = posterior * votes.max(axis=1) / votes.sum(axis=1)
    text_offsets = words.text_starts[text_indices[span_first_words]]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[span_first_words] - text_offsets,
            words.ends[span_last_words] - text_offsets,
            language_names.take(labels[span_first_words]),
        ],
        ["start", "end", "language"],
    )
    return {
        "language": language_names.take(text_labels),
        "score": pa.array(confidence),
        "spans": list_array(
            np.bincount(text_indices[span_first_words], minlength=len(texts)), spans
        ),
    }


def label_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key, `language`, `score` and `spans` for each input row, including duplicates.

    Each span has a `start`, an exclusive `end` (in code points) and a `language`. A text's language
    is the one with the most words, with ties broken by name. The score is that language's fraction
    of the words times its posterior probability given those words. Null texts and texts without
    letters are labelled `und` with score 0 and no spans, as is every text if the model is empty.
    Texts are not truncated, and no shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts_df = docs.select(col(key).alias("key"), null_to_empty(text).alias("text"))

    def label_partition(batches: Batches) -> Batches:
        # Sort by length so that texts of similar length are decoded in the same Viterbi pass.
        sorted_batches = (
            b.take(pc.sort_indices(pc.binary_length(b["text"]))) for b in batches
        )
        for chunk in slice_batches(sorted_batches, "text", _SLICE_BYTES):
            predictions = _label_batch(
                chunk["text"].to_pylist(), broadcast_model.value, switch_penalty
            )
            yield pa.record_batch({"key": chunk["key"]} | predictions)

    spans_type = "array<struct<start: long, end: long, language: string>>"
    schema = f"key {texts_df.dtypes[0][1]}, language string, score double, spans {spans_type}"
    return map_batches(texts_df, label_partition, schema).withColumnRenamed("key", key)
