"""Compute text quality metrics once and record rule failures as a bitmask for later filtering.

`build_quality_ledger` is the only step that reads the text, and it needs no shuffle or Python UDF.
Once its output is persisted, evaluating a new policy or an ablation scans one integer column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    col,
    expr,
    flatten,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ludomart.llm.columns import WORD_PATTERN, bind_once, null_to_empty

SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure predicate over the text metrics, and the bit that records the failure.

    Assign a new bit whenever a rule's meaning changes, since persisted ledgers still use the old one.
    """

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


TOO_SHORT = QualityRule(0, "too_short", "n_words < 50")
REPETITIVE = QualityRule(1, "repetitive", "100 * n_repeat_words > 50 * n_words")
SYMBOL_HEAVY = QualityRule(2, "symbol_heavy", "100 * n_symbols > 25 * n_words")
DUPLICATE_LINES = QualityRule(3, "duplicate_lines", "100 * n_dup_lines > 50 * n_lines")
EXCESSIVE_CAPS = QualityRule(4, "shouting", "100 * n_capitals > 60 * n_letters")
FEW_LETTERS = QualityRule(5, "few_letters", "100 * n_letters < 50 * word_chars")
ODD_WORD_LENGTH = QualityRule(
    6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
)
SOME_REPEATS = QualityRule(7, "some_repeats", "100 * n_repeat_words > 30 * n_words")
SOME_SYMBOLS = QualityRule(8, "some_symbols", "100 * n_symbols > 10 * n_words")
SOME_DUPLICATE_LINES = QualityRule(
    9, "some_duplicate_lines", "100 * n_dup_lines > 35 * n_lines"
)

_FATAL_RULES = (
    TOO_SHORT,
    REPETITIVE,
    SYMBOL_HEAVY,
    DUPLICATE_LINES,
    EXCESSIVE_CAPS,
    FEW_LETTERS,
)
_WARNING_RULES = (ODD_WORD_LENGTH, SOME_REPEATS, SOME_SYMBOLS, SOME_DUPLICATE_LINES)
RULES = _FATAL_RULES + _WARNING_RULES


@dataclass(frozen=True)
class QualityPolicy:
    """Keep a text that fails no `fatal` rule and at most `tolerated` of the `warnings`."""

    version: int
    fatal: tuple[QualityRule, ...]
    warnings: tuple[QualityRule, ...] = ()
    tolerated: int = 0

    def keeps(self, bitmask: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""

        def count_failures(rules: Sequence[QualityRule]) -> Column:
            return bit_count(bitmask.bitwiseAND(sum({rule.mask for rule in rules})))

        return (count_failures(self.fatal) == 0) & (
            count_failures(self.warnings) <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=(TOO_SHORT, REPETITIVE))
CURRENT_POLICY = QualityPolicy(
    2, fatal=_FATAL_RULES, warnings=_WARNING_RULES, tolerated=1
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. N-grams are compared by 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        ngram = [words[start + offset] for offset in range(REPEAT_WINDOW)]
        return struct(xxhash64(*ngram).alias("hash"), start.alias("at"))

    def keep_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram["hash"] == get(sorted_ngrams, i - 1)["hash"])
            | (ngram["hash"] == get(sorted_ngrams, i + 1)["hash"]),
        )

    def word_positions(ngram: Column) -> Column:
        return array(*(ngram["at"] + offset for offset in range(REPEAT_WINDOW)))

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_ngram)
    repeated_positions = flatten(
        transform(bind_once(sort_array(ngrams), keep_duplicates), word_positions)
    )
    return when(
        size(words) > REPEAT_WINDOW, size(array_distinct(repeated_positions))
    ).otherwise(0)


def _compute_text_metrics(text: Column) -> Column:
    """Compute all metrics in one generator expression so filters cannot inline and recompute them."""

    def build_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        length = parts["length"]

        def length_without(pattern: str) -> Column:
            return F.length(regexp_replace(text, pattern, ""))

        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": length - length_without(SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(words, _count_repeated_words),
            "n_lines": size(lines),
            "n_letters": length_without(r"[^\p{L}\p{M}]+"),
            "n_capitals": length - length_without(r"\p{Lu}+"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.length(text).alias("length"),
    )
    return inline(transform(array(parts), build_metrics))


def failure_bits(rules: Sequence[QualityRule] = RULES) -> Column:
    """Build the bitmask of failed rules from the metric columns. Can also rescore a stored ledger."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    flags = (when(expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules)
    return reduce(lambda acc, flag: acc.bitwiseOR(flag), flags, lit(0).cast("long"))


def build_quality_ledger(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key, text metrics and `failure_bits` for every input row, including duplicates.

    `word_chars` counts the code points in words, `n_dup_lines` counts lines that contain a word and
    duplicate an earlier line, and `n_repeat_words` counts words in trigrams that occur at least
    twice. A null text is treated as empty: all its metrics are 0 and it fails `TOO_SHORT`. Texts
    are never truncated, and each is processed in O(n log n) time.
    """
    metrics = docs.select(key, _compute_text_metrics(null_to_empty(text)))
    return metrics.withColumn("failure_bits", failure_bits(rules))


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag and its `policy_version` to a ledger."""
    is_kept = policy.keeps(col("failure_bits"))
    return ledger.withColumns({"kept": is_kept, "policy_version": lit(policy.version)})


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY, text: str = "text"
) -> DataFrame:
    """Return the rows that pass a policy, unchanged. The full row struct serves as the ledger key."""
    rows = docs.select(struct("*").alias("row"), col(text).alias("text"))
    ledger = build_quality_ledger(rows, policy.fatal + policy.warnings, key="row")
    return apply_policy(ledger, policy).where("kept").select("row.*")


def compute_rule_ablations(
    ledger: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. An empty ledger yields no rows.

    `failing` counts the documents that fail the rule. `regained` and `regained_words` count the
    additional documents and words that would be kept without it. `always_with` holds the bits set
    in every failing document, which reveals redundant rules. The ledger is pre-aggregated to one
    row per distinct bitmask.
    """
    bitmask = col("failure_bits")
    aggregations = F.count("*").alias("docs"), F.sum("n_words").alias("words")
    totals_by_bitmask = ledger.groupBy(bitmask).agg(*aggregations)
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            (bitmask.bitwiseAND(rule.mask) != 0).alias("fails"),
            (
                policy.keeps(bitmask.bitwiseAND(~rule.mask)) & ~policy.keeps(bitmask)
            ).alias("returns"),
        )
        for policy in policies
        for rule in rules
    ]

    def sum_if(column: str, condition: str) -> Column:
        return F.sum(when(col(condition), col(column)).otherwise(0))

    return (
        totals_by_bitmask.select("*", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", "fails").alias("failing"),
            sum_if("docs", "returns").alias("regained"),
            sum_if("words", "returns").alias("regained_words"),
            bit_and(when(col("fails"), bitmask)).alias("always_with"),
        )
    )
