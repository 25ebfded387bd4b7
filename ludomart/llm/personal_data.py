"""Detect personal data (PII) with regex recognisers and bootstrapped context patterns.

Recognisers find seed matches, and the tokens preceding them become context patterns. Patterns and
identifiers are scored iteratively over their co-occurrence graph, and trusted patterns discover
identifiers in formats that no recogniser covers (based on Agichtein and Gravano, "Snowball", 2000).
Implemented entirely in Spark SQL.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    desc,
    encode,
    exists,
    exp,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log1p,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from ludomart.llm.columns import bind_once, null_to_empty, running_totals
from ludomart.llm.lookups import broadcast_if_small
from ludomart.session import materialize, release_materialized

CONTEXT_WIDTHS = (1, 2, 3)
BROADCAST_PATTERNS = 1_000_000

# Context tokens are words and the separators that introduce a value.
_CONTEXT_TOKEN_PATTERN = r"[\p{L}\p{N}]++|[:=#]"
_LEADING_NON_TOKEN_PATTERN = r"^[^\p{L}\p{N}:=#]*+"
_SEPARATOR_TOKENS = (":", "=", "#")
_CONTEXT_CHARS = 200


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return length(_extract_digits(match)).between(16, 19) & passes_luhn


@dataclass(frozen=True)
class Recogniser:
    """A regex detector that finds leftmost, non-overlapping matches, filtered by `accept`.

    Texts that do not contain `hint` are skipped. If `conclusive` is false, matches only seed
    pattern learning and are not reported unless a trusted pattern confirms them.
    """

    kind: str | None
    pattern: str
    hint: str = ""
    accept: Callable[[Column], Column] = lambda match: lit(True)
    conclusive: bool = True


# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        accept=lambda match: match.rlike(
            rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"
        ),
    ),
    Recogniser("card", r"[0-9](?:[\x20-]?[0-9])++", accept=_is_card_number),
    Recogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="+",
        accept=lambda match: length(_extract_digits(match)).between(8, 15),
    ),
    Recogniser(
        "secret",
        r"(?<![A-Za-z0-9])[0-9a-f]{16,}+(?![A-Za-z0-9])",
        accept=lambda match: match.rlike("[0-9]") & match.rlike("[a-f]"),
        conclusive=False,
    ),
)

# Candidate identifiers for pattern-based discovery: a run of letters, digits and joining
# punctuation that contains a digit or "@", plus any trailing digit groups. Dates are excluded.
_DATE_PATTERN = r"^(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})$"
_IDENTIFIER_RECOGNISER = Recogniser(
    None,
    r"(?<![\w.@+/-])(?=[A-Za-z_.+/-]*+[0-9@])[\w.@+/-]*[A-Za-z0-9](?:(?<=[0-9]) [0-9]{2,}+\b)*+",
    accept=lambda match: (length(match) >= 6) & ~match.rlike(_DATE_PATTERN),
    conclusive=False,
)


@dataclass(frozen=True)
class BootstrapSettings:
    """The minimum `confidence` and `support` required to trust a pattern.

    Support is the number of known identifiers that follow the pattern. Confidence is their share
    of everything that follows it in the corpus. Each identifier counts once regardless of
    duplicates, while every occurrence of an ordinary word in that position lowers the confidence.
    """

    confidence: float = 0.5
    support: int = 3


def _tokenize_context(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_CONTEXT_TOKEN_PATTERN), 0)


def _context_patterns(gap: Column) -> Column:
    """Return the 1-, 2- and 3-grams preceding a match, keeping those that start with a word."""

    def trailing_ngrams(tokens: Column) -> Column:
        ngrams = array(*(F.slice(tokens, -width, width) for width in CONTEXT_WIDTHS))
        return F.filter(ngrams, lambda ngram: ~get(ngram, 0).isin(*_SEPARATOR_TOKENS))

    return bind_once(
        _tokenize_context(right(gap, lit(_CONTEXT_CHARS))), trailing_ngrams
    )


def _padding_length(gap: Column) -> Column:
    """Count the characters between a match and the preceding token."""
    reversed_gap = reverse(right(gap, lit(_CONTEXT_CHARS)))
    return length(regexp_extract(reversed_gap, _LEADING_NON_TOKEN_PATTERN, 0))


def _find_matches(text: Column, recogniser: Recogniser) -> Column:
    """Return the accepted matches with their offsets and context patterns, or null if none.

    Splitting on the regex gives the gaps between matches, and offsets are the cumulative lengths
    of gaps and matches. A match's `slot` is the offset at which its context ends.
    """

    def locate_matches(parts: Column) -> Column:
        matches, gaps = parts["found"], parts["gaps"]

        def build_mention(end: Column, i: Column) -> Column:
            fields = {
                "slot": end - length(matches[i]) - _padding_length(gaps[i]),
                "kind": lit(recogniser.kind).cast("string"),
                "conclusive": lit(recogniser.conclusive),
                "start": end - length(matches[i]),
                "end": end,
                "instance": xxhash64(matches[i]),
                "patterns": _context_patterns(gaps[i]),
            }
            mention = struct(*(value.alias(name) for name, value in fields.items()))
            return when(recogniser.accept(matches[i]), mention)

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return array_compact(transform(running_totals(segment_lengths), build_mention))

    def locate_if_any_accepted(matches: Column) -> Column:
        parts = struct(
            matches.alias("found"), split(text, recogniser.pattern).alias("gaps")
        )
        return when(
            exists(matches, lambda match: recogniser.accept(match)),
            bind_once(parts, locate_matches),
        )

    matches = regexp_extract_all(text, lit(recogniser.pattern), 0)
    return when(
        text.contains(recogniser.hint), bind_once(matches, locate_if_any_accepted)
    )


def _flag_counted_mentions(mentions: Column) -> Column:
    """Flag one mention per slot as `counted`, preferring conclusive seeds, then other seeds.

    Other mentions in the slot keep their patterns, so they can still be confirmed, unless they are
    contained in a conclusive match.
    """

    def with_sort_key(mention: Column) -> Column:
        sort_key = (mention["slot"], ~mention["conclusive"], mention["kind"].isNull())
        return struct(*sort_key, mention["start"], mention.alias("mention"))

    def flag_first_per_slot(sorted_mentions: Column) -> Column:
        def flag_mention(mention: Column, i: Column) -> Column:
            previous = get(sorted_mentions, i - 1)
            is_same_slot = previous["slot"].eqNullSafe(mention["slot"])
            is_contained = (
                is_same_slot
                & previous["conclusive"]
                & (mention["end"] <= previous["end"])
            )
            patterns = when(is_contained, array()).otherwise(mention["patterns"])
            return mention.withField("patterns", patterns).withField(
                "counted", ~is_same_slot
            )

        return transform(sorted_mentions, flag_mention)

    return bind_once(
        sort_array(transform(mentions, with_sort_key))["mention"], flag_first_per_slot
    )


def find_mentions(
    texts: DataFrame, recognisers: Sequence[Recogniser] = RECOGNISERS
) -> DataFrame:
    """Extract seeds and candidate identifiers (null `kind`) from (`key`, `text`) rows.

    Texts without a digit or "@" cannot contain either and are skipped. `instance` is a hash of the
    matched value, so raw values are never written to intermediate tables. `digest` is a hash of
    the full text.
    """
    text = col("text")
    match_arrays = array(
        *(
            _find_matches(text, recogniser)
            for recogniser in (*recognisers, _IDENTIFIER_RECOGNISER)
        )
    )
    mentions = inline(_flag_counted_mentions(flatten(array_compact(match_arrays))))
    candidate_texts = texts.where(text.rlike("[0-9@]")).withColumn(
        "digest", xxhash64(text)
    )
    return candidate_texts.select("key", "digest", mentions)


def _count_pattern_occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the occurrences of each `pattern` across all texts, regardless of what follows it.

    Up to `BROADCAST_PATTERNS` patterns are broadcast. Above that limit, contexts are aggregated
    first and matched with a shuffle join. Both paths give the same result.
    """

    def sliding_windows(tokens: Column) -> Column:
        return arrays_zip(
            *(F.slice(tokens, start, size(tokens)) for start in CONTEXT_WIDTHS)
        )

    windows = texts.select(
        inline(bind_once(_tokenize_context(col("text")), sliding_windows))
    )
    tokens = [windows[name] for name in windows.columns]
    ngram_hashes = [
        when(tokens[n - 1].isNotNull(), xxhash64(*tokens[:n])) for n in CONTEXT_WIDTHS
    ]
    contexts = windows.select(explode(array(*ngram_hashes)).alias("pattern"))
    pattern_keys = patterns.select("pattern")
    use_count = F.count("*").alias("uses")
    if pattern_keys.count() <= BROADCAST_PATTERNS:
        matched_contexts = contexts.join(
            broadcast(pattern_keys), "pattern", "left_semi"
        )
        return matched_contexts.groupBy("pattern").agg(use_count)
    return (
        contexts.groupBy("pattern")
        .agg(use_count)
        .join(pattern_keys, "pattern", "left_semi")
    )


def _select_trusted_patterns(
    edges: DataFrame, known_instances: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    votes = (
        edges.where("count > 0")
        .join(known_instances, "instance")
        .groupBy("pattern", "context", "fillers", "kind")
        .agg(F.sum("confidence").alias("votes"), F.count("*").alias("support"))
    )
    scored = votes.groupBy("pattern", "context", "fillers").agg(
        F.max(struct("votes", "kind"))["kind"].alias("kind"),
        (F.sum("votes") / (col("fillers") + 1)).cast("double").alias("confidence"),
        F.sum("support").alias("support"),
    )
    supported = scored.where(col("support") >= settings.support)
    return supported.where(col("confidence") >= settings.confidence).drop("fillers")


def _to_exact_decimal(number: Column) -> Column:
    """Cast to decimal so that sums are order-independent and task retries are deterministic."""
    return number.cast("decimal(18, 12)")


def _score_instances(edges: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Score each identifier as the noisy-OR of the confidences of its trusted patterns."""
    return (
        edges.select("pattern", "instance")
        .join(trusted_patterns, "pattern")
        .groupBy("instance")
        .agg(
            F.max(struct("confidence", "kind"))["kind"].alias("kind"),
            _to_exact_decimal(
                1 - exp(F.sum(_to_exact_decimal(log1p(-col("confidence")))))
            ).alias("confidence"),
        )
    )


def bootstrap_patterns(
    texts: DataFrame,
    mentions: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the instances they confirm, with `kind` and `confidence`.

    Each iteration scores patterns from the known instances, then instances from the trusted
    patterns. The loop stops when an iteration adds no pattern. Convergence is guaranteed because
    the trusted set only grows and the number of patterns is finite.
    """
    contexts = mentions.select(
        "instance", "counted", explode("patterns").alias("tokens")
    )
    pattern = xxhash64("tokens").alias("pattern")
    context = array_join("tokens", " ")
    count = count_if("counted").alias("count")
    pairs = materialize(
        contexts.groupBy(pattern, context.alias("context"), "instance").agg(count)
    )
    candidates = materialize(
        pairs.where("count > 0")
        .groupBy("pattern")
        .agg(F.count("*").alias("instances"), F.sum("count").alias("mentions"))
        .where(col("instances") >= settings.support)
    )
    non_identifier_uses = greatest(col("uses") - col("mentions"), lit(0))
    pattern_stats = candidates.join(
        _count_pattern_occurrences(texts, candidates), "pattern"
    )
    pattern_stats = pattern_stats.withColumn(
        "fillers", col("instances") + non_identifier_uses
    )
    viable_patterns = pattern_stats.where(
        col("instances") / (col("fillers") + 1) >= settings.confidence
    )
    edges = materialize(
        pairs.join(materialize(viable_patterns.select("pattern", "fillers")), "pattern")
    )

    seeds = (
        mentions.where("kind IS NOT NULL")
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"))
    )
    seeds = materialize(seeds.withColumn("confidence", _to_exact_decimal(lit(1))))
    known_instances, prev_pattern_count = seeds, 0
    while True:
        trusted_patterns = materialize(
            _select_trusted_patterns(edges, known_instances, settings)
        )
        scored_instances = materialize(_score_instances(edges, trusted_patterns))
        if known_instances is not seeds:
            release_materialized(known_instances)
        if (pattern_count := trusted_patterns.count()) == prev_pattern_count:
            return trusted_patterns, scored_instances
        known_instances = materialize(
            seeds.unionByName(scored_instances.join(seeds, "instance", "left_anti"))
        )
        prev_pattern_count = pattern_count
        release_materialized(trusted_patterns)
        release_materialized(scored_instances)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    settings: BootstrapSettings = BootstrapSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Detect personal data and return one row per span.

    The output columns are the key, `digest`, `kind`, `start`, `end`, `discovered` and `confidence`.
    Offsets are zero-based code points, and `end` is exclusive. All conclusive matches are reported,
    even when different kinds overlap. Every occurrence of a discovered identifier is reported
    unless it overlaps a conclusive match.

    Null and empty texts have no spans, and long texts are not truncated. Texts that share a key
    (including a null key) are distinguished by `digest`, which also spreads hot keys across tasks.
    Spans from duplicate rows are deduplicated.
    """
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    mentions = materialize(find_mentions(texts, recognisers))
    _, scored_instances = bootstrap_patterns(texts, mentions, settings)
    columns = (
        "key",
        "digest",
        "kind",
        "start",
        "end",
        (~col("conclusive")).alias("discovered"),
    )
    conclusive_spans = mentions.where("conclusive").select(
        *columns, lit(1.0).alias("confidence")
    )
    identifiers = (
        mentions.where("kind IS NULL").drop("kind").join(scored_instances, "instance")
    )
    spans = conclusive_spans.union(
        identifiers.select(*columns, col("confidence").cast("double"))
    )

    def conclusive_offset(column: str) -> Column:
        return when(~col("discovered"), col(column))

    doc_window = Window.partitionBy("key", "digest")
    max_prev_end = F.max(conclusive_offset("end")).over(doc_window.orderBy("start"))
    next_start = F.min(conclusive_offset("start")).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (max_prev_end > col("start")) | (next_start < col("end"))
    return (
        spans.distinct()
        .withColumn("redundant", col("discovered") & coalesce(overlaps, lit(False)))
        .where("NOT redundant")
        .drop("redundant")
        .withColumnRenamed("key", key)
    )


def with_spans(
    docs: DataFrame,
    spans: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each row's `carried` columns as a `row` struct, with its `spans` sorted by offset.

    A span's `after` field is the maximum end offset of the preceding spans. Rows whose text has
    changed since detection get an empty array.
    """
    span_window = Window.partitionBy(key, "digest").orderBy("start", "end", "kind")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "end", "kind", "discovered", "after")
    spans_by_doc = (
        spans.withColumn("after", coalesce(max_prev_end, lit(0)))
        .groupBy(col(key).alias("owner"), col("digest").alias("found_in"))
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    rows = docs.select(struct(*carried), key, xxhash64(text)).toDF(
        "row", "key", "digest"
    )
    joined = rows.join(
        broadcast_if_small(spans_by_doc),
        expr("key <=> owner AND digest = found_in"),
        "left",
    )
    return joined.select("row", coalesce("spans", array()).alias("spans"))


def _replace_with_placeholders(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing as UTF-32 to avoid a UTF-8 scan for each offset."""

    def rewrite_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), chunk), "UTF-32")

        def replace_span(span: Column) -> Column:
            prefix = slice_text(span["after"], span["start"])
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(span["start"] >= span["after"], concat(prefix, placeholder))

        suffix = slice_text(array_max(spans["end"]), length(text))
        return concat(array_join(transform(spans, replace_span), ""), suffix)

    return when(
        size(spans) > 0, bind_once(encode(text, "UTF-32"), rewrite_text)
    ).otherwise(text)


def redact(
    docs: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Replace each span with a placeholder such as `[EMAIL]`, preserving all rows and other text.

    `spans` must have been detected in exactly these texts. Overlapping spans are merged into the
    first span's placeholder. Null texts stay null, and runtime is linear in the text length.
    """
    redacted_text = _replace_with_placeholders(col("row")[text], col("spans"))
    columns = [
        (redacted_text if name == text else col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return with_spans(docs, spans, key, text).select(*columns)
