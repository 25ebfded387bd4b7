"""Exact similarity joins that avoid all-pairs comparison.

Items with identical values are grouped first, so duplicates are searched only once. Two groups
become a candidate pair only if they share a signature, which every true match is guaranteed to do.
Candidates are then verified and expanded into item pairs.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    log,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from ludomart.operators.joins import join_in_blocks
from ludomart.operators.shaping import union_all
from ludomart.session import materialize

# Pairs of sets up to this size use prefix signatures built from `SIGNATURE_TOKENS` of their rarest
# tokens; longer sets use partition signatures.
MAX_SHORT_SET_SIZE = 25
SIGNATURE_TOKENS = 4
# A signature shared by more than this many sets is extended by one token.
CROWDED_SIGNATURE = 16
# Long sets are partitioned according to their size class; this is the ratio between classes.
SIZE_CLASS_RATIO = 1.1

# Longer texts get wider gaps rather than more of them, which keeps the cost linear in length.
GAPS_PER_TEXT = 256

# Group matches are expanded in blocks of about this many items per side.
ITEMS_PER_BLOCK = 500


def _group_identical_values(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group items by `value`; return the members (`group`, `item`) and the groups with `copies`."""
    digest = unhex(md5(to_json(struct("value"))))
    members = materialize(items.withColumn("group", digest))
    groups = members.groupBy("group", "value").agg(count("*").alias("copies"))
    return members.drop("value"), materialize(groups)


def _expand_group_matches(
    matches: DataFrame, members: DataFrame, groups: DataFrame
) -> DataFrame:
    """Expand group matches, including self-matches, into item pairs with `item_a` < `item_b`.

    Large groups are hashed into salt buckets and the work is partitioned by bucket pair, so their
    output is spread across many tasks.
    """

    def get_bucket_count(count_column: str) -> Column:
        return ceil(col(count_column) / ITEMS_PER_BLOCK)

    salted_members = members.join(groups, "group").select(
        "group", pmod(xxhash64("item"), get_bucket_count("copies")), "item"
    )
    block_key = ["group_a", "lane_a", "group_b", "lane_b"]
    for side in "ab":
        all_salts = explode(sequence(lit(0), get_bucket_count(f"copies_{side}") - 1))
        matches = matches.withColumn(f"lane_{side}", all_salts)
    num_partitions = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = matches.repartition(num_partitions, *block_key)
    for side in "ab":
        join_key = [f"group_{side}", f"lane_{side}"]
        pairs = pairs.join(salted_members.toDF(*join_key, f"item_{side}"), join_key)
    ordered_items = {
        "item_a": least("item_a", "item_b"),
        "item_b": greatest("item_a", "item_b"),
    }
    return (
        pairs.where(
            (col("group_a") != col("group_b")) | (col("item_a") < col("item_b"))
        )
        .withColumns(ordered_items)
        .drop(*block_key, "copies_a", "copies_b")
    )


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, groups: DataFrame
) -> DataFrame:
    """Pair groups that share a `signature`, and pair each multi-item group with itself."""
    left, right = (side.select("signature", "group") for side in (left, right))
    signature_matches = join_in_blocks(
        left.toDF("signature", "other"), right, "signature"
    )
    signature_matches = signature_matches.where("group != other")
    self_pairs = groups.where(col("copies") > 1).select("group", "group")
    pairs = signature_matches.select(
        least("group", "other"), greatest("group", "other")
    ).union(self_pairs)
    pairs = pairs.toDF("group_a", "group_b").distinct()
    for side in "ab":
        suffixed_groups = groups.toDF(
            *(f"{column}_{side}" for column in groups.columns)
        )
        pairs = pairs.join(suffixed_groups, f"group_{side}")
    return pairs


def _multiply_by_fraction(size: Column, factor: Fraction) -> Column:
    return size * factor.numerator / factor.denominator


def _sort_tokens_by_frequency(groups: DataFrame) -> DataFrame:
    """Convert each set to an array of token hashes, sorted by global frequency, rarest first."""
    tokens = groups.select("group", explode("value").alias("token"))
    token_counts = materialize(tokens.groupBy("token").count())
    sort_key = struct("count", xxhash64("token").alias("hash"))
    return (
        tokens.join(token_counts, "token")
        .groupBy("group")
        .agg(sort_array(collect_list(sort_key))["hash"].alias("tokens"))
        .withColumn("size", F.size("tokens"))
    )


def _build_prefix_signatures(
    groups: DataFrame, threshold: Fraction, min_length: int
) -> DataFrame:
    """Build prefix-filter signatures for pairs of short sets (smaller `left`, larger `right`).

    If a set can have at most d tokens that its partner lacks, their first `min_length` shared
    tokens lie within its first d + `min_length` tokens. Each set emits these token combinations
    for every possible partner size, because knowing both sizes keeps d small. The same holds for
    any greater length, so a frequent signature is extended, in every set that has it, until few
    sets share it. This keeps candidates rare even when every individual token is common.
    """
    size = col("size")
    partner_size = col("partner_size")
    min_partner_size = ceil(_multiply_by_fraction(size, threshold))
    max_partner_size = floor(_multiply_by_fraction(size, 1 / threshold))
    min_overlap = ceil(
        _multiply_by_fraction(size + partner_size, threshold / (1 + threshold))
    ).cast("int")
    size_pair_hash = xxhash64(size + partner_size, F.abs(size - partner_size))
    prefixes = (
        materialize(
            _sort_tokens_by_frequency(
                groups.where(F.size("value") <= MAX_SHORT_SET_SIZE)
            )
        )
        .withColumn(
            "partner_size", explode(sequence(min_partner_size, max_partner_size))
        )
        .where((partner_size <= MAX_SHORT_SET_SIZE) & (min_overlap >= min_length))
        .withColumns(
            {"signature": size_pair_hash, "spare": size - min_overlap, "at": lit(0)}
        )
    )
    side_flags = {"left": size <= partner_size, "right": size >= partner_size}
    prefixes = prefixes.withColumns(side_flags | {"overlap": min_overlap})
    signature_dfs = []
    for length in range(1, MAX_SHORT_SET_SIZE + 1):
        next_positions = sequence(col("at") + 1, col("spare") + length)
        prefixes = prefixes.withColumn("at", explode(next_positions)).withColumn(
            "signature", xxhash64("signature", element_at("tokens", col("at")))
        )
        if length < min_length:
            continue
        signature_counts = (
            prefixes.where(col("overlap") > length).groupBy("signature").count()
        )
        frequent_signatures = materialize(
            signature_counts.where(col("count") > CROWDED_SIGNATURE).drop("count")
        )
        signature_dfs.append(
            prefixes.join(frequent_signatures, "signature", "left_anti")
        )
        if frequent_signatures.isEmpty():
            break
        prefixes = materialize(
            prefixes.join(frequent_signatures, "signature", "left_semi")
        )
    return union_all(
        df.select("group", "signature", *side_flags) for df in signature_dfs
    )


def _build_partition_signatures(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Build signatures for pairs with a long set, which would have too many prefix combinations.

    Tokens are hashed into more than d / 2 parts, where d is the most tokens two matching sets can
    differ by, so in some part they differ by at most one token (Deng, Li, Wen and Feng, "An
    efficient partition based method for exact set similarity joins", 2015). `left` signatures hash
    a whole part; `right` signatures hash a part with at most one token removed. The size class of
    the larger set determines the number of parts.
    """
    size = F.size("value")
    num_parts = col("parts")
    token = col("token")
    max_partner_size = floor(_multiply_by_fraction(size, 1 / threshold))
    larger_size_bounds = [greatest(size, lit(MAX_SHORT_SET_SIZE + 1)), max_partner_size]
    size_class_bounds = [
        ceil(log(SIZE_CLASS_RATIO, bound)) for bound in larger_size_bounds
    ]
    size_limit = ceil(F.pow(SIZE_CLASS_RATIO, "size_class"))
    sets = (
        groups.where(max_partner_size > MAX_SHORT_SET_SIZE)
        .withColumn("size_class", explode(sequence(*size_class_bounds)))
        .withColumn(
            "parts",
            floor(_multiply_by_fraction(size_limit, (1 - threshold) / (1 + threshold)))
            + 1,
        )
    )
    key = ["group", "size_class"]
    tokens = sets.withColumn("token", explode("value")).select(
        *key,
        pmod(xxhash64(token), num_parts).alias("part"),
        xxhash64(token).alias("token"),
    )
    sentinel_tokens = sets.select(
        *key, explode(sequence(lit(0), num_parts - 1)), lit(0)
    )
    leave_one_out_hash = (
        bit_xor(token).over(Window.partitionBy(*key, "part")).bitwiseXOR(token)
    )
    return tokens.union(sentinel_tokens).select(
        "group",
        xxhash64("size_class", "part", leave_one_out_hash).alias("signature"),
        (token == 0).alias("left"),
        lit(True).alias("right"),
    )


def find_similar_sets(
    items: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of items whose sets have a Jaccard similarity of at least `threshold`.

    `items` has a unique `item` and a `value` array of distinct non-null tokens; arrays shorter
    than `min_size` are ignored. Returns `item_a`, `item_b`, `shared` and `jaccard`.
    """
    if not 0 < threshold <= 1 or min_size < 1:
        raise ValueError("The threshold must be in (0, 1] and min_size at least 1")
    eligible_items = items.where(F.size("value") >= min_size)
    members, groups = _group_identical_values(
        eligible_items.select("item", sort_array("value").alias("value"))
    )
    min_length = min(SIGNATURE_TOKENS, math.ceil(min_size * threshold))
    signatures = materialize(
        _build_prefix_signatures(groups, threshold, min_length).union(
            _build_partition_signatures(groups, threshold)
        )
    )
    union_size = F.size("value_a") + F.size("value_b") - col("shared")
    matches = (
        _generate_candidate_pairs(
            signatures.where(col("left")), signatures.where(col("right")), groups
        )
        .withColumn("shared", F.size(array_intersect("value_a", "value_b")))
        .where(col("shared") >= _multiply_by_fraction(union_size, threshold))
        .withColumn("jaccard", col("shared") / union_size)
        .drop("value_a", "value_b")
    )
    return _expand_group_matches(matches, members, groups).select(
        "item_a", "item_b", "shared", "jaccard"
    )


def find_pairs_within_one_edit(items: DataFrame) -> DataFrame:
    """Find all pairs of items whose texts have a Levenshtein distance of at most one code point.

    `items` has a unique `item` and a non-null string `value`. Returns `item_a`, `item_b` and
    `distance`. Two texts are within one edit if and only if they agree before and after a gap that
    covers one character of the first and at most one of the second. Texts that only share a prefix
    therefore never become candidates, and nearly every candidate is a match.
    """
    members, groups = _group_identical_values(items.select("item", "value"))
    text, gap_start = col("value"), col("at")

    def build_gap_signatures(length_offset: int) -> DataFrame:
        length = F.length(text) + length_offset
        gap_width = ceil(length / GAPS_PER_TEXT).cast("int")
        gap_positions = explode(sequence(lit(0), length - 1, gap_width))
        signature = xxhash64(
            length,
            gap_start,
            F.left(text, gap_start),
            F.right(text, length - gap_start - gap_width),
        )
        gaps_df = groups.where(length > 0).withColumn("at", gap_positions)
        return gaps_df.select("group", signature.alias("signature"))

    matches = (
        _generate_candidate_pairs(
            build_gap_signatures(0),
            build_gap_signatures(0).union(build_gap_signatures(1)),
            groups,
        )
        .withColumn("distance", levenshtein("value_a", "value_b", 1))
        .where(col("distance") >= 0)
        .drop("value_a", "value_b")
    )
    return _expand_group_matches(matches, members, groups).select(
        "item_a", "item_b", "distance"
    )
