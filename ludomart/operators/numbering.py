"""Consecutive row numbers for arbitrarily large tables."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
)

from ludomart.session import checkpoint, materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33

# Keys are recorded in a bitmap with 64 bits per word and 64 words per page.
_WORD_BITS, _PAGE_BITS = 6, 12
# Size limits for the broadcast bitmap: about 100 MB, holding up to 500 million keys.
MOST_WORDS, MOST_PAGES = 8_000_000, 250_000


def _number_with_bitmap(
    rows: DataFrame, key: str, name: str, start: int
) -> tuple[DataFrame, int] | None:
    """Number each row by counting the smaller keys in a broadcast bitmap of all keys.

    Returns the numbered rows and their count, or None if a key is null or duplicated, or if the
    keys are too sparse to fit the bitmap size limits.
    """
    page_index = shiftright(key, _PAGE_BITS).alias("_page")
    word_index = shiftright(col(key).bitwiseAND(2**_PAGE_BITS - 1), _WORD_BITS).cast(
        "tinyint"
    )
    bit_index = col(key).bitwiseAND(2**_WORD_BITS - 1).cast("int")
    bit_mask, high_bits_mask = (
        call_function("shiftleft", lit(bits).cast("bigint"), bit_index)
        for bits in (1, -1)
    )
    words = rows.groupBy(page_index, word_index.alias("_words")).agg(
        bit_or(bit_mask).alias("_bits"), count("*").alias("rows")
    )
    keys_per_word = bit_count("_bits")
    offset_in_page = (
        F.sum(keys_per_word).over(Window.partitionBy("_page").orderBy("_words"))
        - keys_per_word
    )
    array_columns = ["_words", "_bits", "_in_page"]
    entries = sort_array(collect_list(struct(*array_columns)))
    pages = materialize(
        words.withColumn("_in_page", offset_in_page.cast("smallint"))
        .groupBy("_page")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(keys_per_word).alias("keys"),
            *(entries[field].alias(field) for field in array_columns),
        )
    )
    totals = pages.agg(
        F.sum("rows"), F.sum("keys"), F.sum(size("_words")), count("*")
    ).first()
    row_count, key_count, word_count, page_count = (total or 0 for total in totals)
    if row_count != key_count or word_count > MOST_WORDS or page_count > MOST_PAGES:
        return None

    page_offset = F.sum("keys").over(Window.orderBy("_page")) - col("keys") + start
    bitmap = broadcast(
        pages.select("_page", page_offset.alias("_first"), *array_columns)
    )
    entry_index = (array_position("_words", word_index) - 1).cast("int")
    offset_in_word = bit_count(
        get("_bits", entry_index).bitwiseAND(bitwise_not(high_bits_mask))
    )
    row_number = col("_first") + get("_in_page", entry_index) + offset_in_word
    joined_df = rows.select("*", page_index).join(bitmap, "_page")
    return joined_df.select(row_number.alias(name), *rows.columns), row_count


def number_and_count(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
    stored: bool = False,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Number rows consecutively by `order`, which should be unique; return them and their count.

    A global window would move all rows into one task. Instead, rows are range-partitioned, sorted
    and checkpointed to fix the partition boundaries, and each partition is offset by the total
    size of the preceding ones. Only one count per partition is collected, and the result keeps the
    sort order. Spark chooses the number of partitions unless `num_partitions` is given.

    Set `stored` if rereading the input is cheap and deterministic. If such input is ordered by a
    single bigint column with dense values, it is numbered with a bitmap and is not repartitioned.
    """
    if stored and [dict(rows.dtypes).get(str(column)) for column in order] == [
        "bigint"
    ]:
        if bitmap_result := _number_with_bitmap(rows, order[0], name, start):
            return bitmap_result
    partitioned_df = (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions
        else rows.repartitionByRange(*order)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*order)
    indexed_df = checkpoint(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    partition_offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    row_number = partition_offset + col("_id").bitwiseAND(2**_ROW_BITS - 1)
    return indexed_df.select(row_number.alias(name), *rows.columns), sum(
        partition_sizes.values()
    )


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
    stored: bool = False,
) -> DataFrame:
    """Add consecutive row numbers in column `name`; see `number_and_count`."""
    return number_and_count(rows, order, name, start, stored)[0]
