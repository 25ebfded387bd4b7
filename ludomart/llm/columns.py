"""Column expressions that the text operators share."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_SUM_BLOCK_SIZE = 256


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return coalesce(text, lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and hand it to `body`.

    An expression that is merely named inside a lambda is evaluated again for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_sums(numbers: Column) -> Column:
    return aggregate(
        numbers,
        array(lit(0)),
        lambda totals, number: array_append(totals, element_at(totals, -1) + number),
    )


def running_totals(numbers: Column) -> Column:
    """The inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are formed in blocks and then shifted.
    """

    def in_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_PREFIX_SUM_BLOCK_SIZE))
        return transform(
            starts, lambda at: _prefix_sums(F.slice(values, at, _PREFIX_SUM_BLOCK_SIZE))
        )

    def shift(block: Column, before: Column) -> Column:
        return transform(
            F.slice(block, 2, _PREFIX_SUM_BLOCK_SIZE), lambda total: total + before
        )

    def joined(blocks: Column) -> Column:
        before = _prefix_sums(transform(blocks, lambda block: element_at(block, -1)))
        return flatten(zip_with(blocks, F.slice(before, 1, size(blocks)), shift))

    return bind_once(bind_once(numbers, in_blocks), joined)
