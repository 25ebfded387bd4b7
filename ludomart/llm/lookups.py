"""Broadcast lookup tables that are small enough, so joins avoid shuffling the corpus text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ludomart.session import materialize

MAX_BROADCAST_BYTES = 16 << 20
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and add a broadcast hint if within byte and row limits.

    Above either limit, the join reshuffles both sides so that adaptive query execution can split
    skewed keys. The join result is the same either way.
    """
    materialized_df = materialize(rows)
    size_bytes = (
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    is_small = (
        size_bytes <= MAX_BROADCAST_BYTES and materialized_df.count() <= BROADCAST_ROWS
    )
    return broadcast(materialized_df) if is_small else materialized_df
