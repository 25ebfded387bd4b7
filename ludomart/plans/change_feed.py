"""Publish a change data feed for the gold tables, so downstream copies can load incrementally.

Each gold table has a change log partitioned by batch. The pre-batch state is reconstructed from
that log rather than read from gold, so a batch that is interrupted after gold was overwritten
still detects all of its changes on retry.
"""

from collections import Counter
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    sha2,
    shiftright,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from ludomart import schemas
from ludomart.bronze.targets import TARGET_COUNT
from ludomart.operators.dedupe import keep_last
from ludomart.operators.shaping import with_pushdown_barrier, create_literal_df
from ludomart.plans.refresh import refresh
from ludomart.session import run_concurrently
from ludomart.sources.warehouse import TABLES, Warehouse

# A daily checksum is the row count plus sums of 32-bit values derived from each row's SHA-256 hash.
_CHECKSUM_PARTS = 5


def _read_published_changes(
    warehouse: Warehouse, name: str, batch_id: int
) -> DataFrame:
    change_log = warehouse.change_log(name)
    return change_log.read_partitions(
        batch for batch in change_log.partitions() if int(batch) <= batch_id
    )


def read_table_as_of(
    warehouse: Warehouse, name: str, batch_id: int, key_filter: Column | None = None
) -> DataFrame:
    """Reconstruct a gold table by replaying its change log up to and including a batch.

    `key_filter` restricts the result to matching rows and must depend only on the key columns.
    """
    changes_df = _read_published_changes(warehouse, name, batch_id)
    changes_df = changes_df if key_filter is None else changes_df.where(key_filter)
    latest_df = keep_last(changes_df, schemas.GOLD_KEYS[name], ["dwh_batch_id"])
    return latest_df.where(col("action") != "delete").select(*TABLES[name].schema)


def diff_rows(before_df: DataFrame, after_df: DataFrame, key: list[str]) -> DataFrame:
    """Return the changed rows with their `action`. Deleted rows keep their last values.

    Rows are joined on `key`. Both key and value comparisons are null-safe.
    """
    old_df, new_df = (
        df.select(struct(*key).alias("key"), struct(*after_df.columns).alias(side))
        for df, side in ((before_df, "old"), (after_df, "new"))
    )
    action = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        old_df.join(new_df, "key", "full")
        .where("NOT old <=> new")
        .select(action.alias("action"), coalesce("new", "old").alias("row"))
        .select("action", "row.*")
    )


def _compute_daily_checksums(df: DataFrame, day_col: str) -> set[tuple]:
    """Return each day with an order-independent checksum over all columns of its rows."""
    # JSON serialization would round timestamps to milliseconds and replace invalid UTF-8.
    lossless_encoders = {
        "timestamp": unix_micros,
        "string": lambda name: col(name).cast("binary"),
    }
    row_struct = struct(
        *(
            lossless_encoders.get(dtype, col)(name).alias(name)
            for name, dtype in df.dtypes
        )
    )
    hashed_df = with_pushdown_barrier(df, _hash=sha2(to_json(row_struct), 256))
    hash_parts = (
        shiftright(xxhash64(lit(n), "_hash"), 32) for n in range(_CHECKSUM_PARTS)
    )
    return set(
        map(
            tuple,
            hashed_df.groupBy(day_col)
            .agg(count("*"), *map(F.sum, hash_parts))
            .collect(),
        )
    )


def _build_changed_days_filter(
    warehouse: Warehouse, name: str, batch_id: int, after_df: DataFrame
) -> Column:
    """Build a predicate excluding day partitions that hold exactly the rows inserted up to a batch.

    Fact tables mostly grow by appending, so checksums rule out most days without shuffling their
    rows. All other days, including any that ever had an update or delete, are diffed row by row.
    """
    day_col = TABLES[name].partition_by
    changes_df = _read_published_changes(warehouse, name, batch_id)
    if not day_col or not changes_df.inputFiles():
        return lit(True)
    inserts_df = after_df.withColumn("action", lit("insert"))
    matching_checksums = _compute_daily_checksums(
        changes_df.select(inserts_df.columns), day_col
    ) & _compute_daily_checksums(inserts_df, day_col)
    unchanged_days = [
        checksum[0] for checksum in matching_checksums if checksum[0] is not None
    ]
    return isnull(day_col) | ~col(day_col).isin(unchanged_days)


def _publish_table_changes(
    warehouse: Warehouse, batch_id: int, loaded_at: datetime, name: str
) -> tuple:
    """Write one table's changes, overwriting any earlier attempt, and return its audit row."""
    change_log = warehouse.change_log(name)
    after_df = warehouse.table(name).read_or_empty()
    changed_days_filter = _build_changed_days_filter(
        warehouse, name, batch_id - 1, after_df
    )
    before_df = read_table_as_of(warehouse, name, batch_id - 1, changed_days_filter)
    changes_df = diff_rows(
        before_df, after_df.where(changed_days_filter), schemas.GOLD_KEYS[name]
    )
    audit_cols = {"dwh_batch_id": lit(batch_id), "dwh_load_timestamp": lit(loaded_at)}
    change_log.overwrite(changes_df.withColumns(audit_cols), [batch_id])
    actions_df = (
        change_log.read_partitions([batch_id])
        .select("action")
        .union(after_df.select(lit("row")))
    )
    counts = Counter(dict(actions_df.groupBy("action").count().collect()))
    inserted, updated, deleted, row_count = (
        counts[action] for action in ("insert", "update", "delete", "row")
    )
    return (
        batch_id,
        name,
        inserted,
        updated,
        deleted,
        row_count - inserted - updated,
        row_count,
        loaded_at,
    )


def refresh_batch(
    batch_id: int,
    api_responses: DataFrame,
    list_responses: DataFrame,
    warehouse: Warehouse,
    today: date,
    target_count: int = TARGET_COUNT,
) -> DataFrame:
    """Refresh the warehouse, publish the gold changes and return the batch's audit rows.

    Appending the audit rows commits the batch. A committed batch is not rerun, and a new batch
    must have a higher id than all previous batches.
    """
    audit_table = warehouse.table("load_audit")
    is_current_batch = col("dwh_batch_id") == batch_id
    if audit_table.read_or_empty().where(is_current_batch).isEmpty():
        change_logs = map(warehouse.change_log, schemas.GOLD_KEYS)
        if any(
            int(batch) > batch_id for log in change_logs for batch in log.partitions()
        ):
            raise ValueError(f"Batch {batch_id} comes after a batch with a higher id")
        refresh(api_responses, list_responses, warehouse, today, target_count)
        publish = partial(
            _publish_table_changes, warehouse, batch_id, datetime.now(UTC)
        )
        audit_rows = run_concurrently(
            warehouse.spark, [partial(publish, name) for name in schemas.GOLD_KEYS]
        )
        audit_table.append(
            create_literal_df(warehouse.spark, audit_rows, audit_table.schema)
        )
    return audit_table.read().where(is_current_batch)
