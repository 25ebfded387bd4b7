"""Helpers for running NumPy and Arrow code inside Spark tasks, in batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ludomart.session import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it.

    Skipped if the package was loaded from an archive, since `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        zip_path = create_scratch_dir(spark, "code") / "ludomart-workers.zip"
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.uri())
        _shipped_to.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, after shipping this package to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def find_runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal keys."""
    if not len(keys):
        return []
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return list(pairwise([0, *boundaries.tolist(), len(keys)]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    lengths = lengths.astype(np.int64, copy=False)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches so that each holds about `target_bytes` of `column`, plus at most one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in find_runs(np.cumsum(lengths, dtype=np.int64) // target_bytes):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input that is sorted by a numeric key so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = find_runs(keys)[-1][0]
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flattened values."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
