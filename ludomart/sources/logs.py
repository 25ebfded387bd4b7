"""Append-only CSV logs."""

import json
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions.delimited import CSV_DIALECT
from ludomart.sources.arrival import record_high_water_mark, assign_ingest_seq
from ludomart.sources.datasets import COMPRESSED_TEXT_OPTIONS, Dataset

_LOG_CSV_DIALECT = {**CSV_DIALECT, "header": True, "lineSep": "\n"}
CSV_READ_OPTIONS = {**_LOG_CSV_DIALECT, "multiLine": True}

# Multi-line CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_CSV_FILE = 1_000_000
CSV_WRITE_OPTIONS = {
    **_LOG_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "maxRecordsPerFile": ROWS_PER_CSV_FILE,
}
# Spark sizes input partitions by bytes on disk and file count, so small files limit rows per task.
ROWS_PER_COMPRESSED_FILE = 250_000

_BATCH_NAME_PATTERN = re.compile(r"responses_(-?\d+)_(-?\d+)_\w+")
_FOLLOWED = "followed_"
_PROGRESS_FILE = "_progress.json"


class CsvLog(Dataset):
    """A gzipped CSV log with one directory per appended batch, named after the batch's source."""

    file_format = "csv"
    read_options = {**CSV_READ_OPTIONS, "recursiveFileLookup": True}
    write_options = {
        **CSV_WRITE_OPTIONS,
        **COMPRESSED_TEXT_OPTIONS,
        "maxRecordsPerFile": ROWS_PER_COMPRESSED_FILE,
    }

    def exists(self) -> bool:
        return any(not name.startswith(("_", ".")) for name in self.location.names())

    def create(self, df: DataFrame) -> None:
        """Atomically create the log from existing rows."""
        with self.location.created_at_once() as staging_dir:
            self._writer(self._arranged(df)).save(str(staging_dir / "imported"))
            record_high_water_mark(staging_dir, df)

    def read_from_responses(self, min_seq: int, max_seq: int) -> DataFrame:
        """Read the batches whose `response_seq` range overlaps `[min_seq, max_seq]`."""
        batches = filter(
            None, map(_BATCH_NAME_PATTERN.fullmatch, self.location.names())
        )
        return self._load(
            [
                self.location / b[0]
                for b in batches
                if int(b[1]) <= max_seq and min_seq <= int(b[2])
            ]
        )

    def _followed(self) -> list[str]:
        return [name for name in self.location.names() if name.startswith(_FOLLOWED)]

    def progress(self) -> dict[str, int]:
        """Return the byte offset ingested so far for each collector file, keyed by file name."""
        for latest_batch in self._followed()[-1:]:
            return json.loads(
                (self.location / latest_batch / _PROGRESS_FILE).read_bytes()
            )
        return {}

    def append(
        self,
        df: DataFrame,
        order: Sequence[str],
        offsets: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Atomically append rows after all existing ones and return the appended rows.

        For rows from collector files, pass the byte `offsets` to checkpoint with the batch. Such
        rows are read twice, so they must be materialized, as the output of `split_records` is.
        """
        numbered_df = assign_ingest_seq(self, df, order, stored=bool(offsets))
        if numbered_df is None:
            return self._load([])
        if offsets:
            batch_name = f"{_FOLLOWED}{len(self._followed()):012}"
        else:
            min_seq, max_seq = numbered_df.agg(
                F.min("response_seq"), F.max("response_seq")
            ).first()
            batch_name = f"responses_{min_seq}_{max_seq}_{uuid.uuid4().hex}"
        batch_df = self._arranged(numbered_df)
        with (self.location / batch_name).created_at_once() as staging_dir:
            self._writer(batch_df).mode("append").save(str(staging_dir))
            if offsets:
                (staging_dir / _PROGRESS_FILE).write_bytes(json.dumps(offsets).encode())
        return batch_df
