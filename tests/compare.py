"""Compare Spark results with expected rows and with DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from ludomart.registry import build_duckdb_sql

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats to nine digits."""
    actual, expected = (
        sorted(
            plain(rows.collect() if isinstance(rows, DataFrame) else list(rows)),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_writes(record):
    """Call `record` with every DataFrame that is written or checkpointed.

    These steps truncate lineage, so they do not appear in the final result's plan.
    """

    def with_recording(method):
        def wrapper(self, *args, **kwargs):
            record(self._df if isinstance(self, DataFrameWriter) else self)
            return method(self, *args, **kwargs)

        return wrapper

    actions = [
        (DataFrameWriter, "save"),
        (DataFrameWriter, "parquet"),
        (DataFrame, "checkpoint"),
    ]
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in actions:
            patch.setattr(cls, method_name, with_recording(getattr(cls, method_name)))
        yield


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir, query_name, select="SELECT * FROM result"):
    """Run a stored SQL query in DuckDB as the `result` CTE and return the rows of `select`."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH result AS ({build_duckdb_sql(query_name)}) {select}")
        .fetchall()
    )


def assert_matches_sql(result_df, data_dir, query_name):
    """Assert that the column names, types and rows match those of the stored SQL query."""
    expected = connect_duckdb(data_dir).sql(build_duckdb_sql(query_name))
    assert result_df.columns == expected.columns
    for (column, spark_type), duckdb_type in zip(
        result_df.dtypes, map(str, expected.types)
    ):
        assert _DUCKDB_TYPES.get(spark_type, duckdb_type) == duckdb_type, column
    assert_rows_equal(result_df, expected.fetchall())
