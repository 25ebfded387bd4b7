"""Column expressions for parsing standard CSV, with doubled quotes and multiline quoted fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_csv,
    left,
    length,
    lit,
    regexp_extract_all,
    translate,
    when,
)

CSV_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_RECORD_PATTERN = r'(?:[^"\n]+|"[^"]*"?)++'


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return, if any, from a record split on a line feed."""
    trimmed = left(record, length(record) - 1)
    return when(record.endswith("\r"), trimmed).otherwise(record)


def split_csv_records(content: Column) -> Column:
    """Split file content into an array of records on unquoted line feeds."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def parse_csv_fields(record: Column, field_names: Iterable[str]) -> Column:
    """Parse a record into a struct of strings. Empty and missing fields are null."""
    schema = ", ".join(f"`{name}` string" for name in field_names)
    return from_csv(strip_carriage_return(record), schema, CSV_DIALECT)


def normalize_csv_header(line: Column) -> Column:
    """Remove quotes, carriage returns and byte order marks from a header line."""
    return translate(line, '"\r\ufeff', "")
