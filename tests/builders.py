"""Test data builders. All names, text and response bodies used in the tests are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludomart import schemas

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2026, 1, day) for day in (1, 2, 3, 4))
NOON = datetime(2026, 1, 1, 12)
NOON_TEXT = "2026-01-01T12:00:00+00:00"

EXPORT_TABLES = {
    "app_catalog": schemas.CATALOG,
    "app_details": schemas.DETAILS,
    "review_snapshots": schemas.REVIEW_SNAPSHOTS,
    "owner_estimates": schemas.OWNER_SNAPSHOTS,
    "player_count_log": schemas.PLAYER_COUNT_LOG,
    "achievement_log": schemas.ACHIEVEMENT_LOG,
    "api_responses": schemas.API_RESPONSES,
    "list_responses": schemas.LIST_RESPONSES,
}


def _to_arrow_table(schema, rows):
    struct = StructType.fromDDL(
        schema if isinstance(schema, str) else schemas.to_ddl(schema)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    records_with_seq = [
        {"ingest_seq": seq, **record} for seq, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(records_with_seq, to_arrow_schema(struct))


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts. Missing values are null; `ingest_seq` starts at 1."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_export(export_dir: Path, **tables):
    """Write a Parquet export of the given tables and return its path. Other tables are empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in EXPORT_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            export_dir / f"{name}.parquet",
        )
    return str(export_dir)


def page(appid, day=DAY_1, at=NOON_TEXT, **fields):
    record = {"source_appid": appid, "snapshot_date": day, "extracted_timestamp": at}
    return {**record, "type": "game", **fields}


def review_record(appid, day=DAY_1, at=NOON_TEXT, reviews=None, **summary):
    return page(
        appid, day, at, success=1, query_summary=summary or None, reviews=reviews
    )


def poll_record(appid, count, at=NOON_TEXT, **fields):
    return {"appid": appid, "player_count": count, "fetched_at": at, **fields}


def achievement_record(appid, name, percent, at=NOON_TEXT):
    return {
        "appid": appid,
        "achievement_name": name,
        "percent": percent,
        "fetched_at": at,
    }


def response(source, appid, body, status=200, at=NOON, **fields):
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {
        "source": source,
        "appid": appid,
        "status": status,
        "body": body_text,
        "fetched_at": at,
    }
    return row | fields


def details_response(appid, at=NOON, **data):
    return response("details", appid, {appid: {"success": True, "data": data}}, at=at)


def player_count_response(appid, count, **fields):
    body = {"response": {"result": 1, "player_count": count}}
    return response("player_counts", appid, body, **fields)
