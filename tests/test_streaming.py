"""Streaming tables must not depend on batch boundaries, batch order or restarts."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ludomart import schemas
from ludomart.bronze.adoption import adopt_files
from ludomart.cli import main
from ludomart.sources.tables import Table
from ludomart.streaming.jobs import STREAMS
from ludomart.streaming.landing import POLL_FEED, replay
from tests.builders import DAY_1, DAY_2, NOON, make_df, poll_record, response
from tests.compare import assert_rows_equal

MORNING = NOON - timedelta(hours=3)
NEXT_NOON = NOON + timedelta(days=1)

POLL_FILES = [
    [
        poll_record(1, "5", ingest_seq=10),
        poll_record(1, "8", str(NEXT_NOON), ingest_seq=11),
    ],
    [
        poll_record(1, "6.5", ingest_seq=20, name='a correction, "late"\nby a day'),
        poll_record(1, "99", str(NEXT_NOON), ingest_seq=2),
        poll_record(1, "-1", str(NEXT_NOON), ingest_seq=21),
        poll_record(1, "3", str(MORNING), ingest_seq=22),
        poll_record(2, "1", ingest_seq=23),
    ],
    [poll_record(1, "x", ingest_seq=30)],
]


def summary(total_reviews):
    return {
        "success": 1,
        "query_summary": {"total_reviews": total_reviews, "total_positive": "1"},
    }


# The truncated response body is synthetic test data.
RESPONSE_FILES = [
    [response("reviews", appid, summary(4), ingest_seq=10 + appid) for appid in (1, 2)],
    [
        response("reviews", 1, summary(9), ingest_seq=2),
        response("reviews", 1, '{"success":1,"que', ingest_seq=20),
        response("reviews", 2, {"success": 1}, ingest_seq=21),
    ],
    [response("reviews", 1, summary(7), status=429, ingest_seq=30)],
]

EXPECTED = {
    "live_player_count": [
        (1, 20260101, MORNING, 3),
        (1, 20260101, NOON, 6),
        (1, 20260102, NEXT_NOON, 8),
        (2, 20260101, NOON, 1),
    ],
    "current_players": [(1, NEXT_NOON, 8, MORNING), (2, NOON, 1, NOON)],
    "genre_activity": [("a", DAY_1, 2, 7), ("a", DAY_2, 1, 8)],
    "review_totals": [
        (1, NOON, 4, 1, None, None, 0.25, True),
        (2, NOON, None, None, None, None, None, False),
    ],
    "response_health": [
        ("reviews", NOON - timedelta(minutes=15 * i), 6, 2, 1, 2 / 6) for i in range(4)
    ],
}


def test_replay_delivers_rows_exactly_once_in_order(spark, folder):
    polls_df = make_df(
        spark, POLL_FEED.schema, [poll_record(1, "1")] * 300
    ).repartition(4)
    batches = []

    def collect_batch(batch_df, _):
        batches.append(sorted(row.ingest_seq for row in batch_df.collect()))

    replay(
        polls_df,
        POLL_FEED,
        folder / "landing",
        lambda stream: stream.writeStream.foreachBatch(collect_batch),
    )
    assert len(batches) == 3
    assert [seq for batch in batches for seq in batch] == list(range(1, 301))


@pytest.mark.parametrize("table", STREAMS)
def test_handles_late_rows_and_replayed_batch(
    spark, warehouse, folder, monkeypatch, table
):
    feed, _ = STREAMS[table]
    first_batch, second_batch, third_batch = (
        POLL_FILES if feed.file_format == "csv" else RESPONSE_FILES
    )
    warehouse.store(
        "game_genre",
        make_df(spark, schemas.GAME_GENRE, [(1, "a"), (2, "a"), (2, None)]),
    )
    landing_dir = str(folder / "landing")
    original_merge = Table.merge

    def write_and_stream(rows):
        writer = (
            make_df(spark, feed.schema, rows).coalesce(1).write.format(feed.file_format)
        )
        writer.options(**feed.write_options).mode("append").save(landing_dir)
        main(["stream", str(warehouse.root), table, landing_dir])

    def merge_and_fail_before_batch_commit(*args):
        original_merge(*args)
        raise InterruptedError

    write_and_stream(first_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "merge", merge_and_fail_before_batch_commit)
        write_and_stream(second_batch)
    write_and_stream(third_batch)
    assert_rows_equal(
        warehouse[table].drop("ingest_seq", "window_date"), EXPECTED[table]
    )


@pytest.mark.parametrize("table", STREAMS)
def test_single_row_batch_rewrites_one_partition(spark, warehouse, folder, table):
    feed, _ = STREAMS[table]
    warehouse.store("game_genre", make_df(spark, schemas.GAME_GENRE, [(1, "a")]))

    def stream_and_list_files(appids, timestamps):
        if feed is POLL_FEED:
            rows = [
                poll_record(appid, "1", str(ts))
                for appid in appids
                for ts in timestamps
            ]
        else:
            rows = [
                response("reviews", appid, summary(1), at=ts)
                for appid in appids
                for ts in timestamps
            ]
        writer = (
            make_df(spark, feed.schema, rows).coalesce(1).write.format(feed.file_format)
        )
        writer.options(**feed.write_options).mode("append").save(
            str(folder / "landing")
        )
        main(["stream", str(warehouse.root), table, str(folder / "landing")])
        return set(Path(str(warehouse.table(table).location)).rglob("part-*"))

    initial_files = stream_and_list_files(range(20), [NOON, NEXT_NOON])
    assert (
        len(initial_files)
        > len(initial_files - stream_and_list_files([1], [NOON]))
        == 1
    )


def test_poll_stream_detects_header_and_line_endings_per_file(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    header = "appid,name,player_count,fetched_at"
    files = {
        "crlf.csv": f"ingest_seq,{header}\r\n1,1,a,5,{NOON}\r\n",
        "z.csv": f'{header}\n2,"b,\nc",6,{NOON}\n2,b,7,{NOON}\n3,c,1,{NOON}',
        "correction.csv": f"{header}\n3,c,8,{NOON}\n",
    }
    landing_dir.mkdir()
    for age_seconds, (name, content) in zip((30, 20, 10), files.items()):
        (landing_dir / name).write_bytes(content.encode())
        os.utime(landing_dir / name, (time.time() - age_seconds,) * 2)
    command = ["stream", str(warehouse.root), "current_players", str(landing_dir)]
    main(command)
    counts_df = warehouse["current_players"].select("appid", "player_count")
    assert_rows_equal(counts_df, [(1, 5), (2, 7), (3, 8)])

    (landing_dir / "swapped.csv").write_text(
        "appid,ingest_seq,name,player_count,fetched_at\n4,9,d,1,t"
    )
    with pytest.raises(
        StreamingQueryException, match="Unknown header in .*swapped.csv"
    ):
        main(command)


def test_poll_stream_reads_records_ingested_into_raw_log(warehouse, folder, tmp_path):
    (tmp_path / "log.csv").write_text(
        f"appid,name,player_count,fetched_at\n1,a,5,{NOON}\n"
    )
    adopt_files(folder / "log.csv", warehouse, "player_counts")
    raw_log_path = warehouse.raw.player_counts.location
    main(["stream", str(warehouse.root), "current_players", str(raw_log_path)])
    assert_rows_equal(warehouse["current_players"], [(1, NOON, 5, NOON, 1)])
