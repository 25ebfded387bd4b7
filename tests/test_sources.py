import codecs
import csv
import io
import json
import random
import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from ludomart import schemas, session
from ludomart.bronze.adoption import adopt_files
from ludomart.bronze.decode import load_featured_pages
from ludomart.operators.dedupe import keep_last
from ludomart.sources import flat_files
from ludomart.sources.locations import MissingSourceError, ManagedDirectory
from ludomart.sources.tables import BUCKETS_CONFIG_KEY, Table
from tests.builders import DAY_1, DAY_2, NOON, make_df, page, poll_record, review_record
from tests.compare import assert_rows_equal

VERSIONS_SCHEMA = {"key": "int", "day": "int", "version": "int"}
keep_latest_version = partial(keep_last, key=["key"], order=["version"])


def generate_edge_case_texts(count):
    """Generate reproducible synthetic strings with delimiters, quotes and special characters."""
    tokens = [
        "a",
        " ",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\0",
        "#",
        "'",
        "é",
        "🎲",
        "NA",
    ]
    rng = random.Random(5)
    return ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(count)]


def failing(df):
    """Replace the last column with an expression that raises an error when evaluated."""
    return df.repartition(2).withColumn(
        df.columns[-1], raise_error("stopped on purpose")
    )


def get_part_file_mtimes(location):
    return {
        path: path.stat().st_mtime_ns for path in Path(str(location)).rglob("part-*")
    }


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert str(session.create_scratch_dir(spark, "test")).startswith(
        session.get_checkpoint_dir(spark)
    )


def test_release_materialized_ignores_derived_dataframes(spark):
    materialized_df = session.materialize(spark.range(1, numPartitions=1))
    [file] = (Path(name.removeprefix("file:")) for name in materialized_df.inputFiles())
    session.release_materialized(materialized_df.select("id"))
    assert file.exists()
    session.release_materialized(materialized_df)
    assert not file.exists()


def test_temporary_tables_cleans_up_concurrent_and_failed_writes(
    spark, new_scratch_tables
):
    outer_df = session.materialize(spark.range(2))
    failing_df = outer_df.where(raise_error("stopped on purpose").isNull())
    jobs = [partial(session.materialize, df) for df in (outer_df, failing_df)]
    with pytest.raises(
        Exception, match="stopped on purpose"
    ), session.temporary_tables():
        session.run_concurrently(spark, jobs)
    assert new_scratch_tables() == 1
    assert_rows_equal(outer_df, [(0,), (1,)])


def test_materialize_with_cleanup_keeps_only_result_until_scope_exits(
    spark, new_scratch_tables
):
    with session.temporary_tables():
        result_df = session.materialize_with_cleanup(
            lambda: session.materialize(spark.range(3)).where("id = 1")
        )
        assert new_scratch_tables() == 1
        assert_rows_equal(result_df, [(1,)])
    assert new_scratch_tables() == 0


@pytest.mark.parametrize("name", ["catalog", "details", "player_counts", "featured"])
def test_missing_source_error_includes_path(warehouse, name):
    with pytest.raises(MissingSourceError, match=f"bronze/{name}"):
        getattr(warehouse.raw, name).read()


def test_csv_round_trips_special_characters(spark, warehouse):
    texts = generate_edge_case_texts(3000)
    rows = [poll_record(n, text, name=text) for n, text in enumerate(texts)] + [
        poll_record(-1, "", name="null")
    ]
    log = warehouse.raw.player_counts
    log.create(make_df(spark, schemas.PLAYER_COUNT_LOG, rows))
    expected = [(n, text, text) for n, text in enumerate(texts)] + [(-1, "null", None)]
    assert_rows_equal(log.read().select("appid", "name", "player_count"), expected)
    assert_rows_equal(
        log.read().select("appid", "player_count"),
        [(n, text) for n, _, text in expected],
    )


def test_log_append_is_atomic_and_continues_ingest_seq(spark, warehouse):
    log = warehouse.raw.player_counts
    log.create(make_df(spark, log.schema, [poll_record(1, "1", ingest_seq=2**50)]))
    new_df = make_df(
        spark,
        log.schema,
        [poll_record(3, "1", response_seq=9), poll_record(2, "1", response_seq=-4)],
    )
    new_df = new_df.drop("ingest_seq")
    mtimes_before = get_part_file_mtimes(log.location)

    log.append(new_df.limit(0), ["response_seq"])
    with pytest.raises(Exception, match="stopped on purpose"):
        log.append(failing(new_df), ["appid"])
    assert get_part_file_mtimes(log.location) == mtimes_before

    log.append(new_df, ["response_seq"])
    assert_rows_equal(
        log.read().select("appid", "ingest_seq"), [(n + 1, 2**50 + n) for n in range(3)]
    )
    assert log.read_from_responses(9, 20).count() == 2
    assert not log.read_from_responses(10, 20).inputFiles()


def test_latest_reads_only_latest_snapshot_partition(spark, warehouse):
    details = warehouse.raw.details
    details.create(make_df(spark, schemas.DETAILS, [page(1, DAY_2), page(2, DAY_1)]))
    assert_rows_equal(
        details.latest().select("source_appid", "snapshot_date"), [(1, DAY_2)]
    )
    assert all(str(DAY_2) in path for path in details.latest().inputFiles())
    with pytest.raises(FileExistsError):
        details.create(details.latest())


def test_overwrite_drops_old_partitions_despite_dynamic_overwrite_mode(
    spark, folder, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = Table(folder / "t", VERSIONS_SCHEMA, partition_by="day")
    for rows in ([(1, 1, 1)], [(2, 2, 1)], []):
        table.overwrite(make_df(spark, VERSIONS_SCHEMA, rows))
        assert_rows_equal(table.read(), rows)


def test_sort_by_writes_rows_in_order(spark, folder):
    table = Table(folder / "t", {"id": "string"}, sort_by="id")
    table.overwrite(spark.range(30).repartition(4))
    stored_ids = pq.read_table(sorted(get_part_file_mtimes(table.location)))[
        "id"
    ].to_pylist()
    assert stored_ids == sorted(map(str, range(30)))


def test_merge_rewrites_only_affected_partitions(spark, folder):
    table = Table(folder / "t", VERSIONS_SCHEMA, partition_by="day")
    table.merge(
        make_df(spark, VERSIONS_SCHEMA, [(1, 1, 1), (2, 2, 5), (3, 2, 1)]),
        keep_latest_version,
    )
    mtimes_before = get_part_file_mtimes(table.location / "day=1")
    updates_df = make_df(spark, VERSIONS_SCHEMA, [(2, 2, 4), (3, 2, 2), (4, 3, 1)])
    assert table.merge(updates_df, keep_latest_version) == [2, 3]
    assert_rows_equal(table.read(), [(1, 1, 1), (2, 2, 5), (3, 2, 2), (4, 3, 1)])
    assert get_part_file_mtimes(table.location / "day=1") == mtimes_before
    assert [name for name in table.location.names() if name[0] == "."] == []


def test_merge_rewrites_only_affected_bucket_in_single_write(
    spark, folder, configure, written_plans
):
    table = Table(folder / "t", VERSIONS_SCHEMA, partition_by="day", bucket_by="key")
    configure({BUCKETS_CONFIG_KEY: 5})
    table.merge(
        make_df(spark, VERSIONS_SCHEMA, [(key, 1, 1) for key in range(50)]),
        keep_latest_version,
    )
    mtimes_before = get_part_file_mtimes(table.location)
    configure({BUCKETS_CONFIG_KEY: 7})
    written_plans.clear()
    table.merge(make_df(spark, VERSIONS_SCHEMA, [(9, 1, 2)]), keep_latest_version)
    assert len(written_plans) == 1
    assert (
        len(mtimes_before) == 5
        and len(mtimes_before.items() - get_part_file_mtimes(table.location).items())
        == 1
    )
    assert_rows_equal(table.read(), [(key, 1, 1 + (key == 9)) for key in range(50)])


@pytest.mark.parametrize("partition_by", ["day", None])
def test_failed_overwrite_preserves_existing_data(spark, folder, partition_by):
    table = Table(folder / "t", VERSIONS_SCHEMA, partition_by)
    rows = [(1, 1, 1), (2, 2, 1)]
    table.overwrite(make_df(spark, VERSIONS_SCHEMA, rows))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.overwrite(failing(table.read()))
    assert_rows_equal(table.read(), rows)


def test_recovers_from_interrupted_partition_swap(spark, folder, tmp_path):
    table = Table(folder / "t", VERSIONS_SCHEMA, "day")
    table.overwrite(make_df(spark, VERSIONS_SCHEMA, [(1, 1, 2), (3, 3, 1)]))
    # Simulate an interrupted Spark commit: day 1 swapped, old day 2 deleted, day 3 not yet processed.
    Table(folder / "new", VERSIONS_SCHEMA, "day").overwrite(
        make_df(spark, VERSIONS_SCHEMA, [(2, 2, 2), (3, 3, 2)])
    )
    shutil.copytree(tmp_path / "new", tmp_path / "t" / ".spark-staging-1")

    assert_rows_equal(table.read(), [(1, 1, 2), (2, 2, 2), (3, 3, 2)])
    for key in (4, 5):
        table.merge(make_df(spark, VERSIONS_SCHEMA, [(key, 2, 1)]), keep_latest_version)
    assert_rows_equal(
        table.read(), [(1, 1, 2), (2, 2, 2), (3, 3, 2), (4, 2, 1), (5, 2, 1)]
    )


def test_failed_append_adds_no_rows(spark, folder):
    table = Table(folder / "t", VERSIONS_SCHEMA)
    df = make_df(spark, VERSIONS_SCHEMA, [(1, 1, 1)])
    table.append(df)
    with pytest.raises(Exception, match="stopped on purpose"):
        table.append(failing(df))
    table.append(df)
    assert_rows_equal(table.read(), [(1, 1, 1)] * 2)


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_csv_ingestion_preserves_file_and_row_order(
    warehouse, folder, tmp_path, line_ending
):
    names = ['a "b",\nc', " x\\", "NA", "null"] * 10
    (tmp_path / "old").mkdir()
    for file_name, indices in {
        "2.csv": range(3, 40),
        "1.csv": range(3),
        "3.csv": [],
    }.items():
        with open(
            tmp_path / "old" / file_name, "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator=line_ending)
            writer.writerow(["appid", "name", "player_count", "fetched_at"])
            writer.writerows([index, names[index], 1, "t"] for index in indices)
    adopt_files(folder / "old", warehouse, "player_counts")
    assert_rows_equal(
        warehouse.raw.player_counts.read().select(
            "ingest_seq", "appid", "name", "fetched_at"
        ),
        [(index + 1, index, name, "t") for index, name in enumerate(names)],
    )


def csv_bytes(names):
    buffer = io.StringIO(newline="")
    header_rows = [["appid", "name", "player_count", "fetched_at"]]
    csv.writer(buffer).writerows(
        header_rows + [[n, name, 1, name] for n, name in enumerate(names)]
    )
    return buffer.getvalue().encode()


def test_single_csv_file_is_read_in_parallel(folder, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 1500})
    names = [*generate_edge_case_texts(1000), "many\n" * 500]
    (tmp_path / "log.csv").write_bytes(codecs.BOM_UTF8 + csv_bytes(names))
    columns = schemas.omit_columns(schemas.PLAYER_COUNT_LOG, "ingest_seq")
    tracker = folder.spark.sparkContext.statusTracker()
    folder.spark.sparkContext.setLocalProperty("spark.jobGroup.id", "one file")
    df = flat_files.read_plain_csv(folder / "log.csv", columns, "n")
    folder.spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_rows_equal(df, [(n + 1, n, name, "1", name) for n, name in enumerate(names)])
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup("one file")))
    assert tracker.getStageInfo(first_job.stageIds[0]).numTasks > 10


def test_incremental_csv_ingestion_handles_partial_records_and_interruptions(
    warehouse, folder, tmp_path, monkeypatch
):
    names = [*generate_edge_case_texts(30), "cut\nhere 🎲"]
    log = warehouse.raw.player_counts
    content = csv_bytes(names)

    def ingest_prefix(num_bytes):
        (tmp_path / "a log+1.csv").write_bytes(content[:num_bytes])
        adopt_files(folder / "a log+1.csv", warehouse, "player_counts")

    def raise_interrupted(*_):
        raise InterruptedError

    ingest_prefix(9)
    ingest_prefix(content.index(b"here"))
    assert log.read().count() == 30
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ManagedDirectory, "publish", raise_interrupted)
        ingest_prefix(len(content))
    ingest_prefix(len(content))
    mtimes_before = get_part_file_mtimes(log.location)
    ingest_prefix(len(content))
    assert get_part_file_mtimes(log.location) == mtimes_before
    assert [(row.appid, row.name) for row in sorted(log.read().collect())] == list(
        enumerate(names)
    )
    with pytest.raises(ValueError, match="shorter"):
        ingest_prefix(50)


def get_total_file_size(location):
    return sum(path.stat().st_size for path in get_part_file_mtimes(location))


def test_csv_ingestion_compresses_output_with_minimal_shuffle(
    warehouse, folder, tmp_path, stages
):
    names = ["two\nlines" if n % 200 == 0 else "one line" for n in range(20_000)]
    input_size = (tmp_path / "log.csv").write_bytes(csv_bytes(names))
    log = warehouse.raw.player_counts
    adopt_files(folder / "log.csv", warehouse, "player_counts")
    assert sum(stage.shuffleWriteRecords() for stage in stages()) < len(names) / 10
    assert get_total_file_size(log.location) < input_size / 2
    expected = [(n + 1, n, name) for n, name in enumerate(names)]
    assert_rows_equal(log.read().select("ingest_seq", "appid", "name"), expected)


@pytest.mark.parametrize("most_listed", [0, 10_000])
def test_csv_ingestion_resumes_from_offset_within_block(
    warehouse, folder, tmp_path, configure, monkeypatch, most_listed
):
    configure({"spark.sql.files.maxPartitionBytes": 1500})
    monkeypatch.setattr("ludomart.sources.records.MOST_LISTED_LINES", most_listed)
    names = [
        *generate_edge_case_texts(200),
        "many\n" * 400,
        *generate_edge_case_texts(100),
    ]
    content = codecs.BOM_UTF8 + csv_bytes(names)
    for num_bytes in (2500, 7000, len(content)):
        (tmp_path / "log.csv").write_bytes(content[:num_bytes])
        adopt_files(folder / "log.csv", warehouse, "player_counts")
    stored_df = warehouse.raw.player_counts.read().select("ingest_seq", "name")
    assert_rows_equal(stored_df, enumerate(names, 1))


def test_large_log_is_sorted_in_parallel_and_read_without_sorting(
    spark, folder, monkeypatch, stages
):
    monkeypatch.setattr(flat_files, "ROWS_PER_SORT_TASK", 500, raising=False)
    log = spark.range(20_000).selectExpr("-3 * id AS ingest_seq", "id AS appid")
    flat_files.write_plain_csv(log, folder / "log")
    assert (
        max(
            len(path.read_text().splitlines())
            for path in get_part_file_mtimes(folder / "log")
        )
        < 1000
    )
    df = flat_files.read_plain_csv(folder / "log", {"appid": "bigint"}, "n")
    assert_rows_equal(df, [(20_000 - n, n) for n in range(20_000)])
    assert sum(stage.shuffleWriteRecords() for stage in stages()) < 22_000


def test_csv_ingestion_rejects_mismatched_header(warehouse, folder, tmp_path):
    (tmp_path / "log.csv").write_text("name,appid,player_count,fetched_at\na,1,2,t\n")
    with pytest.raises(Exception, match="header"):
        adopt_files(folder / "log.csv", warehouse, "player_counts")
    assert not warehouse.raw.player_counts.exists()


def test_snapshot_date_is_parsed_from_file_name(warehouse, folder, tmp_path):
    for name in ("pages", "catalog"):
        (tmp_path / name).mkdir()
    records = [
        {"source_appid": 9, "required_age": 18},
        {"source_appid": 8, "required_age": "17+"},
    ]
    (tmp_path / "pages/pages_20260102.json").write_text(json.dumps(records, indent=1))
    (tmp_path / "pages/pages_20260101.json").write_text(
        '[{"source_appid": 7, "other": {}}]'
    )
    apps = pa.table({"appid": [7], "name": ["a"], "ingested_at": [NOON.astimezone()]})
    pq.write_table(apps, tmp_path / "catalog/apps_20260102.parquet")
    adopt_files(folder / "pages", warehouse, "details")
    adopt_files(folder / "catalog", warehouse, "catalog")
    pages = warehouse.raw.details.read()
    assert_rows_equal(
        pages.select("ingest_seq", "snapshot_date", "source_appid", "required_age"),
        [(1, DAY_1, 7, None), (2, DAY_2, 9, "18"), (3, DAY_2, 8, "17+")],
    )
    assert_rows_equal(warehouse.raw.catalog.latest(), [(7, "a", NOON, DAY_2)])


def test_json_ingestion_preserves_raw_payload_and_is_idempotent(
    warehouse, folder, tmp_path
):
    first = '{"source_appid":1,"name":"a [","price_overview":[],"other":[1e400,0.10]}'
    second = '{"source_appid":"x","genres":[5,{"id":2}]}'
    details = warehouse.raw.details
    for records in ([first], [first, second, second], [first, second, second]):
        (tmp_path / "pages_20260101.json").write_text("[" + ",\n".join(records) + "]")
        adopt_files(folder / "pages_20260101.json", warehouse, "details")
    assert_rows_equal(
        details.read().select(
            "record_no", "source_appid", "price_overview", "genres", "payload"
        ),
        [
            (1, 1, None, None, first),
            *((n, None, None, [None, ("2", None)], second) for n in (2, 3)),
        ],
    )


def test_json_ingestion_compresses_output_with_minimal_shuffle(
    warehouse, folder, tmp_path, stages
):
    records = [json.dumps({"source_appid": n, "name": "a game"}) for n in range(10_000)]
    pairs = map(", ".join, zip(records[6000::2], records[6001::2]))
    (tmp_path / "pages").mkdir()
    input_size = sum(
        (tmp_path / "pages" / name).write_text("[" + ",\n".join(lines) + "]")
        for name, lines in {
            "b_20260101.json": records[:6000],
            "a_20260102.json": pairs,
        }.items()
    )
    adopt_files(folder / "pages", warehouse, "details")
    assert sum(stage.shuffleWriteRecords() for stage in stages()) < len(records) / 10
    assert get_total_file_size(warehouse.raw.details.location) < input_size
    assert_rows_equal(
        warehouse.raw.details.read().select("ingest_seq", "record_no", "source_appid"),
        [(n + 1, n % 6000 + 1, n) for n in range(10_000)],
    )


def test_featured_files_are_ingested_once_per_file_name_timestamp(
    warehouse, folder, tmp_path
):
    content = json.dumps(
        {"specials": {"items": []}, "extracted_timestamp": str(NOON)}, indent=2
    )
    (tmp_path / "featured_20260101_1200.json").write_text(content)
    for _ in range(2):
        adopt_files(folder / "featured_20260101_1200.json", warehouse, "featured")
    assert_rows_equal(
        load_featured_pages(warehouse.raw), [("20260101_1200", None, NOON, content)]
    )


# Synthetic inputs that are not valid JSON arrays.
@pytest.mark.parametrize(
    "content", ['[{"a": 7}, {"b', '[\n{"a": 7},\n', '[{"a" 7}]', '{"a": 7}']
)
def test_json_ingestion_fails_on_malformed_array(warehouse, folder, tmp_path, content):
    (tmp_path / "pages_20260101.json").write_text(content)
    with pytest.raises(Exception, match="no whole JSON array"):
        adopt_files(folder / "pages_20260101.json", warehouse, "details")
    assert not warehouse.raw.details.exists()


def test_write_json_arrays_bounds_records_per_file(spark, folder):
    rows = [
        review_record(n, [DAY_1, DAY_2][n % 2], total_reviews=str(n))
        for n in range(100)
    ]
    source_df = make_df(spark, schemas.REVIEW_SNAPSHOTS, rows)
    flat_files.write_json_arrays(source_df, folder / "arrays", records_per_file=10)
    assert all(
        len(json.loads(path.read_text())) <= 20
        for path in get_part_file_mtimes(folder / "arrays")
    )
    result_df = flat_files.read_json_arrays(folder / "arrays", schemas.REVIEW_SNAPSHOTS)
    assert_rows_equal(result_df.select(source_df.columns), source_df)
