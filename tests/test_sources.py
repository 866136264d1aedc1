"""Test file readers, exports, scratch tables and in-place table updates."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from civitally.session import configured
from civitally.sources import broker, scratch
from civitally.sources.exports import export_csv, export_json
from civitally.sources.lines import read_lines
from civitally.sources.stored import StoredTable, by_day
from civitally.sources.tables import from_rows
from civitally.sources.timed import WindowTable
from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    read_output_lines,
    rows,
)

SCHEMA = "id int, ts timestamp, amount bigint"


@pytest.fixture
def make(spark):
    return lambda *records: from_rows(spark, records, SCHEMA)


@pytest.fixture
def table(spark, make, output):
    stored_table = StoredTable(spark, output, make().schema, by_day("ts"))
    stored_table.upsert(
        make((1, at(), 10), (2, at(5), 20), (3, at(days=1), 30)), ["id"]
    )
    return stored_table


def test_read_lines_preserves_order_across_splits(spark, folder):
    lines = [f"line {number}" for number in range(2_000)] + ["lone\rreturn", ""]
    folder.add_text_file("notes", "a.txt", "\r\n".join(lines) + "\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        sorted_df = read_lines(spark, folder.path, "notes").orderBy("line_order")
        result = rows(sorted_df.drop("line_order"))
    assert result == [("a.txt", line) for line in lines]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_export_round_trips(spark, output, single_file):
    names = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        'a"b',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "a\r",
    ]
    names += ["#a", "\\", 'a\\"', "null", "è中", "x" * 20_000]
    records = [(name, name, 0.1) for name in names]
    people = from_rows(spark, records, "first string, last string, pay float")
    export_csv(people.limit(1), output)
    assert_same_rows(export_csv(people, output, single_file), people)
    assert (len(list(Path(output).glob("*.csv"))) == 1) == single_file


def test_json_export_writes_utc_timestamps_and_nulls(make, output):
    assert rows(export_json(make((1, at(5), None)), output)) == [(1, at(5), None)]
    (line,) = read_output_lines(output)
    assert json.loads(line) == {"id": 1, "ts": "2025-03-10T00:05:00Z", "amount": None}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file.exists()
    assert not file.parent.exists()


def test_released_tables_are_deleted_once(spark):
    with scratch.scratch_scope(spark):
        df = scratch.materialize(spark.range(3))
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        scratch.release(df, df, spark.range(3))
        assert not file.parent.exists()


def test_delete_rejects_folders_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        scratch.delete_scratch_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_upsert_rewrites_only_affected_daily_partition(table, make, output):
    files_before = list_parquet_files(f"{output}/day=2025-03-11")
    table.upsert(make((2, at(5), 21), (4, at(9), 40)), ["id"])
    assert sorted(rows(table.read().drop("ts"))) == [(1, 10), (2, 21), (3, 30), (4, 40)]
    assert list_parquet_files(f"{output}/day=2025-03-11") == files_before


def test_window_upsert_rewrites_only_affected_partitions(spark, make, output):
    windows = WindowTable(spark, output, make().schema, "ts")
    morning = at(days=1, hours=8)
    noon = at(days=1, hours=12)
    windows.upsert(make((1, at(), 10), (2, at(hours=5), 20), (3, morning, 30)), ["id"])
    files_before = list_parquet_files(f"{output}/period=2025-03-11T08")
    windows.upsert(make((1, at(), 11), (4, noon, 40), (5, at(days=2), 50)), ["id"])
    windows.upsert(make((4, noon, 41)), ["id"])
    assert dict(rows(windows.read().drop("ts"))) == {1: 11, 2: 20, 3: 30, 4: 41, 5: 50}
    assert list_parquet_files(f"{output}/period=2025-03-11T08") == files_before
    same_partitions_df = windows.read_beside(make((0, at(), 0), (0, noon, 0)))
    assert sorted(row.id for row in same_partitions_df.collect()) == [1, 2, 4]
    time_range_df = windows.read_between(at(hours=1), noon)
    assert sorted(row.id for row in time_range_df.collect()) == [2, 3]
    assert not any("2025-03-12" in file for file in time_range_df.inputFiles())


def test_overwrite_replaces_all_partitions(table, make):
    table.overwrite(make((9, at(), 90)))
    assert rows(table.read()) == [(9, at(), 90)]


def test_expire_retains_rows_at_cutoff(table):
    assert table.expire(F.col("ts"), at(5)) == 1
    assert table.expire(F.col("ts"), at(5)) == 0
    assert table.expire(F.col("ts"), at(days=1)) == 1
    assert rows(table.read()) == [(3, at(days=1), 30)]


def test_append_batch_is_idempotent(spark, make, output):
    log = StoredTable(spark, output, make().schema, by_day("ts"))
    for batch_id in (0, 1, 1):
        log.append_batch(make((batch_id, at(), 0)), batch_id)
    assert sorted(row.id for row in log.read().collect()) == [0, 1]


def test_upsert_recovers_from_interrupted_partition_swap(
    table, make, output, monkeypatch
):
    def crash_after_deleting_old_files(*_):
        for file in Path(output, "day=2025-03-10").iterdir():
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "_publish", crash_after_deleting_old_files)
        table.upsert(make((2, at(5), 21)), ["id"])
    table.upsert(make((2, at(5), 21)), ["id"])
    assert sorted(rows(table.read().drop("ts"))) == [(1, 10), (2, 21), (3, 30)]


def test_converts_kafka_records_to_message_log(spark):
    schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    records = [
        (b"{}", "t", 0, 0, at()),
        (None, "t", 1, 0, at()),
        (b"x", "t", 0, 2**40, at(1)),
    ]
    log = rows(
        broker.to_message_log(from_rows(spark, records, schema)).orderBy("message_id")
    )
    assert [row[1:] for row in log] == [
        ("t", at(), "{}"),
        ("t", at(), None),
        ("t", at(1), "x"),
    ]
    assert len({row[0] for row in log}) == 3
    options = broker.source_options("kafka://a:9092,b:9092", ["t"])
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092"


def test_converts_rows_to_kafka_records(make):
    ((key, value),) = rows(broker.to_kafka_records(make((7, at(5), None)), "id"))
    assert (key, json.loads(value)) == (
        7,
        {"id": 7, "ts": "2025-03-10T00:05:00Z", "amount": None},
    )
    options = {"kafka.bootstrap.servers": "a:9092,b:9092", "topic": "alerts"}
    assert broker.sink_options("kafka://a:9092,b:9092/alerts") == options
    with pytest.raises(ValueError, match="names no topic"):
        broker.sink_options("kafka://a:9092")


def test_scratch_scope_deletes_its_checkpoints_on_exit(spark):
    scratch_root = Path(scratch.get_scratch_root(spark).removeprefix("file:"))
    checkpoints_before = set(scratch_root.glob("rdd-*"))
    with scratch.scratch_scope(spark):
        assert scratch.checkpoint(spark.range(3)).count() == 3
        assert set(scratch_root.glob("rdd-*")) > checkpoints_before
    assert set(scratch_root.glob("rdd-*")) == checkpoints_before
