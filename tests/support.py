"""Helpers for building small test datasets and comparing results."""

import importlib.util
import json
import math
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitally.session import configured
from civitally.sources.tables import SCHEMAS, table_path
from civitally.streaming.runner import StreamSettings

MONDAY = datetime(2025, 3, 10, tzinfo=timezone.utc)

_ids = count(1)


def at(minutes=0, **kwargs):
    """Return the timestamp at the given offset from ``MONDAY`` (midnight UTC)."""
    return MONDAY + timedelta(minutes=minutes, **kwargs)


def make_reading(sensor_id, ts, speed, vehicles=1, delay=1, reading_id=None):
    """Build a ``sensor_readings`` row received ``delay`` seconds after its event time."""
    received_at = (ts or MONDAY) + timedelta(seconds=delay)
    return (
        reading_id or next(_ids),
        sensor_id,
        None,
        ts,
        (vehicles, speed, None),
        received_at,
    )


def intersection(sensor_id, zone="Z", limit=50, lat=None, lon=None, roads=None):
    return sensor_id, zone, lat, lon, limit, roads


def make_message(topic, received_at, payload, message_id=None):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return message_id or next(_ids), topic, received_at, text


def make_sensor_message(sensor_id, ts, speed, vehicles=1, delay=1):
    measurements = {"vehicle_count": vehicles, "avg_speed_kmh": speed}
    payload = {
        "sensor_id": sensor_id,
        "timestamp": ts.isoformat(),
        "measurements": measurements,
    }
    return make_message("traffic-sensors", ts + timedelta(seconds=delay), payload)


class DataFolder:
    """A test data directory that appends files to tables in modification-time order."""

    def __init__(self, root: Path):
        self.path = str(root)
        self._files = count(1)

    def add(self, table_name, rows):
        """Append tuples or an Arrow table to a table as a new Parquet file."""
        if not isinstance(rows, pa.Table):
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
            rows = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
        part_number = next(self._files)
        file = Path(table_path(self.path, table_name), f"part-{part_number}.parquet")
        file.parent.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_file = file.with_name(f".{file.name}")
        pq.write_table(rows, temp_file)
        os.utime(temp_file, (part_number, part_number))
        temp_file.rename(file)

    def add_lines(self, table_name, lines, file_name="lines.txt"):
        """Append one row per line to a table of archived text files."""
        self.add(table_name, [(next(_ids), file_name, line) for line in lines])

    def add_text_file(self, table_name, file_name, text):
        file = Path(self.path, table_name, file_name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())

    def copy_from(self, data_dir, *table_names):
        for table_name in table_names:
            self.add(table_name, pq.read_table(table_path(data_dir, table_name)))


def split_table(data_dir, table_name, num_parts):
    """Split a table into contiguous slices, ordered by ``received_at`` if present."""
    table = pq.read_table(table_path(data_dir, table_name))
    if "received_at" in table.column_names:
        table = table.sort_by("received_at")
    part_size = math.ceil(len(table) / num_parts)
    return [table.slice(start, part_size) for start in range(0, len(table), part_size)]


def run_with_crash_before_commit(
    spark, job, data_dir, source_table, folder, output_dir
):
    """Stream a table in three batches, simulating a crash between the second's write and commit."""
    *initial_batches, last_batch = split_table(data_dir, source_table, 3)
    for batch in initial_batches:
        folder.add(source_table, batch)
    settings = StreamSettings(files_per_batch=1)
    with configured(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        job(spark, folder.path, output_dir, settings)
    commit_files = [
        file
        for file in Path(output_dir).rglob("commits/*")
        if "1" in file.name.split(".")
    ]
    assert commit_files
    for file in commit_files:
        file.unlink()
    folder.add(source_table, last_batch)
    return job(spark, folder.path, output_dir, settings)


def list_parquet_files(path):
    """List the Parquet files under ``path`` recursively. Rewritten files have new names."""
    files = sorted(Path(path).rglob("*.parquet"))
    assert files
    return files


def read_output_lines(path):
    """Read all lines from the text part files in a Spark output directory."""
    return [
        line
        for file in Path(path).glob("part-*")
        for line in file.read_text().splitlines()
    ]


def get_reference_sql(job):
    """Return the reference SQL for a job, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    spec = importlib.util.find_spec(module_name)
    return spec and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def query_duckdb(data_dir, sql):
    """Run DuckDB SQL against the tables in ``data_dir`` and return one dict per row."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
                )
        relation = connection.sql(sql)
        columns = relation.columns
        return [dict(zip(columns, row)) for row in relation.fetchall()]


def collect_records(df: DataFrame):
    """Collect a DataFrame as one dict per row, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame):
    return [tuple(record.values()) for record in collect_records(df)]


def max_partition_rows(df: DataFrame):
    """Return the largest partition's row count, evaluating every column as a write would."""
    records = collect_records(df.withColumn("task", F.spark_partition_id()))
    return max(Counter(record["task"] for record in records).values())


def assert_same_rows(actual, expected):
    """Assert rows match in any order, within float tolerance. Either side may be a DataFrame."""
    actual, expected = (
        sorted(_to_tuples(data), key=_sort_key) for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def _to_tuples(data):
    records = collect_records(data) if isinstance(data, DataFrame) else data
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in records
    ]


def _sort_key(row):
    def key(value):
        if value is None or value != value:
            return (0, value is None)
        return (1, float(f"{value:.6f}") if isinstance(value, float) else value)

    return [key(value) for value in row]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
