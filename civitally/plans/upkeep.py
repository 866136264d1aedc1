"""Maintenance jobs for the stored traffic collections. Each is safe to rerun if interrupted."""

from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions import utc
from civitally.operators.rows import union_all
from civitally.session import run_concurrently
from civitally.sources import filesystem
from civitally.sources.scratch import resolve_output_folder
from civitally.sources.stored import StoredTable, by_day
from civitally.traffic import store
from civitally.traffic.city import City
from civitally.traffic.messages import sensor_readings
from civitally.traffic.windows import PATTERN_KEY, summarize_zone_hours


def raw_traffic_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new sensor messages into the raw table, applying corrections and retention.

    Every run also ingests newly archived readings.
    """
    city = City(spark, data_dir)
    raw_traffic = store.RawTraffic(spark, resolve_output_folder(spark, output_dir))
    now = max(city.now, utc.get_max_timestamp(city.messages, "received_at"))
    raw_traffic.merge(city.readings(), sensor_readings(city.messages), now)
    raw_traffic.expire(now)
    return raw_traffic.read()


def incident_reports_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the reports in ``data_dir`` into the incidents table and drop expired incidents."""
    incidents = store.Incidents(spark, resolve_output_folder(spark, output_dir))
    incidents.apply(City(spark, data_dir).incident_reports)
    return incidents.read()


def traffic_patterns_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new sensor messages into the pattern table; only the first run reads the archive."""
    city = City(spark, data_dir)
    patterns = store.Patterns(spark, resolve_output_folder(spark, output_dir))
    if not patterns.table.exists():
        patterns.rebuild(city.readings(), city.intersections)
    patterns.add_messages(city.messages, city.intersections)
    return patterns.read().select(*PATTERN_KEY, "readings", "avg_speed", "speed_stddev")


def retention_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply retention to the four collections and return retained and expired row counts.

    Each collection first ingests new data from ``data_dir``, so the aggregates still include
    readings that are about to expire. Retention is also applied to the merge jobs' tables in the
    same output folder.
    """
    city = City(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    for merge_target in (
        store.RawTraffic(spark, folder),
        store.Incidents(spark, folder),
    ):
        if merge_target.table.exists():
            merge_target.expire(city.now)
    retention_steps = [
        partial(_apply_retention, collection, city.now)
        for collection in _build_dated_collections(city, folder)
    ]
    return union_all(
        run_concurrently(
            spark, *retention_steps, partial(_persist_patterns, city, folder)
        )
    )


class _Collection(NamedTuple):
    name: str
    table: StoredTable
    contents: DataFrame
    time: Column
    retention: timedelta
    is_copy: bool = False


def _build_dated_collections(city: City, folder: str) -> list[_Collection]:
    def build_log_collection(
        name: str, df: DataFrame, time_col: Column, retention: timedelta
    ) -> _Collection:
        table = StoredTable(city.spark, f"{folder}/{name}", df.schema, by_day(time_col))
        return _Collection(name, table, df, time_col, retention, is_copy=True)

    hourly_table = store.hourly_table(city.spark, folder)
    hourly_df = summarize_zone_hours(city.readings(), city.intersections)
    hour_start = F.col("hour_start")
    reports_df = city.incident_reports
    return [
        build_log_collection(
            "raw_traffic_data",
            city.archive,
            F.coalesce("ts", "received_at"),
            store.RAW_RETENTION,
        ),
        _Collection(
            "aggregated_hourly",
            hourly_table,
            hourly_df,
            hour_start,
            store.HOURLY_RETENTION,
        ),
        build_log_collection(
            "incident_reports",
            reports_df,
            F.col("reported_at"),
            store.INCIDENT_RETENTION,
        ),
    ]


def _apply_retention(collection: _Collection, now: datetime) -> DataFrame:
    name, table, source_df, time_col, retention, is_copy = collection
    marker_path = f"{table.path}/_swept_until"
    cutoff = now - retention
    if previous_cutoff := filesystem.read_marker(table.spark, marker_path):
        # Skip rows expired by an earlier run so they are not reingested and counted twice.
        source_df = source_df.filter(
            time_col >= min(datetime.fromisoformat(previous_cutoff), cutoff)
        )
    if table.exists():
        table.recover()
        count_expr = F.count("*") if is_copy else F.sum("readings")
        source_df = _filter_days_with_new_rows(table, source_df, count_expr)
    table.replace_partitions(source_df, regroup=not is_copy)
    expired_count = table.expire(time_col, cutoff)
    filesystem.write_marker(table.spark, marker_path, cutoff.isoformat())
    return _build_retention_report(name, table.read(), expired_count)


def _filter_days_with_new_rows(
    table: StoredTable, source_df: DataFrame, count_expr: Column
) -> DataFrame:
    day_col = table.layout.value.cast("string")
    stored_counts, source_counts = (
        dict(df.groupBy(day_col).agg(count_expr).collect())
        for df in (table.read(), source_df)
    )
    return source_df.filter(
        day_col.isin(
            [
                day
                for day, count in source_counts.items()
                if count > stored_counts.get(day, 0)
            ]
        )
    )


def _persist_patterns(city: City, folder: str) -> DataFrame:
    patterns = store.Patterns(city.spark, folder)
    patterns.follow_archive(city.readings(), city.intersections)
    return _build_retention_report("traffic_patterns", patterns.read(), expired=0)


def _build_retention_report(
    name: str, retained_df: DataFrame, expired: int
) -> DataFrame:
    return retained_df.agg(
        F.lit(name).alias("collection_name"),
        F.count("*").alias("kept"),
        F.lit(expired).cast("bigint").alias("expired"),
    )
