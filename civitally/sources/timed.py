"""Time-partitioned tables in which a stream updates only recent partitions."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.functions import utc
from civitally.sources import filesystem
from civitally.sources.stored import (
    StoredTable,
    by_hour,
    collect_partition_values,
    format_hour_partition,
)


@dataclass(frozen=True)
class WindowTable:
    """A table updated by a stream and partitioned by the hour of its ``time`` column.

    A micro-batch therefore rewrites only the hours that are still open. Past days backfilled in a
    single batch get one partition each. Writes have the same semantics as in ``StoredTable``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time: str

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._table(whole_days=()).read()

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions covering the hours in ``df``; they may include other hours too."""
        return self._as_stored().read_beside(df)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in ``[start, end)``, listing files only in the matching partitions."""
        start_hour = format_hour_partition(start)
        end_hour = format_hour_partition(end)
        partitions = [
            p for p in self._stored_periods() if start_hour[: len(p)] <= p <= end_hour
        ]
        in_range = (F.col(self.time) >= start) & (F.col(self.time) < end)
        return self._table(whole_days=()).read_partitions(partitions).filter(in_range)

    def upsert(self, df: DataFrame, key: list[str], keep: Column | None = None) -> None:
        """Upsert ``df`` by ``key``. The input must have one row per key."""
        self._taking(df).upsert(df, key, keep)

    def add_once(
        self,
        df: DataFrame,
        key: list[str],
        batch_id: int,
        combine: Callable[..., DataFrame],
    ) -> None:
        """Idempotently add a batch's sums to the stored sums."""
        self._taking(df).add_once(df, key, batch_id, combine)

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently append a batch's rows."""
        self._taking(df).append_once(df, batch_id)

    def compact(self, start: datetime, end: datetime) -> None:
        """Compact small files in the hourly partitions that end within ``(start, end]``."""
        hours = {partition for partition in self._stored_periods() if "T" in partition}
        if closed_hours := {
            hour
            for hour in hours
            if format_hour_partition(start) <= hour < format_hour_partition(end)
        }:
            self._as_stored().rewrite(closed_hours, lambda df: df)

    def expire(self, cutoff: datetime) -> None:
        """Delete rows older than ``cutoff``, without rescanning days that have already expired."""
        marker_path = f"{self.path}/_expired_until"
        expired_until = filesystem.read_marker(self.spark, marker_path)
        cutoff_day = format_hour_partition(cutoff).partition("T")[0]
        self._as_stored().expire(F.col(self.time), cutoff, expired_until)
        if cutoff_day > expired_until:
            filesystem.write_marker(self.spark, marker_path, cutoff_day)

    def _taking(self, df: DataFrame) -> StoredTable:
        partitions = self._stored_periods()
        batch_days = collect_partition_values(df, utc.day(self.time))
        stored_days = {p.partition("T")[0] for p in partitions}
        backfill_days = batch_days - stored_days - {max(batch_days, default=None)}
        return self._table((batch_days & partitions) | backfill_days)

    def _as_stored(self) -> StoredTable:
        return self._table([p for p in self._stored_periods() if "T" not in p])

    def _stored_periods(self) -> set[str]:
        return self._table(whole_days=()).partitions()

    def _table(self, whole_days: Collection[str]) -> StoredTable:
        return StoredTable(
            self.spark, self.path, self.schema, by_hour(self.time, whole_days)
        )
