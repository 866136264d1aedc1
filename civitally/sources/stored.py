"""Partitioned Parquet tables that jobs update incrementally."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.functions import utc
from civitally.operators.rows import all_of
from civitally.session import map_concurrently
from civitally.sources import filesystem, scratch
from civitally.sources.tables import empty_table


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column and the expression that computes its value."""

    name: str
    data_type: str
    value: Column


def by_day(time_col: Column | str) -> PartitionSpec:
    """Partition by UTC day, so date range operations and retention touch only relevant days."""
    return PartitionSpec("day", "date", utc.day(time_col))


def by_hour(time_col: Column | str, whole_days: Collection[str] = ()) -> PartitionSpec:
    """Partition by UTC hour, such as ``2025-03-10T08``, or by day for dates in ``whole_days``."""
    day = utc.day(time_col).cast("string")
    hour = F.format_string("%sT%02d", day, utc.hour_of_day(time_col))
    return PartitionSpec(
        "period", "string", F.when(day.isin(sorted(whole_days)), day).otherwise(hour)
    )


def format_hour_partition(timestamp: datetime) -> str:
    """Format a timestamp as a ``by_hour`` partition value, which sorts right after its day's."""
    return timestamp.astimezone(UTC).isoformat(timespec="hours").removesuffix("+00:00")


def by_week(time_col: Column | str) -> PartitionSpec:
    """Partition by week, using Monday's date as the partition value."""
    return PartitionSpec("week", "date", F.trunc(utc.day(time_col), "week"))


def by_hash(key_col: str, num_buckets: int = 8) -> PartitionSpec:
    """Hash-partition undated state into a fixed number of buckets. A bucket may hold many files."""
    return PartitionSpec("bucket", "int", F.pmod(F.hash(key_col), F.lit(num_buckets)))


def single_partition() -> PartitionSpec:
    """Use one partition, for tables that are always read and rewritten in full."""
    return PartitionSpec("bucket", "int", F.lit(0))


@dataclass(frozen=True)
class StoredTable:
    """A plain Parquet table, updated by overwriting only the affected partitions.

    Spark replaces partitions one at a time, so an interrupted write could lose one. New data is
    therefore staged first, and each write completes any interrupted commit before it starts.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionSpec

    def exists(self) -> bool:
        """Return whether the initial write has been committed."""
        return filesystem.exists(self.spark, self._pending_note)

    def partitions(self) -> set[str]:
        """Return the values of the existing partition folders as strings."""
        entries = (
            name.partition("=")
            for name in filesystem.list_folder(self.spark, self.path)
        )
        return {value for column, _, value in entries if column == self.layout.name}

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        if not filesystem.exists(self.spark, self.path):
            return self._no_rows()
        return self._scan(self.path).select(*self.schema.names)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given ``partitions`` without listing files in any others."""
        if not partitions:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._folder, sorted(partitions)))

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that the rows in ``df`` map to."""
        return self.read_partitions(self.partitions() & self.partitions_of(df))

    def find(self, **filters: object) -> DataFrame:
        """Look up rows by column values, which must determine the single partition to read."""
        literals = {
            name: F.lit(filters[name]).cast(self.schema[name].dataType)
            for name in filters
        }
        partition_df = self.read_beside(self.spark.range(1).withColumns(literals))
        return partition_df.filter(
            all_of(F.col(name) == value for name, value in literals.items())
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return collect_partition_values(df, self.layout.value)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``; existing data stays readable while it is computed."""
        self.replace_partitions(df, recomputed=self.partitions())

    def replace_partitions(
        self, df: DataFrame, regroup: bool = True, recomputed: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions in ``df`` and truncate any other ``recomputed`` partitions.

        Set ``regroup=False`` to skip the rebalance shuffle when copying already large files.
        """
        self.recover()
        stale_partitions = set()
        if recomputed:
            df = scratch.materialize(df)
            stale_partitions = self.partitions_of(
                self.read_partitions(recomputed)
            ) - self.partitions_of(df)
        self._publish(self._laid_out(df) if regroup else self._placed(df))
        self._leave_without_rows(stale_partitions)

    def rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``, which may leave a partition empty."""
        self.recover()
        existing_df = self.read_partitions(self.partitions().intersection(partitions))
        self._rewrite(transform(existing_df), self.partitions_of(existing_df))

    def upsert(
        self, df: DataFrame, key_cols: list[str], keep: Column | None = None
    ) -> None:
        """Upsert ``df`` on ``key_cols``. The input must have one row per key.

        A row that does not satisfy ``keep`` deletes its matching row and is not inserted.
        """

        def get_unmatched_rows(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(df, key_cols, "left_anti")

        if keep is None:
            self._change(
                df, lambda existing_df: get_unmatched_rows(existing_df).unionByName(df)
            )
        else:
            upserts_df = df.filter(keep)
            self.rewrite(
                self.partitions_of(df),
                lambda existing_df: get_unmatched_rows(existing_df).unionByName(
                    upserts_df
                ),
            )

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite affected partitions by applying ``combine`` to their union with ``df``."""
        self._change(df, lambda existing_df: combine(existing_df.unionByName(df)))

    def add_once(
        self,
        df: DataFrame,
        key_cols: list[str],
        batch_id: int,
        combine: Callable[..., DataFrame],
    ) -> None:
        """Merge a batch's sums, one row per key, using ``combine(df, key_cols, *extra_aggs)``.

        Each stored row records the last ``batch`` applied to it, so replays are idempotent.
        """
        batch_df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            unapplied_df = batch_df.join(
                existing_df.filter(F.col("batch") >= batch_id), key_cols, "left_anti"
            )
            return combine(
                existing_df.unionByName(unapplied_df),
                key_cols,
                F.max("batch").alias("batch"),
            )

        self._change(df, merge_batch)

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append rows tagged with their ``batch`` ID. A replay replaces the batch's earlier rows."""
        self.recover()
        df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        is_current_batch = F.col("batch") == batch_id
        if (
            self.exists()
            and not self.read_beside(df).filter(is_current_batch).isEmpty()
        ):
            self._change(
                df,
                lambda existing_df: existing_df.filter(~is_current_batch).unionByName(
                    df
                ),
            )
        else:
            self._append(df)

    def insert_missing(self, df: DataFrame, key_cols: list[str]) -> None:
        """Append rows whose key is not yet in the table, without rewriting existing files."""
        self.recover()
        self._append(df.join(self.read_beside(df), key_cols, "left_anti"))

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to an append-only table; a replay overwrites its earlier output."""
        self._publish(self._placed(df).withColumn("batch", F.lit(batch_id)), "batch")

    def expire(self, time_col: Column, cutoff: datetime, since: str = "") -> int:
        """Delete rows older than ``cutoff`` and return the number deleted.

        The table must be partitioned by the day or hour of ``time_col``. Partitions after
        ``cutoff`` or before ``since`` are neither read nor written. Fully expired partitions are
        truncated rather than dropped.
        """
        self.recover()
        candidate_partitions = [
            period
            for period in self.partitions()
            if since <= period <= format_hour_partition(cutoff)
        ]
        if not candidate_partitions:
            return 0
        partition_counts = (
            self.read_partitions(candidate_partitions)
            .groupBy(self.layout.value.cast("string").alias("period"))
            .agg(
                F.count("*").alias("entries"),
                F.count_if(time_col < cutoff).alias("expired"),
            )
            .filter(F.col("expired") > 0)
            .collect()
        )
        if partially_expired := [
            row.period for row in partition_counts if row.expired < row.entries
        ]:
            self._rewrite(
                self.read_partitions(partially_expired).filter(time_col >= cutoff)
            )
        self._leave_without_rows(
            [row.period for row in partition_counts if row.expired == row.entries]
        )
        return sum(row.expired for row in partition_counts)

    def recover(self) -> None:
        """Complete a staged write that was interrupted while its partitions were being replaced."""
        staging_path, *partitions_to_truncate = filesystem.read_marker(
            self.spark, self._pending_note
        ).split("\t")
        if staging_path:
            self._leave_without_rows(partitions_to_truncate)
            self._publish(self._scan(staging_path))

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending"

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.layout.name}={partition}"

    def _change(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if self.exists():
            self.recover()
            self._rewrite(transform(self.read_beside(df)))
        else:
            self.replace_partitions(transform(self._no_rows()))

    def _rewrite(
        self, df: DataFrame, replaced_partitions: Collection[str] = ()
    ) -> None:
        staging_path = scratch.new_folder_path(f"{self.path}/_changes", "change")
        self._laid_out(df).write.parquet(staging_path)
        partitions_to_truncate = (
            set(replaced_partitions) - self.partitions_of(self._scan(staging_path))
            if replaced_partitions
            else ()
        )
        filesystem.write_marker(
            self.spark,
            self._pending_note,
            "\t".join([staging_path, *partitions_to_truncate]),
        )
        self.recover()
        scratch.delete_scratch_folder(self.spark, staging_path)

    def _append(self, df: DataFrame) -> None:
        self._laid_out(df).write.parquet(
            self.path, mode="append", partitionBy=self.layout.name
        )
        filesystem.write_marker(self.spark, self._pending_note, "")

    def _publish(self, partitioned_df: DataFrame, *subpartition_cols: str) -> None:
        partitioned_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path,
            mode="overwrite",
            partitionBy=[self.layout.name, *subpartition_cols],
        )
        filesystem.write_marker(self.spark, self._pending_note, "")

    def _leave_without_rows(self, partitions: Collection[str]) -> None:
        # Truncate explicitly: dynamic partition overwrite only replaces partitions that get rows.
        empty_df = self._no_rows()

        def truncate_partition(partition: str) -> None:
            empty_df.write.parquet(self._folder(partition), mode="overwrite")

        map_concurrently(self.spark, truncate_partition, partitions)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self.layout.value.alias(self.layout.name))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        # Rebalancing produces one file per small partition and splits large ones across tasks.
        return self._placed(df).hint("rebalance", self.layout.name)

    def _scan(self, folder: str) -> DataFrame:
        partition_schema = StructType.fromDDL(
            f"{self.layout.name} {self.layout.data_type}"
        )
        return self.spark.read.schema(
            StructType([*self.schema, *partition_schema])
        ).parquet(folder)

    def _no_rows(self) -> DataFrame:
        return empty_table(self.spark, self.schema)


def collect_partition_values(df: DataFrame, partition_col: Column) -> set[str]:
    """Collect distinct partition values as strings: one per partition, regardless of row count."""
    return {
        row[0] for row in df.select(partition_col.cast("string")).distinct().collect()
    }
