"""Shared streaming utilities for opening sources, starting queries and awaiting termination."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from civitally.functions import utc
from civitally.operators.sizing import spread
from civitally.session import configured, is_local, shuffle_partitions
from civitally.sources import broker, filesystem, lines
from civitally.sources.scratch import materialize, resolve_output_folder, scratch_scope
from civitally.sources.stored import PartitionSpec, StoredTable
from civitally.sources.tables import SCHEMAS, empty_table, table_path
from civitally.sources.timed import WindowTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Upload only each batch's changelog, and avoid a read before every write.
_ROCKSDB_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}
_RUNNING_FILE_MEMORY_DAYS = 30
_FOR_EVER_DAYS = 36_500
# Jobs starting concurrently must not mistake each other's temporary overrides for session config.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    Attributes:
        source: Input location that overrides the data directory: a path or, for jobs that read
            broker topics, ``kafka://host:port``.
        checkpoint_dir: Checkpoint location; defaults to ``_checkpoints`` in the output directory.
            It is tied to that output, so keep or replace the two together.
        files_per_batch: Maximum files per micro-batch; defaults to all available files. Files are
            read in order of modification time, which must match their rows' arrival order.
        trigger_seconds: Processing-time trigger interval. If unset, the job stops once all
            available input is processed.
        state_partitions: Number of state store partitions; cannot change after the first run.
            Defaults to the session's shuffle partitions, capped at the core count in local mode.
        file_memory_days: How long processed file names are tracked (``maxFileAge``). Files older
            than this, relative to the newest file, are skipped. Defaults to 30 days for a
            long-running job and is otherwise effectively unlimited.
    """

    source: str | None = None
    checkpoint_dir: str | None = None
    files_per_batch: int | None = None
    trigger_seconds: int | None = None
    state_partitions: int | None = None
    file_memory_days: int | None = None


CATCH_UP = StreamSettings()


@dataclass(frozen=True)
class AppendOnlyTable:
    """A file sink table whose metadata log lists the files of committed batches."""

    spark: SparkSession
    path: str
    schema: StructType
    expires: bool = False

    def read(self) -> DataFrame:
        """Read the rows of committed batches, with the partition columns last."""
        # The metadata log may still list files from recently expired days.
        reader = self.spark.read.schema(self.schema).option(
            "ignoreMissingFiles", self.expires
        )
        return reader.parquet(self.path)

    def expire_days(self, subfolder: str, cutoff: date) -> None:
        """Truncate the ``day`` partitions under ``subfolder`` that are older than ``cutoff``."""
        marker_path = f"{self.path}/_expired_until_{subfolder.partition('=')[2]}"
        start_partition = f"day={filesystem.read_marker(self.spark, marker_path)}"
        end_partition = f"day={cutoff}"
        if start_partition >= end_partition:
            return
        empty_df = empty_table(self.spark, self.schema).drop(
            "day", subfolder.partition("=")[0]
        )
        for partition in filesystem.list_folder(self.spark, f"{self.path}/{subfolder}"):
            if start_partition <= partition < end_partition:
                empty_df.write.parquet(
                    f"{self.path}/{subfolder}/{partition}", mode="overwrite"
                )
        filesystem.write_marker(self.spark, marker_path, cutoff.isoformat())


class StreamRun:
    """Context manager that awaits a job's queries on exit and stops them all if one fails."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        settings: StreamSettings,
    ):
        self.folder = resolve_output_folder(spark, output_dir)
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings
        self._queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> "StreamRun":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_type is None:
                self._await_queries()
        finally:
            for query in self._queries.values():
                query.stop()

    def read_table(self, name: str, spread_by: str | None = None) -> DataFrame:
        """Stream an input table, optionally repartitioned by an ID column for expensive work."""
        stream_df = self._parquet(self._location_of(name), name)
        if spread_by is None:
            return stream_df
        return spread(stream_df, spread_by, sized_like=self.read_arrived(name))

    def read_arrived(self, name: str) -> DataFrame:
        """Read an input table's existing files as a batch DataFrame."""
        return self._spark.read.schema(SCHEMAS[name]).parquet(self._location_of(name))

    def read_lines(self, name: str) -> DataFrame:
        """Stream ``file_name`` and ``line`` from text files or line archives, reading each once."""
        location = self._settings.source or lines.locate_lines(
            self._spark, self._data_dir, name
        )
        if lines.is_archive(location):
            return self._parquet(location, name).select("file_name", "line")
        return (
            self._files()
            .text(location, lineSep="\n")
            .select(*lines.text_file_columns())
        )

    def read_topic(self, topic: str) -> DataFrame:
        """Stream a topic's raw messages from the broker or from its archived log."""
        source = self._settings.source
        if source and broker.is_broker(source):
            return broker.stream_topics(self._spark, source, [topic])
        messages = self.read_table("topic_messages", spread_by="message_id")
        return messages.filter(F.col("topic") == topic)

    def follow(self, table: AppendOnlyTable) -> DataFrame:
        """Stream the rows this job appends to ``table`` for use in downstream queries.

        Each downstream batch consists of whole upstream batches, which preserves arrival order.
        """
        if not self._settings.trigger_seconds:
            self._await_queries()
        return self._reader().schema(table.schema).parquet(table.path)

    def watermark_of(self, *names: str) -> datetime:
        """Return the minimum watermark the named queries have reached in committed batches."""
        last_progress = (
            name in self._queries and self._queries[name].lastProgress for name in names
        )
        watermarks = [
            progress and progress["eventTime"].get("watermark")
            for progress in last_progress
        ]
        return (
            min(map(datetime.fromisoformat, watermarks))
            if all(watermarks)
            else utc.EPOCH
        )

    def table(
        self, name: str, template_df: DataFrame, partition_spec: PartitionSpec
    ) -> StoredTable:
        """Return a table in the output directory with the schema of ``template_df``."""
        return StoredTable(
            self._spark, f"{self.folder}/{name}", template_df.schema, partition_spec
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        *partition_specs: PartitionSpec,
        retention: timedelta | None = None,
    ) -> AppendOnlyTable:
        """Append finalized rows exactly once, using Spark's file sink and its metadata log.

        If ``retention`` is set, files written longer ago than that are dropped from the log.
        """
        partition_columns = {spec.name: spec.value for spec in partition_specs}
        output_df = df.withColumns(partition_columns)
        table = AppendOnlyTable(
            self._spark, f"{self.folder}/{name}", output_df.schema, bool(retention)
        )
        writer = output_df.writeStream.partitionBy(*partition_columns).format("parquet")
        if retention:
            writer = writer.option("retention", f"{retention.total_seconds():.0f}s")
        self._start(name, writer.option("path", table.path))
        return table

    def publish(self, name: str, df: DataFrame, key: str, destination: str) -> None:
        """Publish finalized rows as JSON to ``kafka://host:port/topic`` or a JSON Lines directory.

        Kafka delivery is at-least-once, as a restart may replay a batch; files are exactly-once.
        """
        records = broker.to_kafka_records(df, key)
        if broker.is_broker(destination):
            writer = records.writeStream.format("kafka").options(
                **broker.sink_options(destination)
            )
        else:
            writer = (
                records.select("value")
                .writeStream.format("text")
                .option("path", destination)
            )
        self._start(name, writer)

    def on_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each micro-batch's new or updated rows and the batch ID.

        A restart may replay the last batch, so ``handler`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                handler(batch_df, batch_id)

        self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def on_change(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame], None],
        condense: Callable[[DataFrame], DataFrame] = lambda changed: changed,
    ) -> None:
        """Like ``on_batch``, but materialize an aggregation's changed rows for repeated reads.

        ``condense`` first reduces them to what ``handler`` needs. Empty results are skipped.
        """

        def process_changes(batch_df: DataFrame, _: int) -> None:
            changed = materialize(condense(batch_df), reader=self._spark)
            if not changed.isEmpty():
                handler(changed)

        self.on_batch(name, df, process_changes)

    def upsert(
        self, name: str, df: DataFrame, key: list[str], partition_spec: PartitionSpec
    ) -> StoredTable:
        """Upsert the latest value of each aggregation group into a table."""
        table = self.table(name, df, partition_spec)
        self.on_change(name, df, lambda changed: table.upsert(changed, key))
        return table

    def upsert_windows(self, name: str, df: DataFrame, key: list[str]) -> WindowTable:
        """Upsert windowed aggregates; the last column of ``key`` must be the window start."""
        table = WindowTable(self._spark, f"{self.folder}/{name}", df.schema, key[-1])
        self.on_change(name, df, lambda changed: table.upsert(changed, key))
        return table

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint_dir = self._settings.checkpoint_dir or f"{self.folder}/_checkpoints"
        seconds = self._settings.trigger_seconds
        trigger = (
            {"processingTime": f"{seconds} seconds"}
            if seconds
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{checkpoint_dir}/{name}"
        ).trigger(**trigger)
        with _QUERY_START_LOCK:
            num_partitions = (
                self._settings.state_partitions or self._default_state_partitions()
            )
            # A query takes a snapshot of the session config when it starts.
            with configured(
                self._spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
            ):
                self._queries[name] = writer.start()

    def _default_state_partitions(self) -> int:
        # Spark cannot coalesce a stream's shuffle partitions, and each writes files in every batch.
        num_partitions = shuffle_partitions(self._spark)
        num_cores = self._spark.sparkContext.defaultParallelism
        return (
            min(num_partitions, num_cores) if is_local(self._spark) else num_partitions
        )

    def _await_queries(self) -> None:
        active_queries = list(self._queries.values())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]

    def _location_of(self, name: str) -> str:
        return self._settings.source or table_path(self._data_dir, name)

    def _reader(self) -> DataStreamReader:
        default_days = (
            _RUNNING_FILE_MEMORY_DAYS
            if self._settings.trigger_seconds
            else _FOR_EVER_DAYS
        )
        max_age_days = self._settings.file_memory_days or default_days
        return self._spark.readStream.option("maxFileAge", f"{max_age_days}d")

    def _files(self) -> DataStreamReader:
        reader = self._reader()
        max_files = self._settings.files_per_batch
        return reader.option("maxFilesPerTrigger", max_files) if max_files else reader

    def _parquet(self, location: str, name: str) -> DataFrame:
        if filesystem.is_file(self._spark, location):
            # The file source accepts only directories and globs, so match the file with a glob.
            location = f"{location[:-1]}[{location[-1]}]"
        return self._files().schema(SCHEMAS[name]).parquet(location)


def has_started(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether a stream has started on this table, making it read-only for other jobs."""
    return any(
        filesystem.exists(spark, f"{folder}/{subpath}")
        for subpath in (name, f"_checkpoints/{name}")
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Default to RocksDB for queries with unbounded state; session config takes precedence."""
    defaults = {
        f"{_STATE_STORE_PREFIX}.{name}": value
        for name, value in _ROCKSDB_SETTINGS.items()
    }
    unset_options = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return configured(spark, unset_options)
