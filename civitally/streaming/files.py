"""Streaming jobs over incoming text files. Late-arriving lines are never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators import air_quality, integers
from civitally.sources.stored import by_hash, single_partition
from civitally.streaming.runner import (
    CATCH_UP,
    StreamRun,
    StreamSettings,
    use_rocksdb_state_store,
)

_TOTALS = ["integers", "bad_lines", "max_value", "total"]


def integer_summary_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Maintain the running maximum, mean and exact distinct count over incoming integer files.

    A single aggregation holds one group for the totals and one per value. Unlike
    ``dropDuplicates``, it combines duplicates before the shuffle, so hot values cause no skew.
    """
    with StreamRun(
        spark, data_dir, output_dir, settings
    ) as run, use_rocksdb_state_store(spark):
        # Every line goes to the null (totals) group; each integer is also grouped by its value.
        group_keys = F.array_distinct(F.array("n", F.lit(None)))
        aggregates = (
            integers.parse_integers(run.read_lines("integer_lines"))
            .withColumns(
                {"value": F.explode(group_keys), "batch_time": F.current_timestamp()}
            )
            .groupBy("value")
            .agg(
                *integers.summary_aggregates(),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        table = run.table(
            "integer_summary", _summarize_batch(aggregates), single_partition()
        )
        merge_batch = partial(table.merge, combine=_merge_summaries)
        run.on_change(
            "integer_summary", aggregates, merge_batch, condense=_summarize_batch
        )
    return _merge_summaries(table.read()).select(
        "integers", "bad_lines", "max_value", integers.mean_value(), "distinct_count"
    )


def pm10_days_over_limit_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
    threshold: float = air_quality.PM10_LIMIT,
) -> DataFrame:
    """Maintain each sensor's count of days over the PM10 threshold as files arrive.

    The state per sensor is the set of those days: at most 366 a year, regardless of duplicates.
    """
    with StreamRun(
        spark, data_dir, output_dir, settings
    ) as run, use_rocksdb_state_store(spark):
        readings = air_quality.parse_readings(run.read_lines("pm10_lines")).filter(
            "valid"
        )
        days_over = (
            F.size(F.collect_set("reading_date")).cast("bigint").alias("days_over")
        )
        counts = (
            air_quality.filter_over_limit(readings, threshold)
            .groupBy("sensor_id")
            .agg(days_over)
        )
        table = run.upsert(
            "pm10_days_over_limit", counts, ["sensor_id"], by_hash("sensor_id")
        )
    return table.read()


def _summarize_batch(changed: DataFrame) -> DataFrame:
    """Return the running totals, with ``distinct_count`` counting values new to this batch."""
    is_totals_row = F.isnull("value")
    return changed.agg(
        *[F.max(F.when(is_totals_row, F.col(name))).alias(name) for name in _TOTALS],
        F.count_if(~is_totals_row & F.col("is_new")).alias("distinct_count"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge a batch summary into the stored summary.

    A replayed batch has the same totals as the stored summary, so it is deduplicated on them.
    """
    line_count = F.col("integers") + F.col("bad_lines")
    deduplicated = summaries.groupBy(*_TOTALS).agg(
        F.max("distinct_count").alias("distinct_count")
    )
    merged = deduplicated.agg(
        *[F.max_by(name, line_count).alias(name) for name in _TOTALS],
        F.sum("distinct_count").alias("distinct_count"),
    )
    return merged.fillna(0, ["integers", "bad_lines", "distinct_count"])
