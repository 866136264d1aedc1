"""Size-based heuristics for broadcasting and partitioning."""

from pyspark.sql import DataFrame, SparkSession

from civitally.session import clone_session, shuffle_partitions, get_conf_bytes

# At or above this many bytes per core, the scan has enough splits to keep every core busy.
_SPLITS_WELL_BYTES = 16 * 2**20
# Minimum compressed input size that justifies the overhead of a task.
_MIN_TASK_BYTES = 128 * 2**10
# Every training partition sends a histogram per tree node, so tiny partitions are inefficient.
_FEWEST_ROWS, _MOST_ROWS = 25_000, 1_000_000
_EARLY_PARTITIONS = 64
# A task buffers its rows once per sort order required by its window functions.
SORTED_ROWS_PER_TASK = 500_000
# A task keeps aggregation state for every group, which takes many times its compressed input size.
GROUPED_BYTES_PER_TASK = 16 * 2**20
_TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a batch DataFrame, based on its file sizes.

    The estimate ignores row fan-out, so ``materialize`` a DataFrame that explodes its input first.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def spread(
    df: DataFrame, id_col: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input with few splits by ``id_col`` to parallelize expensive per-row work.

    Spark splits files by size, so a highly compressed file would be parsed or trained on by a
    single task. Large inputs are returned unchanged, without a shuffle. Streams have no size
    estimate, so pass a batch DataFrame as ``sized_like`` to use its size instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df if sized_like is None else sized_like)
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= cores * _SPLITS_WELL_BYTES:
        return df
    return df.repartition(num_partitions, id_col)


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partition count for sorting a stored table, or a smaller one derived from it.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition
    count, so rows per task would grow with the input. Small tables still use several cores.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        row_count // SORTED_ROWS_PER_TASK + 1, min(cores, row_count // _FEWEST_ROWS)
    )


def create_sized_session(df: DataFrame) -> SparkSession:
    """Create a session that scans, aggregates and joins a stored table in tasks of bounded size.

    An explicit repartition would shuffle the rows before partial aggregation. Existing settings
    that already produce smaller tasks are preserved.
    """
    spark = df.sparkSession
    size_conf = {
        key: str(min(get_conf_bytes(spark, key), GROUPED_BYTES_PER_TASK))
        for key in _TASK_BYTES_SETTINGS
    }
    num_partitions = max(shuffle_partitions(spark), estimate_sort_partitions(df))
    return clone_session(
        spark, {**size_conf, "spark.sql.shuffle.partitions": str(num_partitions)}
    )


def repartition_deterministically(
    df: DataFrame, key: list[str], row_count: int
) -> DataFrame:
    """Repartition and sort by ``key``, independently of file layout and session settings.

    MLlib draws bin edges and bootstrap samples per partition, so reproducible trees require a
    deterministic layout. Partitions are small for small inputs, to improve parallelism, and grow
    with the input up to a fixed size.
    """
    num_partitions = (
        min(row_count // _FEWEST_ROWS, max(_EARLY_PARTITIONS, row_count // _MOST_ROWS))
        + 1
    )
    return df.repartition(num_partitions, *key).sortWithinPartitions(*key)
