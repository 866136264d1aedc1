"""Row numbers, ranks and running totals over groups too large for one task.

A window function sorts each group in a single task. These operators instead use evenly sized range
partitions, which may split a group, compute results within each partition, and add offsets from
the other partitions. The offset table has at most two rows per partition.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.operators.joins import join_dimension
from civitally.operators.sizing import fits_broadcast
from civitally.sources.scratch import checkpoint, materialize

# monotonically_increasing_id stores the partition ID above the lower 33 bits.
_IDS_PER_PARTITION = 2**33


def sort_with_salt(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort like ``orderBy``, with a salt that spreads skewed sort keys across tasks."""
    return _with_partition_id(df).orderBy(*order_by, "_origin").drop("_origin")


def with_row_number(
    df: DataFrame, order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` and add a global, 1-based row number as the first column.

    ``df`` is read twice, first to sample the range partition boundaries.
    """
    partitioned = checkpoint(
        _with_partition_id(df)
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1)
    )
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    row_number = F.lit(list(offsets))[F.col("_slice")] + F.col("_place")
    return partitioned.select(row_number.alias(output_col), *df.columns)


def with_descending_rank(
    df: DataFrame, group_cols: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``RANK()`` by descending ``value_col``, nulls last, within each group.

    Ranks are computed from the distinct values and their counts, then joined back, so tied rows
    add only one row to the sort. ``df`` is read more than once.
    """
    # A struct makes the join null-safe, since null fields compare as equal.
    join_key = F.struct(*group_cols, value_col).alias("_tie")
    cumulative_counts = with_running_total(
        df.groupBy(*group_cols, value_col).count(), group_cols, value_col, "count"
    )
    ranks = materialize(
        cumulative_counts.select(
            join_key, (F.col("total") - F.col("running") + 1).alias(output_col)
        )
    )
    return join_dimension(df.select("*", join_key), ranks, ["_tie"]).drop("_tie")


def with_running_total(
    df: DataFrame, group_cols: list[str], order_col: str, amount_col: str
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``amount_col``, and the group ``total``.

    ``order_col`` must be unique within each group.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct("_slice", *group_cols)
    group_window = Window.partitionBy(*group_cols)
    local_window = Window.partitionBy("_slice", *group_cols)
    # Only the first and last group of a partition can span multiple partitions, which bounds the
    # broadcast size.
    offsets = (
        partitioned.groupBy("_slice", *group_cols)
        .agg(F.sum(amount_col).alias("_sum"))
        .select(
            join_key.alias("_part"),
            F.count("*").over(group_window).alias("_slices"),
            (F.sum("_sum").over(group_window.orderBy("_slice")) - F.col("_sum")).alias(
                "_before"
            ),
            (F.sum("_sum").over(group_window) - F.col("_sum")).alias("_elsewhere"),
        )
        .filter(F.col("_slices") > 1)
    )
    return partitioned.join(
        F.broadcast(offsets), join_key == F.col("_part"), "left"
    ).select(
        *df.columns,
        (
            F.sum(amount_col).over(local_window.orderBy(order_col))
            + F.zeroifnull("_before")
        ).alias("running"),
        (F.sum(amount_col).over(local_window) + F.zeroifnull("_elsewhere")).alias(
            "total"
        ),
    )


def with_next_value(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the next higher value of ``value_col``, or null for the highest. Values must be unique."""
    if fits_broadcast(df):
        return df.withColumn(
            output_col, F.lead(value_col).over(Window.orderBy(value_col))
        )
    numbered = with_row_number(df, [value_col], "_position")
    successors = numbered.select(F.col("_position") - 1, value_col).toDF(
        "_position", output_col
    )
    return numbered.join(successors, "_position", "left").drop("_position")


def _with_partition_id(df: DataFrame) -> DataFrame:
    # The partition ID can separate even exact duplicates and is stable across task retries.
    return df.withColumn("_origin", F.spark_partition_id())
