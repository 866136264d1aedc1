"""Exact quantiles per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.operators.ordering import with_running_total


def exact_quantile(
    counts: DataFrame, group_cols: list[str], value_col: str, probability: float
) -> DataFrame:
    """Return each group's ``total`` count and linearly interpolated ``quantile``.

    ``counts`` has one row per group and value, with its frequency in ``count``. Spark's
    ``percentile`` holds all of a group's values in one task's memory; here they stay distributed
    and only the two adjacent to the quantile position are selected.
    """
    cumulative_counts = with_running_total(counts, group_cols, value_col, "count")
    position = probability * (F.col("total") - 1)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running") > index, F.col(value_col)))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    quantile = lower + (position - F.floor(position)) * (upper - lower)
    return cumulative_counts.groupBy(*group_cols, "total").agg(
        quantile.alias("quantile")
    )
