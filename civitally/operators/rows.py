"""Row-level DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(lambda left, right: left & right, conditions)


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With ``withColumns``, predicate pushdown inlines a column's expression into every downstream
    filter on it, so a payload is parsed once per condition. A generator acts as an optimizer barrier.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def latest_per_key(
    df: DataFrame, key_cols: list[str], version_cols: list[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the latest row according to ``version_cols``.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of the
    number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    if len(version_cols) == 1:
        # Per-column max_by lets numeric and temporal types use hash rather than sort aggregation.
        latest = F.struct(
            *[F.max_by(name, *version_cols).alias(name) for name in value_cols]
        )
    else:
        latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols))
    deduplicated = df.groupBy(*key_cols).agg(latest.alias("latest"))
    return deduplicated.select(*key_cols, "latest.*").select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
