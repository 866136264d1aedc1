"""Corpus joins: a salted join for skewed keys, and prefiltered joins that shuffle few texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.operators.joins import split_by_keys
from civitally.operators.sizing import fits_broadcast
from civitally.session import shuffle_partitions
from civitally.sources.scratch import materialize

_MIN_ROWS_PER_SHARD = 128


def join_to_groups(
    df: DataFrame,
    groups: DataFrame,
    on: str,
    size: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, a materialized table with one row per join key ``on``.

    The ``size`` column holds each key's row count. Keys with more rows than the average partition
    are salted by ``spread_by`` to distribute them over several tasks. There are fewer such keys
    than partitions, which bounds the size of the broadcast list of skewed keys.
    """
    if fits_broadcast(groups):
        return df.join(F.broadcast(groups), on, how)
    total_rows = groups.agg(F.sum(size)).first()[0] or 0
    rows_per_shard = max(
        total_rows // shuffle_partitions(df.sparkSession) + 1, _MIN_ROWS_PER_SHARD
    )
    skewed_keys = (
        groups.filter(F.col(size) > rows_per_shard)
        .groupBy(F.xxhash64(on).alias("_large"))
        .agg(F.ceil(F.max(size) / rows_per_shard).alias("_shards"))
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.join(
            F.broadcast(skewed_keys), F.xxhash64(on) == F.col("_large"), "left"
        )
        return joined.select(*input_df.columns, salt.alias("_shard"))

    n_shards = F.coalesce("_shards", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), n_shards))
    replicated_groups = add_salt(groups, F.explode(F.sequence(F.lit(0), n_shards - 1)))
    return salted_df.join(replicated_groups, [on, "_shard"], how).drop("_shard")


def prefiltered_inner_join(
    df: DataFrame, lookup: DataFrame, on: str = "key"
) -> DataFrame:
    """Inner join a wide ``df`` to a materialized ``lookup`` that matches a minority of its rows.

    A bitmap of the lookup keys filters out most unmatched rows before the shuffle.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on)
    candidates, _ = split_by_keys(df, lookup, [on])
    return candidates.join(lookup, on)


def join_and_deduplicate(
    df: DataFrame, lookup: DataFrame, is_duplicate: Column
) -> DataFrame:
    """Run ``prefiltered_inner_join`` and keep one row per key.

    Only keys flagged by ``is_duplicate`` in ``lookup`` go through deduplication.
    """
    if lookup.filter(is_duplicate).isEmpty():
        return prefiltered_inner_join(df, lookup)
    deduplicated = prefiltered_inner_join(
        df, materialize(lookup.filter(is_duplicate))
    ).dropDuplicates(["key"])
    return prefiltered_inner_join(df, lookup.filter(~is_duplicate)).union(deduplicated)


def prefiltered_left_join(
    df: DataFrame, lookup: DataFrame, on: str = "key"
) -> DataFrame:
    """Left join ``df`` to ``lookup``; rows excluded by the key bitmap bypass the shuffle.

    See ``prefiltered_inner_join`` for the expected inputs.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, "left")
    candidates, unmatched = split_by_keys(df, lookup, [on])
    return candidates.join(lookup, on, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def replicate_rows(df: DataFrame, key: Column, changes: DataFrame) -> DataFrame:
    """Replicate or drop rows so each ``key`` in ``changes`` goes from ``rows`` to ``copies`` rows.

    Keys with zero copies are dropped, and unlisted keys are unchanged. ``df`` may have any column
    names. Duplicate rows are only aggregated when ``copies`` is not a multiple of ``rows``.
    """
    changes = materialize(changes.filter(F.col("copies") != F.col("rows")))
    keyed = df.select(key, F.struct("*").alias("row"))
    has_remainder = F.col("copies") % F.col("rows") != 0
    copies_per_row = F.when(has_remainder, 0).otherwise(
        F.coalesce(F.col("copies") / F.col("rows"), F.lit(1))
    )
    with_counts = prefiltered_left_join(keyed, changes).select(
        "row", copies_per_row.cast("int").alias("copies")
    )
    if not changes.filter(has_remainder).isEmpty():
        with_counts = with_counts.union(
            prefiltered_inner_join(keyed, materialize(changes.filter(has_remainder)))
            .groupBy("key", "copies")
            .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
            .select("row", F.col("copies").cast("int"))
        )
    return with_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def deduplicate_or_drop(
    df: DataFrame, key: Column, flags: DataFrame, keep_col: str
) -> DataFrame:
    """For each ``key`` in ``flags``, keep one row if any ``keep_col`` is true, else drop all."""
    copies = F.max(F.col(keep_col).cast("long")).alias("copies")
    return replicate_rows(
        df, key, flags.groupBy("key").agg(F.count("*").alias("rows"), copies)
    )
