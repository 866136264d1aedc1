"""Skew-aware joins between a large fact table and a dimension table of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.sizing import fits_broadcast
from civitally.session import shuffle_partitions
from civitally.sources.scratch import materialize

ROWS_PER_SALT_BUCKET = 200_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MAX_SALT_BUCKETS = 10_000
STREAM_SALT_BUCKETS = 16
# Minimum number of historical rows needed to reliably detect a stream's hot keys.
MIN_HISTORY_ROWS = 10_000
# Maximum number of 64-bit words in a key bitmap, which bounds the broadcast size.
_BITMAP_WORDS = 2**20

_SALT_COLUMN = "_shard"
_SALT_COUNT_COLUMN = "_shards"


class HotKeySalter:
    """Salts the most frequent join keys to spread their rows over multiple buckets.

    Only the hot keys' dimension rows are replicated, once per bucket, so that side barely grows.
    """

    def __init__(
        self,
        facts: DataFrame,
        key: list[str],
        rows_per_shard: int = ROWS_PER_SALT_BUCKET,
    ):
        num_buckets = F.least(
            F.ceil(F.col("count") / rows_per_shard), F.lit(MAX_SALT_BUCKETS)
        )
        self._key = key
        self._hot_keys = materialize(
            facts.groupBy(*key)
            .count()
            .filter(F.col("count") > rows_per_shard)
            .orderBy(F.desc("count"), *key)
            .limit(MAX_HOT_KEYS)
            .select(
                F.struct(*key).alias("_hot_key"),
                num_buckets.cast("int").alias(_SALT_COUNT_COLUMN),
            )
        )
        self.join_key = [*key, _SALT_COLUMN]
        self.facts = self.deal(facts)

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row of a batch or streaming DataFrame to one of its key's salt buckets."""
        return _salt_facts(self._with_shard_count(df))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each ``dimension`` row once per salt bucket of its key."""
        return _replicate_dimension(self._with_shard_count(dimension))

    def _with_shard_count(self, df: DataFrame) -> DataFrame:
        # Struct equality compares fields null-safely, so a hot null key is salted too.
        join_condition = F.struct(*self._key) == F.col("_hot_key")
        joined = df.join(F.broadcast(self._hot_keys), join_condition, "left").drop(
            "_hot_key"
        )
        return joined.withColumn(
            _SALT_COUNT_COLUMN, F.coalesce(_SALT_COUNT_COLUMN, F.lit(1))
        )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: list[str],
    how: str = "left",
    history: DataFrame | None = None,
) -> DataFrame:
    """Join batch or streaming ``facts`` to ``dimension``, avoiding skew from hot keys.

    A dimension within the broadcast limit is broadcast. Otherwise, a batch join salts its hot keys.
    A streaming join allocates salt buckets at startup, in proportion to each key's frequency in
    ``history``, a batch of past rows; without enough history it salts every key.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    salter = (
        _build_salter_from_history(history, key)
        if facts.isStreaming
        else HotKeySalter(facts, key)
    )
    if salter:
        salted_facts = salter.deal(facts)
        replicated_dimension = salter.replicate(dimension)
    else:
        num_buckets = F.lit(STREAM_SALT_BUCKETS)
        salted_facts = _salt_facts(facts.withColumn(_SALT_COUNT_COLUMN, num_buckets))
        replicated_dimension = _replicate_dimension(
            dimension.withColumn(_SALT_COUNT_COLUMN, num_buckets)
        )
    return salted_facts.join(replicated_dimension, [*key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def split_by_keys(
    df: DataFrame, other_df: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``other_df`` and rows whose key definitely is not.

    Keys are tested against a broadcast bitmap (a single-hash Bloom filter), so ``df`` is not
    shuffled.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(*key), 6), F.lit(_BITMAP_WORDS))
    bit_index = F.pmod(F.xxhash64(*key), F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_set = F.getbit(F.zeroifnull("_bits"), bit_index) == 1
    return joined.filter(is_set).select(*df.columns), joined.filter(~is_set).select(
        *df.columns
    )


def prune_dimension(
    dimension: DataFrame, facts: DataFrame, key: list[str]
) -> DataFrame:
    """Prune a dimension too large to broadcast to the rows that may match a small batch of facts."""
    if fits_broadcast(dimension):
        return dimension
    return materialize(split_by_keys(dimension, facts, key)[0])


def _build_salter_from_history(
    history: DataFrame | None, key: list[str]
) -> HotKeySalter | None:
    if history is None or (num_rows := history.count()) < MIN_HISTORY_ROWS:
        return None
    return HotKeySalter(
        history, key, num_rows // shuffle_partitions(history.sparkSession) + 1
    )


def _salt_facts(facts: DataFrame) -> DataFrame:
    # Salt by partition id: unlike a random salt, it is stable across task retries, and unlike a
    # row hash, it can spread duplicate rows over different buckets.
    salt = F.pmod(F.spark_partition_id(), F.col(_SALT_COUNT_COLUMN))
    return facts.withColumn(_SALT_COLUMN, salt).drop(_SALT_COUNT_COLUMN)


def _replicate_dimension(dimension: DataFrame) -> DataFrame:
    salts = F.sequence(F.lit(0), F.col(_SALT_COUNT_COLUMN) - 1)
    return dimension.withColumn(_SALT_COLUMN, F.explode(salts)).drop(_SALT_COUNT_COLUMN)
