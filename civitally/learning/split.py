"""Deterministic train/test splits based on row ID.

``randomSplit`` samples per partition, so its result depends on the data layout. These splits are
stable: reordering, repartitioning or adding rows never changes a row's assignment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.7
SEED = 42

_HASH_RANGE = 2**32


def split_by_last_digit(row_id: Column) -> Column:
    """Split 70/30 on the ID's last digit, so assignments are easy to verify by hand."""
    return _split_label(F.pmod(row_id, F.lit(10)) < 7)


def split_by_hash(
    dataset: str, row_id: Column, train_fraction: float, seed: int
) -> Column:
    """Assign a split by hashing the ID, independently for each dataset and seed."""
    hash_value = F.pmod(
        F.xxhash64(F.lit(seed), F.lit(dataset), row_id), F.lit(_HASH_RANGE)
    )
    return _split_label(hash_value < train_fraction * _HASH_RANGE)


def assign_fold(row_id: Column, num_folds: int, seed: int = SEED) -> Column:
    """Assign a zero-based cross-validation fold by hashing the ID."""
    return F.pmod(F.xxhash64(F.lit(seed), row_id), F.lit(num_folds)).cast("int")


def get_training_rows(examples: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return examples.filter(F.col("side") == TRAIN)


def get_holdout_rows(examples: DataFrame) -> DataFrame:
    """Return the rows held out for evaluation."""
    return examples.filter(F.col("side") == TEST)


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST).alias("side")
