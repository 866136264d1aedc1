"""Sparse matrix-vector products implemented as joins.

A matrix is a DataFrame of cells ``(i, j, val)`` and a vector is a DataFrame of entries ``(j, x)``.
Duplicate cells are summed, vector indices are unique, and missing entries are zero.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions.text import is_finite
from civitally.operators.joins import HotKeySalter, join_dimension
from civitally.operators.sizing import get_broadcast_threshold
from civitally.session import cached, shuffle_partitions
from civitally.sources.scratch import materialize

_ENTRY_BYTES = 16
# Products are chained without rescaling as long as they cannot overflow or underflow a double.
_MAX_CHAINED_PRODUCTS = 5
_EXPONENT_HEADROOM = 900
_SUM_GROWTH_BITS = 64


def is_valid_element() -> Column:
    """Check whether a tagged element is a valid matrix cell or vector entry."""
    is_matrix_cell = (F.col("kind") == "matrix") & F.col("i").isNotNull()
    return (
        is_finite(F.col("val"))
        & F.col("j").isNotNull()
        & (is_matrix_cell | (F.col("kind") == "vector"))
    )


def extract_matrix(elements: DataFrame) -> DataFrame:
    """Extract the matrix from valid tagged elements."""
    return elements.filter(F.col("kind") == "matrix").select("i", "j", "val")


def extract_vector(elements: DataFrame) -> DataFrame:
    """Extract the vector from valid tagged elements, summing entries with the same index."""
    entries = elements.filter(F.col("kind") == "vector")
    return _sum_by_index(entries.select("j", F.col("val").alias("x")))


def multiply(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Return the product, with an entry (possibly zero) for every index in either operand."""
    term = F.struct(
        F.col("i").alias("j"), (F.col("val") * F.zeroifnull("x")).alias("x")
    )
    zero = F.struct("j", F.lit(0.0).alias("x"))
    entries = F.when(F.isnull("x"), F.array(term, zero)).otherwise(F.array(term))
    terms = join_dimension(matrix, vector, ["j"]).select(F.inline(entries))
    return _sum_by_index(terms.unionByName(_zeros_like(vector)))


def power_iteration(
    matrix: DataFrame, vector: DataFrame, num_iterations: int
) -> DataFrame:
    """Multiply ``num_iterations`` times and L2-normalize the result; a zero vector stays zero.

    Only the direction of intermediate vectors matters, so they are periodically rescaled by a power
    of two, which is exact, and normalized once at the end.
    """
    # Row-major storage sums a row's terms before the shuffle; a long row spans several files.
    row_partitioned = (
        matrix.repartitionByRange("i", "j")
        .groupBy("i", "j")
        .agg(F.sum("val").alias("val"))
    )
    cells = materialize(
        row_partitioned.filter(F.col("val") != 0).sortWithinPartitions("i", "j")
    )
    min_exponent, max_exponent = _exponent_range(cells, "val")
    bits_per_product = max_exponent - min_exponent + _SUM_GROWTH_BITS
    rescale_interval = max(
        1, min(_MAX_CHAINED_PRODUCTS, _EXPONENT_HEADROOM // bits_per_product)
    )

    matrix_indices = matrix.select(F.explode(F.array("i", "j")).alias("j"))
    indices = materialize(matrix_indices.union(vector.select("j")).distinct())
    current = _rescale_vector(vector)
    with _prepare_multiplier(
        _scale_by_exponent(cells, "val", max_exponent), indices.count()
    ) as matvec:
        for iteration in range(0, num_iterations, rescale_interval):
            for _ in range(min(rescale_interval, num_iterations - iteration)):
                current = matvec(current)
            current = _rescale_vector(materialize(current))
    norm = current.agg(F.sqrt(F.sum(F.col("x") * F.col("x")))).first()[0]
    normalized = current.withColumn("x", F.col("x") / (norm or 1.0))
    return _sum_by_index(normalized.unionByName(_zeros_like(indices)))


@contextmanager
def _prepare_multiplier(
    cells: DataFrame, dimension: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare the matrix once and yield a multiplier that only broadcasts or shuffles vectors."""
    spark = cells.sparkSession
    if dimension * _ENTRY_BYTES <= get_broadcast_threshold(spark):
        yield lambda vector: _sum_by_index(
            _compute_partial_products(cells.join(F.broadcast(vector), "j"))
        )
        return
    salter = HotKeySalter(cells, ["j"])
    join_key = salter.join_key
    column_partitioned = salter.facts.repartition(
        shuffle_partitions(spark), *join_key
    ).sortWithinPartitions(*join_key)
    with cached(column_partitioned):
        hinted_matrix = column_partitioned.hint("merge")
        yield lambda vector: _sum_by_index(
            _compute_partial_products(
                hinted_matrix.join(salter.replicate(vector), join_key)
            )
        )


def _compute_partial_products(joined: DataFrame) -> DataFrame:
    return joined.select(F.col("i").alias("j"), (F.col("val") * F.col("x")).alias("x"))


def _sum_by_index(entries: DataFrame) -> DataFrame:
    return entries.groupBy("j").agg(F.sum("x").alias("x"))


def _zeros_like(vector: DataFrame) -> DataFrame:
    return vector.withColumn("x", F.lit(0.0))


def _exponent_range(df: DataFrame, value_col: str) -> tuple[int, int]:
    """Return the binary exponents of the smallest and largest absolute values in a column."""
    min_abs, max_abs = df.agg(F.min(F.abs(value_col)), F.max(F.abs(value_col))).first()
    return math.frexp(min_abs or 1.0)[1], math.frexp(max_abs or 1.0)[1]


def _scale_by_exponent(df: DataFrame, value_col: str, exponent: int) -> DataFrame:
    return df.withColumn(value_col, F.col(value_col) / math.ldexp(1.0, exponent - 1))


def _rescale_vector(vector: DataFrame) -> DataFrame:
    return _scale_by_exponent(vector, "x", _exponent_range(vector, "x")[1])
