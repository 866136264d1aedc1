"""Jobs that process a sparse square matrix and a vector, stored as one table of tagged elements."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators import sparse
from civitally.sources.exports import export_parquet
from civitally.sources.scratch import materialize, resolve_output_folder
from civitally.sources.tables import read_table

log = logging.getLogger(__name__)


def matrix_vector_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the matrix-vector product and write it to Parquet, with a value for every index."""
    product_df = sparse.multiply(*_load_operands(spark, data_dir))
    return export_parquet(
        _with_row_index(product_df),
        f"{resolve_output_folder(spark, output_dir)}/product",
    )


def matrix_power_iteration(
    spark: SparkSession, data_dir: str, steps: int = 20
) -> DataFrame:
    """Approximate the dominant eigenvector by power iteration, starting from the input vector."""
    return _with_row_index(
        sparse.power_iteration(*_load_operands(spark, data_dir), steps)
    )


def _load_operands(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    elements_df = read_table(spark, data_dir, "matrix_elements")
    is_valid = sparse.is_valid_element()
    log.info("Left out %d invalid elements", elements_df.filter(~is_valid).count())
    valid_df = elements_df.filter(is_valid)
    return sparse.extract_matrix(valid_df), materialize(sparse.extract_vector(valid_df))


def _with_row_index(vector_df: DataFrame) -> DataFrame:
    return vector_df.select(F.col("j").alias("i"), "x")
