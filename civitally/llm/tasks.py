"""Run Python functions over Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitally.sources import filesystem
from civitally.sources.scratch import new_folder_path, get_scratch_root

Item = TypeVar("Item")
Rows = Iterator[tuple]

_BATCH_BYTES = 8 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CELL_BYTES = 256
_CONVERSION_BATCH_ROWS = 128

_shipped_to: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    zip_path = new_folder_path(get_scratch_root(spark), package_dir.name) + ".zip"
    hadoop_fs, path = filesystem.resolve(spark, zip_path)
    stream = hadoop_fs.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    hadoop_fs.deleteOnExit(path)
    spark.sparkContext.addPyFile(zip_path)
    _shipped_to.add(spark.sparkContext)


def map_rows(
    df: DataFrame, partition_fn: Callable[[Rows], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``partition_fn`` to each partition via ``mapInArrow``, producing rows of ``schema``.

    Rows are tuples, transferred in batches of bounded byte size regardless of text length. Bounding
    the input batches requires a session config, which is set here unless it is already set.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_weight(
            partition_fn(_iter_rows(batches)), _estimate_row_bytes, _BATCH_BYTES
        ):
            columns = map(pa.array, zip(*rows), arrow_schema.types)
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, flushing each batch once its total weight reaches ``limit``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, _CONVERSION_BATCH_ROWS):
            yield from zip(
                *map(_column_values, batch.slice(start, _CONVERSION_BATCH_ROWS).columns)
            )


def _column_values(column: pa.Array) -> list:
    """Convert an Arrow column to a list, with integer lists as NumPy views instead of lists."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return [cell.values.to_numpy() if cell.is_valid else None for cell in column]
    return column.to_pylist()


def _estimate_row_bytes(row: Sequence) -> int:
    sizes = (
        len(x) if isinstance(x, (str, bytes)) else getattr(x, "nbytes", 0) for x in row
    )
    return sum(sizes) + _CELL_BYTES * len(row)
