"""Readers for line-oriented text inputs.

An input is stored in the data folder either as raw text files in ``<name>/`` or as the archive
``<name>.parquet`` with one row per line. Both formats expose the same columns to jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.sources import filesystem
from civitally.sources.tables import LINE_ARCHIVE_SCHEMA, table_path


def locate_lines(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the text file folder if it exists, otherwise the archive path."""
    folder = f"{data_dir}/{name}"
    return folder if filesystem.exists(spark, folder) else table_path(data_dir, name)


def is_archive(location: str) -> bool:
    """Return whether ``location`` refers to a Parquet archive of lines rather than text files."""
    return location.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``file_name``, ``line`` and ``line_order``, the sort key for lines within a file."""
    location = locate_lines(spark, data_dir, name)
    if is_archive(location):
        archive_df = spark.read.schema(LINE_ARCHIVE_SCHEMA).parquet(location)
        return archive_df.select(
            "file_name", "line", F.col("line_id").alias("line_order")
        )
    return read_text_files(spark, location)


def read_text_files(spark: SparkSession, location: str) -> DataFrame:
    """Read text files in parallel splits, returning the same columns as ``read_lines``."""
    sort_key = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return spark.read.text(location, lineSep="\n").select(
        *text_file_columns(), sort_key.alias("line_order")
    )


def text_file_columns() -> list[Column]:
    """Return the ``file_name`` and ``line`` columns for a text scan.

    Lines end in LF or CRLF; a standalone CR within a line is preserved.
    """
    return [
        F.col("_metadata.file_name"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    ]
