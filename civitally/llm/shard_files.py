"""Streaming shard file I/O for Spark tasks, on any filesystem that PyArrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from civitally.sources import filesystem

_MANIFEST = "manifest.parquet"
_BUFFER_BYTES = 2**20


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI with scheme and host, so it resolves identically on every node."""
    hadoop_fs, path = filesystem.resolve(spark, folder)
    return hadoop_fs.makeQualified(path).toString()


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's qualified URI, raising ``FileExistsError`` if it is not empty."""
    if filesystem.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    return qualify_path(spark, folder)


def shard_name(suffix: str) -> str:
    """Return the current partition's shard file name, which is stable across task retries."""
    return f"shard-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    arrow_fs, path = _resolve_filesystem(folder)
    arrow_fs.create_dir(path)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}.open"
    try:
        with arrow_fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            yield stream
    except BaseException:
        arrow_fs.delete_file(temp_path)
        raise
    arrow_fs.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)


def write_manifest(shards: DataFrame, folder: str) -> DataFrame:
    """Write and return the manifest, triggering the tasks that write the shards.

    Spark commits the rows from only one attempt of each task.
    """
    shards.write.parquet(f"{folder}/{_MANIFEST}")
    return read_manifest(shards.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest written by ``write_manifest``."""
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
