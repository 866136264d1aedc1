"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    fs, path = resolve(spark, location)
    return fs.isFile(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = resolve(spark, folder)
    if not fs.exists(path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(path)]


def get_fingerprint(spark: SparkSession, location: str) -> tuple[int, int, int]:
    """Return a location's file count, total size and modification time for change detection."""
    fs, path = resolve(spark, location)
    summary = fs.getContentSummary(path)
    status = fs.getFileStatus(path)
    return summary.getFileCount(), summary.getLength(), status.getModificationTime()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Write one line of text to a marker file, overwriting any previous contents."""
    fs, path = resolve(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the text written by ``write_marker``, or an empty string if the file is missing."""
    fs, path = resolve(spark, location)
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
