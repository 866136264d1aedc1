"""Store intermediate results on shared cluster storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from civitally.session import is_local
from civitally.sources import filesystem

# Folders allocated by this process. Only these are ever deleted.
_owned_folders: set[str] = set()
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")
_TABLES_FOLDER_NAME = f"tables-{uuid.uuid4().hex}"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="civitally-"))
    return sc.getCheckpointDir()


def new_folder_path(parent: str, prefix: str) -> str:
    """Generate and register a unique folder path without creating the folder."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch folder path."""
    return output_dir or new_folder_path(get_scratch_root(spark), "output")


def delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder owned by this process, such as one allocated by ``new_folder_path``."""
    if folder not in _owned_folders:
        raise ValueError(f"{folder} was not made by this run.")
    fs, path = filesystem.resolve(spark, folder)
    fs.delete(path, True)
    _owned_folders.remove(folder)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables. DataFrames backed by them become unusable."""
    root = get_scratch_root(spark)
    for folder in [path for path in _owned_folders if path.rpartition("/")[0] == root]:
        delete_scratch_folder(spark, folder)


@contextmanager
def collected_tables() -> Iterator[list[str]]:
    """Track the tables this thread materializes inside the block, for ``delete_scratch_tables``.

    An enclosing ``scratch_scope`` does not delete them.
    """
    table_paths: list[str] = []
    token = _scope.set(table_paths)
    try:
        yield table_paths
    finally:
        _scope.reset(token)


def delete_scratch_tables(spark: SparkSession, table_paths: list[str]) -> None:
    """Delete the tables tracked by ``collected_tables``, skipping any already deleted."""
    for folder in _owned_folders.intersection(table_paths):
        delete_scratch_folder(spark, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized inside the block."""
    with collected_tables() as table_paths:
        try:
            yield
        finally:
            delete_scratch_tables(spark, table_paths)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and gives the optimizer accurate size statistics. The table lasts
    until the application ends. ``reader`` is the session used to read it back, and defaults to
    ``df.sparkSession``.
    """
    spark = reader or df.sparkSession
    folder = new_folder_path(_tables_folder(spark), "table")
    _scope.get([]).append(folder)
    df.write.parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results the caller no longer needs; other DataFrames are ignored."""
    for df in dfs:
        if df in _folder_by_df:
            delete_scratch_folder(df.sparkSession, _folder_by_df.pop(df))


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``df``.

    It has the same lifetime as a scratch table, but preserves partitioning and ordering.
    """
    get_scratch_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    folder = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    fs, path = filesystem.resolve(df.sparkSession, folder)
    fs.deleteOnExit(path)
    _owned_folders.add(folder)
    _scope.get([]).append(folder)
    _folder_by_df[checkpointed_df] = folder
    return checkpointed_df


def _tables_folder(spark: SparkSession) -> str:
    folder = f"{get_scratch_root(spark)}/{_TABLES_FOLDER_NAME}"
    if folder not in _owned_folders:
        _owned_folders.add(folder)
        fs, path = filesystem.resolve(spark, folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return folder
