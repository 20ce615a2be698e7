"""Storage for intermediate results in the cluster's shared folder, so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sparkprep.filesystem import is_folder, resolve_filesystem
from sparkprep.functions.columns import sql_text

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folder paths generated by this process. Only these are ever deleted.
_owned_folders: set[str] = set()
# Folders to clean up when the innermost `scratch` block exits, or None outside a block.
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a new folder, which goes when the process ends.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = unique_folder_path(f"{tempfile.gettempdir()}/sparkprep-")
    atexit.register(discard, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def unique_folder_path(prefix: str) -> str:
    """Return a unique path starting with `prefix` and register it as owned by this process."""
    folder = prefix + uuid.uuid4().hex
    _owned_folders.add(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return unique_folder_path(f"{shared_folder(spark)}/{label}_")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data, to be cleaned up by the enclosing `scratch` block."""
    folder = new_folder(spark, label)
    _register_for_cleanup(_scratch_folders.get(), folder)
    return folder


def discard(folder: str) -> None:
    """Delete a folder if this process obtained it from `unique_folder_path`; otherwise do nothing."""
    if folder in _owned_folders and is_folder(folder):
        filesystem, path = resolve_filesystem(folder)
        filesystem.delete_dir(path)
    _owned_folders.discard(folder)


def new_schema(spark: SparkSession, label: str) -> str:
    """Create an empty catalog schema located under the shared folder and return its name."""
    folder = new_folder(spark, label)
    name = folder.rsplit("/", 1)[1]
    spark.sql(f"CREATE SCHEMA {name} LOCATION {sql_text(folder)}")
    return name


def write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute `df` once and return it with its lineage truncated.

    Unlike a checkpoint, Parquet gives the optimizer accurate size statistics and allows column pruning
    downstream. The data is kept until the enclosing `scratch` block exits, or indefinitely if there is none.
    """
    return write_and_reload(df, scratch_folder(df.sparkSession, label))


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the intermediate data created in a `with` block or decorated function, even on error.

    Yields a function that materializes a result so that it outlives the block.
    """
    outer_folders = _scratch_folders.get()
    scope_folders = []

    def materialize_result(df: DataFrame) -> DataFrame:
        folder = new_folder(df.sparkSession, "result")
        scope_folders.append(folder)
        result_df = write_and_reload(df, folder)
        scope_folders.remove(folder)
        _register_for_cleanup(outer_folders, folder)
        return result_df

    token = _scratch_folders.set(scope_folders)
    try:
        yield materialize_result
    finally:
        _scratch_folders.reset(token)
        for folder in scope_folders:
            discard(folder)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of a `with` block and delete the copy on exit, even on error."""
    folder = new_folder(df.sparkSession, "staged")
    try:
        yield write_and_reload(df, folder)
    finally:
        discard(folder)


def _register_for_cleanup(scope_folders: list[str] | None, folder: str) -> None:
    if scope_folders is not None:
        scope_folders.append(folder)
