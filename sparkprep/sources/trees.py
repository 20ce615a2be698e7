"""Recursive file scans by extension, including files that Spark's readers skip.

Spark skips empty files, and files and folders whose names start with a dot or an underscore. Tasks therefore copy
hidden files to a mirror folder under names that Spark does read, and empty files are identified from the file listing.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.filesystem import (
    file_info,
    is_folder,
    resolve_filesystem,
    get_absolute_path,
    register_pickle_by_value,
)
from sparkprep.sources.inline import literal_table
from sparkprep.sources.lineage import SOURCE_FILE, source_file, with_source_file
from sparkprep.sources.listing import extension_glob, list_files
from sparkprep.workspace import materialize, scratch_folder

# Prepended to every path segment in the mirror so that Spark does not treat it as hidden.
_PREFIX = "v"

Reader = Callable[[str], DataFrame]


class ScanResult(NamedTuple):
    """The scanned rows, with `_source_file` as the first column, and the `_source_file` of each empty file."""

    rows: DataFrame
    empty_files: DataFrame


def is_hidden(col: str) -> Column:
    """Check whether Spark treats a path as hidden.

    The underscore rule exempts names containing an equals sign and folders named like Parquet summary files.
    """
    return F.col(col).rlike(
        r"(\A|/)(\.|_[^/=]*\z|_(?!metadata|common_metadata)[^/=]*/)"
    )


def tree_options(extension: str) -> dict[str, str]:
    """Return reader options that recursively select files with the given extension."""
    return {"recursiveFileLookup": "true", "pathGlobFilter": extension_glob(extension)}


def scan_tree(
    spark: SparkSession, path: str, extension: str, read: Reader
) -> ScanResult:
    """Apply `read`, which must use `tree_options`, to a file or to every file with the extension under a folder."""
    root, files_df = _list_source_files(spark, path, extension)
    scan_df = union_hidden_files(
        with_source_file(read(path), path), files_df, root, read
    )
    result = ScanResult(
        scan_df,
        files_df.filter("size_bytes = 0").select(F.col("file_path").alias(SOURCE_FILE)),
    )
    return (
        result
        if root == path
        else ScanResult(
            *(
                df.withColumn(SOURCE_FILE, F.lit(get_absolute_path(path)))
                for df in result
            )
        )
    )


def readable_roots(spark: SparkSession, path: str, extension: str) -> list[str]:
    """Return the input paths covering all files with the extension: `path`, plus a mirror if any are hidden."""
    (root, files_df), mirror = _list_source_files(
        spark, path, extension
    ), scratch_folder(spark, "mirror")
    return [path, mirror] if mirror_hidden_files(files_df, root, mirror) else [path]


def union_hidden_files(
    visible_df: DataFrame, files_df: DataFrame, root: str, read: Reader
) -> DataFrame:
    """Union `visible_df`, read from `root`, with the rows of the hidden files listed in `files_df`."""
    mirror = scratch_folder(visible_df.sparkSession, "mirror")
    return (
        visible_df.union(with_original_source_file(read(mirror), mirror))
        if mirror_hidden_files(files_df, root, mirror)
        else visible_df
    )


def mirror_hidden_files(files_df: DataFrame, root: str, mirror: str) -> int:
    """Copy the hidden files in `files_df` to the mirror, skipping existing copies. Return the hidden file count."""
    hidden_df = files_df.select("file_path").filter(is_hidden("file_path"))
    if hidden_df.isEmpty():
        return 0
    repartitioned_df = hidden_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    return (
        repartitioned_df.distinct()
        .mapInArrow(partial(_copy_to_mirror, root, mirror), "file_path string")
        .count()
    )


def with_original_source_file(scan_df: DataFrame, mirror: str) -> DataFrame:
    """Prepend a `_source_file` column with the original paths to a batch or streaming scan of a mirror."""
    return scan_df.select(
        F.regexp_replace(source_file(mirror), f"(^|/){_PREFIX}", "$1").alias(
            SOURCE_FILE
        ),
        "*",
    )


def _list_source_files(
    spark: SparkSession, path: str, extension: str
) -> tuple[str, DataFrame]:
    """Resolve a file or folder `path` to a root folder and a listing of source files relative to it."""
    if is_folder(path):
        return path, materialize(
            list_files(spark, path, extension_glob(extension)), "files"
        )
    folder, name = posixpath.split(path)
    return folder or ".", literal_table(
        spark, [(name, file_info(path).size)], "file_path string, size_bytes bigint"
    )


def _copy_to_mirror(
    root: str, mirror: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (source_fs, source_base), (target_fs, target_base) = resolve_filesystem(
        root
    ), resolve_filesystem(mirror)
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            target_path = "/".join(
                [target_base, *(_PREFIX + segment for segment in path.split("/"))]
            )
            if not target_fs.get_file_info(target_path).is_file:
                temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
                target_fs.create_dir(posixpath.dirname(target_path))
                fs.copy_files(f"{source_base}/{path}", temp_path, source_fs, target_fs)
                target_fs.move(temp_path, target_path)
        yield batch


register_pickle_by_value(__name__)
