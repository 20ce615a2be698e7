"""List folder trees on the executors.

Spark's `binaryFile` source skips empty and hidden files, which a file inventory must include.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.filesystem import is_folder, resolve_filesystem, register_pickle_by_value
from sparkprep.functions.text import full_match
from sparkprep.sources.inline import literal_table

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_s bigint"
)


def glob_pattern(glob: str) -> str:
    """Convert a glob to a regular expression. Supports `*`, `?` and `[...]`, none of which matches a slash."""

    def translate(token: re.Match[str]) -> str:
        text = token.group()
        if len(text) > 1:
            return text.replace("[!", "[^/")
        return {"*": "[^/]*", "?": "[^/]"}.get(text, re.escape(text))

    return re.sub(r"\[[^\]/]+]|.", translate, glob)


def matches_any(col: str, globs: Iterable[str]) -> Column:
    return full_match(col, "|".join(map(glob_pattern, globs)))


def extension_glob(extension: str) -> str:
    """Return a case-insensitive glob for file names with the given extension."""
    return "*." + "".join(f"[{letter.lower()}{letter.upper()}]" for letter in extension)


def list_files(
    spark: SparkSession, root: str, pattern: str = "*", parallel_depth: int = 2
) -> DataFrame:
    """Recursively list the files under `root` whose names match the glob, without opening them.

    The columns are `file_path` (relative to `root`), `folder`, `file_name`, `size_bytes` and `modified_at` (UTC).
    Folders in the first `parallel_depth` levels are distributed across tasks, which list them recursively.
    """
    entries = _root_entry(spark, root)
    for level in range(parallel_depth + 1):
        entries = _expand_folders(
            entries, root, spread=level > 0, recursive=level == parallel_depth
        )
    return _select_file_metadata(entries).filter(matches_any("file_name", [pattern]))


def match_files(spark: SparkSession, root: str, globs: list[str]) -> DataFrame:
    """List files whose paths match any glob, with the columns of `list_files`. Folders that cannot match are pruned."""
    entries = _root_entry(spark, root)
    for depth in range(1, max(glob.count("/") for glob in globs) + 2):
        prefixes = {"/".join(glob.split("/")[:depth]) for glob in globs}
        contents = _expand_folders(entries, root, spread=depth > 1, recursive=False)
        entries = contents.filter(matches_any("file_path", sorted(prefixes)))
    return _select_file_metadata(entries).filter(matches_any("file_path", globs))


def _root_entry(spark: SparkSession, root: str) -> DataFrame:
    if not is_folder(root):
        raise FileNotFoundError(f"no such folder: {root}")
    return literal_table(spark, [("", True, None, None)], _ENTRY_SCHEMA)


def _expand_folders(
    entries: DataFrame, root: str, spread: bool, recursive: bool
) -> DataFrame:
    if spread:
        # Set the partition count explicitly, or adaptive execution would coalesce these small rows into one task.
        entries = entries.repartition(
            entries.sparkSession.sparkContext.defaultParallelism, "file_path"
        )
    return entries.mapInArrow(
        partial(_expand_folder_batches, root, recursive), _ENTRY_SCHEMA
    )


def _expand_folder_batches(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        pending = [
            f"{base}/{name}".rstrip("/")
            for name in batch.filter(batch["is_folder"])["file_path"].to_pylist()
        ]
        while pending:
            entries = filesystem.get_file_info(fs.FileSelector(pending.pop()))
            pending += [
                entry.path
                for entry in entries
                if recursive and entry.type == fs.FileType.Directory
            ]
            values = [
                [entry.path[len(base) + 1 :] for entry in entries],
                [entry.type == fs.FileType.Directory for entry in entries],
                [entry.size for entry in entries],
                [entry.mtime_ns and entry.mtime_ns // 10**9 for entry in entries],
            ]
            yield pa.record_batch(values, schema=batch.schema)


def _select_file_metadata(entries: DataFrame) -> DataFrame:
    since_epoch = F.make_dt_interval(secs=F.col("modified_s"))
    return entries.filter(~F.col("is_folder")).select(
        "file_path",
        F.regexp_extract("file_path", "(?s)(.*)/", 1).alias("folder"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        "size_bytes",
        (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("modified_at"),
    )


register_pickle_by_value(__name__)
