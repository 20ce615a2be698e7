"""Checkpoints that persist across runs, so a long job can resume after an interruption."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.filesystem import file_info, is_folder
from sparkprep.operators.sets import union_by_name
from sparkprep.workspace import scratch


def get_or_compute_checkpoint(
    compute: Callable[[], DataFrame], inputs: Sequence[DataFrame], checkpoint_dir: str
) -> str:
    """Return the path of the Parquet checkpoint under `checkpoint_dir`, calling `compute` only if there is none.

    `inputs` are the tables the result depends on, as read from files. A checkpoint is reused only if their files are
    unchanged. Each attempt writes to its own directory, so the output of an interrupted attempt is never read or
    overwritten.
    """
    fingerprint = _fingerprint_tables(inputs)
    for attempt in count(1):
        path = f"{checkpoint_dir}/{fingerprint}-{attempt}"
        if file_info(f"{path}/_SUCCESS").is_file:
            return path
        if not is_folder(path):
            with scratch():
                compute().write.parquet(path)
            return path


def _fingerprint_tables(tables: Sequence[DataFrame]) -> str:
    """Hash the paths, sizes and modification times of the tables' files without reading any data columns."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes = union_by_name(
        table.select(F.xxhash64(*metadata_cols).alias("file")) for table in tables
    ).distinct()
    return f"{(file_hashes.agg(F.bit_xor('file')).first()[0] or 0) % 2**64:016x}"
