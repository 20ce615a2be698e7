"""Materialize the narrow intermediate tables of iterative operators without creating many small files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sparkprep.operators.skew import get_shuffle_partitions
from sparkprep.workspace import materialize

# Materializes a DataFrame under a label and returns it with its lineage truncated.
Materializer = Callable[[DataFrame, str], DataFrame]

_ROWS_PER_FILE = 500_000
# The extra shuffle is only worthwhile if it reduces the partition count by at least this factor.
_MIN_PARTITION_REDUCTION = 16


def make_compact_materializer(num_rows: int) -> Materializer:
    """Return a `materialize` function that compacts tables of up to about `num_rows` narrow rows.

    The session's shuffle partition count is sized for document text and is far too high for tables of ids and edges.
    Without compaction, each step would spend most of its time writing and opening one small file per task.
    """
    num_files = num_rows // _ROWS_PER_FILE + 1

    def materialize_compact(df: DataFrame, label: str) -> DataFrame:
        should_repartition = (
            num_files * _MIN_PARTITION_REDUCTION
            <= get_shuffle_partitions(df.sparkSession)
        )
        return materialize(
            df.repartition(num_files) if should_repartition else df, label
        )

    return materialize_compact
