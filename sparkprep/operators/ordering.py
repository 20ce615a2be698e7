"""Global sorting and row numbering for tables of any size.

An unpartitioned window sorts in a single task. This module instead range-partitions rows into sorted files and
computes each row's position as its index within its file plus the row count of all preceding files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import ColumnOrName, column, columns
from sparkprep.sources.inline import literal_table
from sparkprep.workspace import scratch_folder

POSITION = "_position"


def sort_key(
    col: ColumnOrName, *, descending: bool = False, nulls_last: bool = False
) -> Column:
    """Build an `order_by` entry whose null ordering is independent of direction. Defaults match a bare column name."""
    key = column(col)
    if descending:
        return key.desc_nulls_last() if nulls_last else key.desc_nulls_first()
    return key.asc_nulls_last() if nulls_last else key.asc_nulls_first()


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally, breaking ties by input partition so that rows with equal keys can be spread across tasks."""
    return (
        df.withColumn("_split", F.spark_partition_id())
        .orderBy(*columns(order_by), "_split")
        .drop("_split")
    )


def first_n(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first `n` rows by `order_by`. Each task keeps only its local top `n`, avoiding a full sort."""
    return df.orderBy(*columns(order_by)).limit(n)


def write_sorted(df: DataFrame, folder: str, order_by: Sequence[ColumnOrName]) -> None:
    """Write sorted Parquet files to a new folder. Reading them in file name order gives the global sort order."""
    sort_rows(df, order_by).write.parquet(folder)


def read_sorted(spark: SparkSession, folder: str, position_col: str) -> DataFrame:
    """Read the output of `write_sorted`, adding each row's 1-based position as `position_col`."""
    numbered, _ = _number_stored_rows(spark.read.parquet(folder))
    return numbered.select((F.col(POSITION) + 1).alias(position_col), "*").drop(
        POSITION
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Return the rows with their 0-based sort position in `POSITION`, and the total row count."""
    folder = scratch_folder(df.sparkSession, "sorted")
    write_sorted(df, folder, order_by)
    return _number_stored_rows(df.sparkSession.read.schema(df.schema).parquet(folder))


def record_id(
    df: DataFrame,
    order_by: Sequence[ColumnOrName] = (),
    start: int = 1,
    name: str = "record_id",
) -> DataFrame:
    """Prepend a unique ID column. With `order_by`, IDs are consecutive; otherwise they need no sort but have gaps."""
    if not order_by:
        return df.select((F.monotonically_increasing_id() + start).alias(name), "*")
    numbered, _ = number_rows(df, order_by)
    return numbered.select((F.col(POSITION) + start).alias(name), "*").drop(POSITION)


def _number_stored_rows(df: DataFrame) -> tuple[DataFrame, int]:
    indexed = df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    # The sort writes one file per shuffle partition, which bounds the size of this collect and the broadcast below.
    row_counts = dict(indexed.groupBy("_file").count().collect())
    files = sorted(
        row_counts,
        key=lambda name: [int(number) for number in re.findall("[0-9]+", name)],
    )
    start_offsets = accumulate((row_counts[name] for name in files), initial=0)
    offsets = literal_table(
        df.sparkSession, zip(files, start_offsets), "_file string, _offset bigint"
    )
    numbered = indexed.join(F.broadcast(offsets), "_file").withColumn(
        POSITION, F.col("_offset") + F.col("_index")
    )
    return numbered.drop("_file", "_index", "_offset"), sum(row_counts.values())
