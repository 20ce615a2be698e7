"""Small tables inlined in the query plan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from sparkprep.functions.documents import as_struct

SMALL_TABLE_ROWS = 10_000


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of literals via Arrow, so it has exact size statistics and needs no Python worker to read."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_small_table(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Collect a small result, such as a list of checks, into a literal table. Raise if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"expected a small table, but it has more than {max_rows} rows"
        )
    return df.sparkSession.createDataFrame(table, df.schema)


def generate_rows(
    spark: SparkSession,
    num_rows: int,
    derived_cols: Mapping[str, Column] | None = None,
    index_col: str = "row_no",
) -> DataFrame:
    """Generate `num_rows` rows with a zero-based index in `index_col` and optional columns derived from it."""
    return spark.range(num_rows).toDF(index_col).withColumns(dict(derived_cols or {}))
