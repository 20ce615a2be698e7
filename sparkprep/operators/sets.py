"""Union and distinct operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import column, columns


def union_by_name(dfs: Iterable[DataFrame], distinct: bool = False) -> DataFrame:
    """Union DataFrames by column name. Missing columns are filled with null and narrower types are widened."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return distinct_rows(union_df) if distinct else union_df


def union_by_position(dfs: Mapping[str, DataFrame], label: str = "source") -> DataFrame:
    """Union by position with a source label, using the first DataFrame's column names. Column types must match."""
    column_types = {
        name: [data_type for _, data_type in df.dtypes] for name, df in dfs.items()
    }
    if len({tuple(types) for types in column_types.values()}) > 1:
        raise ValueError(f"the layouts disagree: {column_types}")
    return reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()),
    )


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct combinations of `cols` (all columns by default). Nulls compare as equal."""
    return (df if cols is None else df.select(*columns(cols))).distinct()


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row. The summaries are computed in parallel."""
    union_df = union_by_name(summaries)
    return union_df.agg(
        *(
            F.first(column(name), ignorenulls=True).alias(name)
            for name in union_df.columns
        )
    )


def with_empty_marker(df: DataFrame, col: str, text: str) -> DataFrame:
    """Add `col` as a null column. If `df` is empty, return one row with `text` in `col` and nulls elsewhere."""
    marker_df = (
        df.limit(1)
        .agg(F.count("*").alias("rows"))
        .filter("rows = 0")
        .select(F.lit(text).alias(col))
    )
    return union_by_name([df, marker_df])
