"""Exact and approximate data profiling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from sparkprep.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    explode_records,
    column,
    resolve_column_name,
)
from sparkprep.operators.aggregate import count_records, summarize
from sparkprep.sources.inline import literal_table

# A sketch of 2^14 hashes is exact up to that many distinct values, with a 0.8% relative standard error above that.
_SKETCH_BITS = 14


def profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with exact row, null, empty-string and distinct counts, plus its min and max.

    All statistics are derived from value counts computed in a single scan. Min and max are computed in the
    column's original type and then cast to string, with timestamps truncated to seconds.
    """
    fields = [df.schema[resolve_column_name(df, name)] for name in cols or df.columns]
    value_cols = {
        dtype: f"value_{i}"
        for i, dtype in enumerate(dict.fromkeys(field.dataType for field in fields))
    }
    typed_nulls = {name: F.lit(None).cast(dtype) for dtype, name in value_cols.items()}
    unpivot_records = (
        {"place": i, **typed_nulls, value_cols[field.dataType]: column(field.name)}
        for i, field in enumerate(fields)
    )
    value_counts = count_records(
        df.select(explode_records(unpivot_records)), ["place", *typed_nulls]
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")))

    def aggregate_as_string(agg_func: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(_as_text(agg_func(name), dtype) for dtype, name in value_cols.items())
        )

    is_null = all_of(F.col(name).isNull() for name in typed_nulls)
    measures = {
        "row_count": F.sum("records"),
        "null_count": count_where(is_null),
        "empty_count": count_where(
            any_of(
                F.col(value_cols[dtype]) == ""
                for dtype in value_cols
                if isinstance(dtype, StringType)
            )
        ),
        "distinct_count": F.count_if(~is_null),
        "min_value": aggregate_as_string(F.min),
        "max_value": aggregate_as_string(F.max),
    }
    column_names = literal_table(
        df.sparkSession,
        enumerate(field.name for field in fields),
        "place int, column_name string",
    )
    return (
        column_names.join(summarize(value_counts, ["place"], measures), "place", "left")
        .drop("place")
        .fillna(0)
    )


def profile_approximate(
    df: DataFrame, group_by: Sequence[str], distinct_cols: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return each group's exact `row_count` and approximate counts of distinct non-null values in `distinct_cols`.

    Only fixed-size sketches are shuffled. A theta sketch keeps the smallest hashes, so its estimate is
    unaffected by duplicates or input order.
    """

    def estimate_distinct(values: Column) -> Column:
        # Hash the values first because the sketch would otherwise ignore empty strings.
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(
                F.when(values.isNotNull(), F.xxhash64(values)), _SKETCH_BITS
            )
        )

    return summarize(
        df,
        group_by,
        {"row_count": F.count("*")}
        | {name: estimate_distinct(column(c)) for name, c in distinct_cols.items()},
    )


def _as_text(value: Column, dtype: DataType) -> Column:
    is_timestamp = isinstance(dtype, (TimestampType, TimestampNTZType))
    return (
        F.substring_index(value.cast("string"), ".", 1)
        if is_timestamp
        else value.cast("string")
    )
