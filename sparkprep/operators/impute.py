"""Missing value imputation.

Fitting and applying are separate steps. The fitted values are a single-row DataFrame that can be saved
like any other table and applied to new data.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import column
from sparkprep.operators.aggregate import count_records, summarize
from sparkprep.operators.ordering import first_n
from sparkprep.operators.sets import combine_summaries
from sparkprep.operators.windows import running_total
from sparkprep.sources.inline import collect_small_table

Strategy = Literal["mean", "median", "approximate_median", "mode"]

# The approximate median is an actual column value, with a relative rank error of at most 1/10,000.
_MEDIAN_ACCURACY = 10_000


def exact_median(df: DataFrame, col: str) -> DataFrame:
    """Return one row with the median of the non-null values, averaging the middle two for an even count.

    Uses a distributed cumulative count because Spark's `median` collects all distinct values in a single task.
    """
    cumulative = running_total(_value_counts(df, col), "_rows", [], [col], "_through")
    midpoint = df.agg(F.count(column(col)) / 2).scalar()
    median_rows = cumulative.filter(
        (F.col("_through") >= midpoint)
        & (F.col("_through") - F.col("_rows") <= midpoint)
    )
    return median_rows.agg(F.avg(column(col)).alias(col))


def mode(df: DataFrame, col: str) -> DataFrame:
    """Return one row with the most frequent non-null value, choosing the lowest on ties."""
    return first_n(_value_counts(df, col), 1, [F.desc("_rows"), col]).agg(
        F.min(column(col)).alias(col)
    )


def fit_fill_values(df: DataFrame, strategies: Mapping[str, Strategy]) -> DataFrame:
    """Return one row with each column's fill value, which is null if the column has no non-null values."""
    agg_fns = {
        "mean": F.avg,
        "approximate_median": lambda values: F.percentile_approx(
            values, 0.5, _MEDIAN_ACCURACY
        ),
    }
    count_based_fns = {"median": exact_median, "mode": mode}
    if unknown := set(strategies.values()) - {*agg_fns, *count_based_fns}:
        raise ValueError(f"unknown strategies: {sorted(unknown)}")
    stats = [
        count_based_fns[strategy](df, name)
        for name, strategy in strategies.items()
        if strategy in count_based_fns
    ]
    measures = {
        name: agg_fns[strategy](column(name))
        for name, strategy in strategies.items()
        if strategy in agg_fns
    }
    if measures:
        stats.append(summarize(df, [], measures))
    return combine_summaries(*stats)


def apply_fill_values(df: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Replace nulls with the fitted values, widening a column's type if its fill value requires it."""
    fitted = collect_small_table(fill_values, max_rows=1)
    return df.withColumns(
        {
            name: F.coalesce(column(name), fitted.select(column(name)).scalar())
            for name in fitted.columns
        }
    )


def impute(
    df: DataFrame,
    strategies: Mapping[str, Strategy] | None = None,
    constants: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fill nulls with statistics computed from `df`, or with constants."""
    filled = (
        apply_fill_values(df, fit_fill_values(df, strategies)) if strategies else df
    )
    return filled.withColumns(
        {
            name: F.coalesce(column(name), F.lit(value))
            for name, value in (constants or {}).items()
        }
    )


def _value_counts(df: DataFrame, col: str) -> DataFrame:
    return count_records(df.filter(column(col).isNotNull()), [col], "_rows")
