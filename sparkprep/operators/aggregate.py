"""Aggregation and reshaping operators. Every aggregate uses partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sparkprep.functions.columns import explode_records, column, columns, named, quoted
from sparkprep.functions.text import snake_case_name
from sparkprep.operators.ordering import first_n
from sparkprep.operators.prepare import select_fields

# Correlations below this magnitude are floating-point noise and are reported as 0.
_EPSILON = 1e-9


def summarize(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate all measures in one pass, returning one row per group, or exactly one row if `by` is empty."""
    return df.groupBy(*columns(by)).agg(*named(measures))


def count_records(
    df: DataFrame, by: Sequence[str] = (), name: str = "records"
) -> DataFrame:
    return summarize(df, by, {name: F.count("*")})


def count_distinct(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count of distinct non-null values in each column as `distinct_<column>`."""
    return summarize(
        df, by, {f"distinct_{name}": F.count_distinct(column(name)) for name in cols}
    )


def count_where(
    df: DataFrame, conditions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that satisfy each named condition."""
    return summarize(
        df, by, {name: F.count_if(condition) for name, condition in conditions.items()}
    )


def top_groups(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Column], k: int = 20
) -> DataFrame:
    """Return the top `k` groups by the first measure. Ties are broken by ascending key, nulls first."""
    return first_n(
        summarize(df, by, measures), k, [column(next(iter(measures))).desc(), *by]
    )


def frequency(df: DataFrame, col: str, name: str = "records") -> DataFrame:
    """Return the row count for each value, including null, and its `share` of all rows."""
    return count_records(df, [col], name).withColumn(
        "share", column(name) / count_records(df).scalar()
    )


def cross_tab(
    df: DataFrame, by: Sequence[str], col: str, measure: Column, values: Sequence[str]
) -> DataFrame:
    """Pivot to one row per group and one snake-case column per listed value of `col`.

    Explicit values keep the schema stable and save a pass. Groups with only unlisted values are still returned.
    """
    pivoted = df.groupBy(*columns(by)).pivot(quoted(col), list(values)).agg(measure)
    return select_fields(
        pivoted, rename={value: snake_case_name(value) for value in values}
    )


def transpose(
    df: DataFrame,
    ids: Sequence[str],
    cols: Sequence[str],
    name: str = "name",
    value: str = "value",
) -> DataFrame:
    """Unpivot `cols` into name/value rows, keeping nulls and casting values to the columns' widest type."""
    return df.unpivot(columns(ids), columns(cols), name, value)


def weighted_average(
    df: DataFrame, value: str, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `usable_rows`, `total_weight` and `weighted_average` per group.

    Rows with a null value or weight are ignored. The average is null when the weights sum to 0.
    """
    usable_weight = F.when(column(value).isNotNull(), column(weight))
    weighted_sum = _sum_of_products(df, value, weight)
    return summarize(
        df,
        by,
        {
            "usable_rows": F.count(usable_weight),
            "total_weight": F.coalesce(F.sum(usable_weight), F.lit(0)),
            "weighted_average": F.try_divide(weighted_sum, F.sum(usable_weight)),
        },
    )


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Count non-null `pairs` per group and compute their Pearson `correlation` (null if either column is constant)."""
    return summarize(df, by, _correlation_measures(x, y))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute `pearson` for every column pair (`measure_a`, `measure_b`) in a single scan."""
    col_pairs = list(combinations(sorted(cols), 2))
    measures = {
        f"cell_{i}": F.struct(*named(_correlation_measures(a, b)))
        for i, (a, b) in enumerate(col_pairs)
    }
    records = [
        {"measure_a": a, "measure_b": b, "cell": F.col(cell)}
        for cell, (a, b) in zip(measures, col_pairs)
    ]
    return (
        summarize(df, [], measures)
        .select(explode_records(records))
        .select("measure_a", "measure_b", "cell.*")
    )


def price_index(
    items: DataFrame,
    levels: Sequence[Sequence[str]],
    p0: str = "p0",
    q0: str = "q0",
    p1: str = "p1",
    q1: str = "q1",
) -> DataFrame:
    """Compute the Laspeyres, Paasche and Fisher indices from base and current prices and quantities.

    Each level is a grouping set. All levels share one shuffle, and grouping columns outside a level are null.
    """

    def basket_ratio(quantity: str) -> Column:
        return F.try_divide(
            _sum_of_products(items, p1, quantity), _sum_of_products(items, p0, quantity)
        )

    keys = dict.fromkeys(name for level in levels for name in level)
    measures = {
        "matched_items": F.count("*"),
        "laspeyres": basket_ratio(q0),
        "paasche": basket_ratio(q1),
    }
    indices = items.groupingSets(
        [columns(level) for level in levels], *columns(keys)
    ).agg(*named(measures))
    return indices.withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche")))


def _sum_of_products(df: DataFrame, value: str, weight: str) -> Column:
    """Sum `value * weight` exactly and without overflow, unless a factor is already floating-point."""
    is_int = isinstance(df.schema[value].dataType, IntegralType)
    return F.sum(
        (column(value).cast("decimal(19,0)") if is_int else column(value))
        * column(weight)
    ).cast("double")


def _correlation_measures(x: str, y: str) -> dict[str, Column]:
    a = F.when(column(y).isNotNull(), column(x))
    b = F.when(column(x).isNotNull(), column(y))
    # Merging partial moments can give a constant column a tiny nonzero variance, so compare min and max instead.
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    clamped = F.when(F.abs(coefficient) < _EPSILON, 0.0).when(
        F.abs(coefficient) > 1, F.signum(coefficient)
    )
    return {
        "pairs": F.count(a),
        "correlation": F.when(has_variance, clamped.otherwise(coefficient)),
    }
