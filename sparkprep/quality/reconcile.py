"""Reconcile a migrated table against the legacy system's baseline.

Each side is aggregated in a single scan, regardless of how many columns and statistics are compared. Column
names are case-sensitive; column order is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from sparkprep.functions.columns import (
    all_of,
    any_of,
    explode_records,
    case_when,
    column,
    columns,
    named,
)
from sparkprep.operators.filters import drop_null_rows
from sparkprep.operators.sets import union_by_name
from sparkprep.operators.skew import skew_safe_join
from sparkprep.sources.inline import literal_table
from sparkprep.workspace import materialize

TOLERANCE = 1e-6

# The widest decimal that Spark subtracts without rounding. Larger values are compared as doubles.
_EXACT_DECIMAL_TYPE = DecimalType(37, 8)

# Aggregate expressions built by `_measure_struct`, keyed by (column name, statistic).
Measures = dict[tuple[str, str], Column]


class Reconciliation(NamedTuple):
    """Results of a reconciliation.

    `verdicts` has `check_name`, `difference` and `passed` for each check and for `overall`.
    `findings` details the failed checks: `check_name`, `subject`, `expected`, `actual`, `difference`.
    """

    verdicts: DataFrame
    findings: DataFrame


def compare_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row with both row counts, their `difference` (actual minus expected) and `passed`."""
    compared = _compare_measures(
        expected, actual, _row_count_measures(), _row_count_measures()
    )
    return compared.select(
        *_count_columns("rows"), _count_difference().alias("difference"), "passed"
    )


def compare_types(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row per column with its type on each side (null if the column is missing) and `passed`."""
    expected_types = dict(expected.dtypes)
    actual_types = dict(actual.dtypes)
    return literal_table(
        expected.sparkSession,
        [
            (
                name,
                expected_types.get(name),
                actual_types.get(name),
                expected_types.get(name) == actual_types.get(name),
            )
            for name in expected_types | actual_types
        ],
        "column_name string, expected_type string, actual_type string, passed boolean",
    )


def compare_nulls(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row per column with its null count on each side (null if the column is missing) and `passed`."""
    compared = _compare_measures(
        expected,
        actual,
        _null_count_measures(expected.columns),
        _null_count_measures(actual.columns),
    )
    return compared.select("column_name", *_count_columns("nulls"), "passed")


def compare_columns(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Join the results of `compare_types` and `compare_nulls`. A column passes only if both checks pass."""
    types = compare_types(expected, actual).withColumnRenamed("passed", "same_type")
    joined = types.join(compare_nulls(expected, actual), "column_name")
    return joined.withColumn("passed", F.col("same_type") & F.col("passed")).drop(
        "same_type"
    )


def compare_numeric(
    expected: DataFrame, actual: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per shared numeric column and `statistic` (sum, avg, min, max) with both values and `passed`.

    Integers and decimals use exact arithmetic, so a difference of 1 in a large sum is not lost to floating-point error.
    """
    numeric_cols = _shared_numeric_columns(expected, actual)
    measures = [
        _row_count_measures() | _numeric_measures(df, numeric_cols)
        for df in (expected, actual)
    ]
    compared = _compare_measures(expected, actual, *measures, tolerance).filter(
        "statistic != 'rows'"
    )
    return compared.selectExpr(
        "column_name",
        "statistic",
        "expected.value expected",
        "actual.value actual",
        "passed",
    )


def compare_keys(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys present on only one `side`, with their `row_count`. Null keys never match."""
    sides = {"only_expected": expected, "only_actual": actual}
    unioned = union_by_name(
        df.select(*columns(keys), F.lit(side).alias("_side"))
        for side, df in sides.items()
    )
    counts = unioned.groupBy(*columns(keys)).agg(
        *(F.count_if(F.col("_side") == side).alias(side) for side in sides)
    )
    is_unmatched = any_of(
        [
            *(key.isNull() for key in columns(keys)),
            *(F.col(side) == 0 for side in sides),
        ]
    )
    side_counts = explode_records(
        {"side": side, "row_count": F.col(side)} for side in sides
    )
    unmatched_keys = (
        counts.filter(is_unmatched)
        .select(*columns(keys), side_counts)
        .filter("row_count > 0")
    )
    return unmatched_keys.select("side", *columns(keys), "row_count")


def compare_values(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return value mismatches in shared columns for keys present on both sides.

    Each row has a `column_name` and a `value`, cast to string, that appears on only one `side`. This detects
    differences that aggregates miss, such as trimmed names, stripped accents or nulls replacing empty strings.
    Duplicate keys are aggregated rather than joined row by row; `row_count` is the number of rows with that value.
    """
    shared_cols = [
        name for name in expected.columns if name in actual.columns and name not in keys
    ]
    sides = {"only_expected": expected, "only_actual": actual}
    unioned = union_by_name(
        drop_null_rows(df, keys).select(
            *columns([*keys, *shared_cols]), F.lit(1).alias(side)
        )
        for side, df in sides.items()
    )

    def count_per_side(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
        return df.groupBy(*columns(group_by)).agg(
            *(F.sum(side).alias(side) for side in sides)
        )

    # Group identical rows first so that only keys with a mismatch are unpivoted.
    is_unmatched = any_of(F.col(side).isNull() for side in sides)
    row_counts = materialize(count_per_side(unioned, [*keys, *shared_cols]), "variants")
    has_mismatch = F.bool_or(is_unmatched) & all_of(F.count(side) > 0 for side in sides)
    mismatched_keys = (
        row_counts.groupBy(*columns(keys))
        .agg(has_mismatch.alias("_differs"))
        .filter("_differs")
        .drop("_differs")
    )
    value_map = F.create_map(
        *(
            expr
            for name in shared_cols
            for expr in (F.lit(name), column(name).cast("string"))
        )
    )
    unpivoted = skew_safe_join(
        row_counts, materialize(mismatched_keys, "keys"), keys, "left_semi"
    ).select(
        *columns(keys),
        *sides,
        F.explode(value_map.cast("map<string, string>")).alias("column_name", "value"),
    )
    side = F.coalesce(*(F.when(F.col(side).isNotNull(), side) for side in sides))
    mismatches = count_per_side(unpivoted, [*keys, "column_name", "value"]).filter(
        is_unmatched
    )
    return mismatches.withColumns({"side": side, "row_count": F.coalesce(*sides)}).drop(
        *sides
    )


def reconcile(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str] = (),
    tolerance: float = TOLERANCE,
) -> Reconciliation:
    """Check row count, column names, types, null counts, numeric statistics and, if both sides have them, keys.

    Depending on the check, `difference` is the row count difference (actual minus expected), the number of mismatched
    columns, or the number of rows with an unmatched key. For `overall`, it is the number of failed checks.
    """
    checks = [
        "row_count",
        "schema",
        "data_types",
        "null_counts",
        "numeric_aggregations",
    ]
    finding_dfs = [
        _schema_findings(expected, actual),
        _measure_findings(expected, actual, tolerance),
    ]
    if keys and set(keys) <= set(expected.columns) & set(actual.columns):
        checks.append("row_diff")
        finding_dfs.append(_key_findings(expected, actual, keys))
    findings = materialize(union_by_name(finding_dfs), "findings")

    def sum_differences(check: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("check_name") == check, F.col("difference"))), F.lit(0)
        )

    totals = {check: sum_differences(check) for check in checks}
    totals["overall"] = sum((total != 0).cast("bigint") for total in totals.values())
    verdicts = explode_records(
        {"check_name": name, "difference": F.col(name), "passed": F.col(name) == 0}
        for name in totals
    )
    return Reconciliation(findings.agg(*named(totals)).select(verdicts), findings)


def _schema_findings(expected: DataFrame, actual: DataFrame) -> DataFrame:
    is_missing_column = F.col("expected_type").isNull() | F.col("actual_type").isNull()
    return (
        compare_types(expected, actual)
        .filter(~F.col("passed"))
        .select(
            F.when(is_missing_column, "schema")
            .otherwise("data_types")
            .alias("check_name"),
            F.col("column_name").alias("subject"),
            F.col("expected_type").alias("expected"),
            F.col("actual_type").alias("actual"),
            F.lit(1).cast("bigint").alias("difference"),
        )
    )


def _measure_findings(
    expected: DataFrame, actual: DataFrame, tolerance: float
) -> DataFrame:
    count_measures = _row_count_measures() | _null_count_measures(
        [name for name in expected.columns if name in actual.columns]
    )
    numeric_cols = _shared_numeric_columns(expected, actual)
    measures = [
        count_measures | _numeric_measures(df, numeric_cols)
        for df in (expected, actual)
    ]
    is_row_count = F.col("statistic") == "rows"
    is_null_count = F.col("statistic") == "nulls"
    check = case_when(
        [(is_row_count, "row_count"), (is_null_count, "null_counts")],
        "numeric_aggregations",
    )

    def format_measures(side: str) -> Column:
        results = F.collect_list(F.format_string("%s=%s", "statistic", f"{side}.text"))
        return F.array_join(F.sort_array(results), ", ").alias(side)

    return (
        _compare_measures(expected, actual, *measures, tolerance)
        .filter(~F.col("passed"))
        .groupBy(check.alias("check_name"), F.col("column_name").alias("subject"))
        .agg(
            format_measures("expected"),
            format_measures("actual"),
            F.max(F.when(is_row_count, _count_difference()).otherwise(1)).alias(
                "difference"
            ),
        )
    )


def _key_findings(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    by_side = compare_keys(expected, actual, keys).groupBy(
        F.col("side").alias("subject")
    )
    return by_side.agg(F.sum("row_count").alias("difference")).withColumn(
        "check_name", F.lit("row_diff")
    )


def _measure_struct(aggregate: Column, as_double: Column | None = None) -> Column:
    """Wrap an aggregate in a struct: a double for display, an exact decimal for comparison and a string for reporting."""
    value = aggregate.cast("double") if as_double is None else as_double
    return F.struct(
        *named(
            {
                "value": value,
                "exact": aggregate.try_cast(_EXACT_DECIMAL_TYPE),
                "text": aggregate.cast("string"),
            }
        )
    )


def _row_count_measures() -> Measures:
    return {("*", "rows"): _measure_struct(F.count("*"))}


def _null_count_measures(cols: Sequence[str]) -> Measures:
    return {
        (name, "nulls"): _measure_struct(F.count_if(column(name).isNull()))
        for name in cols
    }


def _numeric_measures(df: DataFrame, cols: Sequence[str]) -> Measures:
    measures = {}
    for name in cols:
        dtype = df.schema[name].dataType
        values = column(name)
        agg_input = values
        if isinstance(dtype, IntegralType) or (
            isinstance(dtype, DecimalType) and dtype.scale < 4
        ):
            # Cast so that sums do not overflow and averages have eight decimal places.
            agg_input = values.cast("decimal(34,4)")
        measures[name, "sum"] = _measure_struct(F.sum(agg_input))
        measures[name, "avg"] = _measure_struct(
            F.avg(agg_input),
            F.try_divide(F.sum(agg_input).cast("double"), F.count(values)),
        )
        measures[name, "min"] = _measure_struct(F.min(values))
        measures[name, "max"] = _measure_struct(F.max(values))
    return measures


def _shared_numeric_columns(expected: DataFrame, actual: DataFrame) -> list[str]:
    expected_cols, actual_cols = (
        [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
        for df in (expected, actual)
    )
    return [name for name in expected_cols if name in actual_cols]


def _count_columns(suffix: str) -> list[Column]:
    return [
        F.col(f"{side}.exact").cast("bigint").alias(f"{side}_{suffix}")
        for side in ("expected", "actual")
    ]


def _count_difference() -> Column:
    return (F.col("actual.exact") - F.col("expected.exact")).cast("bigint")


def _compute_measures(df: DataFrame, measures: Measures, side: str) -> DataFrame:
    results = df.agg(
        *(measure.alias(f"measure_{i}") for i, measure in enumerate(measures.values()))
    )
    return results.select(
        explode_records(
            {"column_name": name, "statistic": statistic, side: F.col(result_col)}
            for (name, statistic), result_col in zip(measures, results.columns)
        )
    )


def _compare_measures(
    expected: DataFrame,
    actual: DataFrame,
    expected_measures: Measures,
    actual_measures: Measures,
    tolerance: float = 0,
) -> DataFrame:
    """Return one row per measure from either side with its `expected` and `actual` results and `passed`."""

    def abs_diff(field: str) -> Column:
        return F.abs(F.col(f"expected.{field}") - F.col(f"actual.{field}"))

    max_diff = F.when(F.col("statistic").isin("rows", "nulls"), 0).otherwise(
        Decimal(str(tolerance))
    )
    doubles_match = F.col("expected.value").eqNullSafe(F.col("actual.value")) | (
        abs_diff("value") <= max_diff
    )
    actual_results = _compute_measures(actual, actual_measures, "actual")
    expected_results = _compute_measures(expected, expected_measures, "expected")
    joined = expected_results.join(actual_results, ["column_name", "statistic"], "full")
    return joined.withColumn(
        "passed", F.coalesce(abs_diff("exact") <= max_diff, doubles_match, F.lit(False))
    )
