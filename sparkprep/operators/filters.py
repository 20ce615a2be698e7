"""Row filters. Date filters compare against literals to enable partition pruning and predicate pushdown."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import all_of, any_of, column, columns
from sparkprep.functions.dates import month_bounds, resolve_run_window
from sparkprep.functions.text import is_empty


class FilterResult(NamedTuple):
    """The two outputs of a filter. Every input row appears in exactly one of them."""

    kept: DataFrame
    dropped: DataFrame


def filter_rows(df: DataFrame, condition: Column | str) -> FilterResult:
    """Split rows by a Column or Spark SQL condition. Rows where the condition is null go to `dropped`."""
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    return FilterResult(df.filter(predicate), df.filter(~predicate.eqNullSafe(True)))


def filter_date_range(
    df: DataFrame, col: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter a date or timestamp column to the days `start` to `end` inclusive (default: yesterday and today)."""
    start, end = resolve_run_window(start, end)
    return df.filter((column(col) >= start) & (column(col) < end + timedelta(days=1)))


def filter_recent(df: DataFrame, col: str, days: int, as_of: date) -> DataFrame:
    """Return rows dated at most `days` before `as_of`. Future-dated rows are kept to tolerate clock skew."""
    return df.filter(column(col) >= as_of - timedelta(days=days))


def filter_current_month(df: DataFrame, col: str, as_of: date) -> DataFrame:
    """Return rows in the same month and year as `as_of`, including days after it."""
    return filter_date_range(df, col, *month_bounds(as_of))


def filter_empty(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return rows where any of the given string columns is null or empty."""
    return df.filter(any_of(is_empty(name) for name in cols))


def drop_null_rows(
    df: DataFrame, cols: Sequence[str], how: Literal["any", "all"] = "any"
) -> DataFrame:
    """Drop rows where any or all of the given columns are null, depending on `how`."""
    combine = {"any": all_of, "all": any_of}[how]
    return df.filter(combine(value.isNotNull() for value in columns(cols)))


def sample_rows(
    df: DataFrame, fraction: float, seed: int, key: str | None = None
) -> DataFrame:
    """Sample each row with probability `fraction`.

    If `key` is given, sample its values by the MD5 hash of `seed:value` and keep all rows for each sampled value.
    That sample is deterministic across file layouts and systems. Null keys are never sampled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must lie from 0 to 1")
    if key is None:
        return df.sample(float(fraction), seed)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), column(key).cast("string")))
    return df.filter(
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
        < math.ceil(fraction * 2**32)
    )
