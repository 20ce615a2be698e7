"""Helpers for column references and SQL quoting.

Throughout the library, a string is treated as a literal column name, so callers do not need to
quote headers such as `Gestor(a) E-mail` or `Chave cons.`.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Quote a value as a Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(col: ColumnOrName) -> Column:
    return F.col(quoted(col)) if isinstance(col, str) else col


def columns(cols: Iterable[ColumnOrName]) -> list[Column]:
    return [column(col) for col in cols]


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Return the column name that matches `name` case-insensitively. Exactly one column must match."""
    matches = [col_name for col_name in df.columns if col_name.lower() == name.lower()]
    if len(matches) != 1:
        raise ValueError(
            f"{name!r} fits several columns: {matches}"
            if matches
            else f"no such columns: {[name]}"
        )
    return matches[0]


def resolve_column(df: DataFrame, name: str) -> Column:
    """Return the column matched by `resolve_column_name`, regardless of the session's case sensitivity."""
    return column(resolve_column_name(df, name))


def named(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def case_when(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first branch whose condition is true, or `default` if none is."""
    case_expr = F.when(*branches[0])
    for condition, value in branches[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters do not re-evaluate it."""
    return F.explode(F.array(expression))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record when selected. Values can be columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))
