"""Operators that select, derive, cleanse and cast columns. None of them triggers a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from sparkprep.functions.casts import try_cast_text
from sparkprep.functions.columns import column, resolve_column_name
from sparkprep.functions.dates import day_label, month_name, report_path, report_subject
from sparkprep.functions.text import (
    cleanse_text,
    empty_as_null,
    snake_case_name,
    trim_white_space,
)

Types = Mapping[str, DataType | str]


def select_fields(
    df: DataFrame,
    keep: Sequence[str] = (),
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    cast: Types | None = None,
    keep_others: bool = True,
) -> DataFrame:
    """Select, drop, cast and rename columns, matching their input names case-insensitively.

    The columns in `keep` come first. With `keep_others`, unlisted columns follow, so new source columns
    pass through. A missing or ambiguous column name raises an error.
    """
    keep, drop = (
        [resolve_column_name(df, name) for name in names] for names in (keep, drop)
    )
    rename, cast = _resolve_column_names(df, rename or {}), _resolve_column_names(
        df, cast or {}
    )
    other_cols = [name for name in df.columns if keep_others and name not in keep]
    selected_cols = [name for name in (*keep, *other_cols) if name not in drop]
    typed_df = df.select(
        *(
            column(name).cast(cast[name]) if name in cast else column(name)
            for name in selected_cols
        )
    )
    return _rename_columns(typed_df, [rename.get(name, name) for name in selected_cols])


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Convert column names to snake_case. Raises ValueError if the resulting names collide."""
    return _rename_columns(df, [snake_case_name(name) for name in df.columns])


def formula(df: DataFrame, steps: Iterable[tuple[str, Column | str]]) -> DataFrame:
    """Add or overwrite columns in order from Column or SQL expressions. Each step can reference earlier ones."""
    for name, expression in steps:
        df = df.withColumn(
            name, F.expr(expression) if isinstance(expression, str) else expression
        )
    return df


def multi_field_formula(
    df: DataFrame, cols: Iterable[str], expression: Callable[[Column], Column]
) -> DataFrame:
    """Overwrite each column in `cols` with `expression` applied to it, in a single projection."""
    names = [resolve_column_name(df, name) for name in cols]
    return df.withColumns({name: expression(column(name)) for name in names})


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def blank_to_null(
    df: DataFrame, cols: Sequence[str] | None = None, *, trim: bool = False
) -> DataFrame:
    """Replace empty strings with null, by default in all string columns. `trim` trims whitespace first."""
    return multi_field_formula(
        df,
        text_columns(df) if cols is None else cols,
        lambda text: empty_as_null(trim_white_space(text) if trim else text),
    )


def cleanse(df: DataFrame, cols: Sequence[str], **options: Any) -> DataFrame:
    """Apply `cleanse_text` with `options` to string columns, and fill nulls in numeric columns with 0.

    Columns of other types, such as dates, have no natural default and are left unchanged.
    """

    def cleanse_column(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            return cleanse_text(name, **options)
        return (
            F.coalesce(column(name), F.lit(0).cast(data_type))
            if isinstance(data_type, NumericType)
            else column(name)
        )

    names = [resolve_column_name(df, name) for name in cols]
    return df.withColumns({name: cleanse_column(name) for name in names})


def enforce_schema(df: DataFrame, types: Types) -> DataFrame:
    """Cast columns to explicit types. A value that cannot be converted fails the job, with or without ANSI mode."""

    def cast_or_raise(name: str, data_type: DataType | str) -> Column:
        value = column(name)
        result = column(name).try_cast(data_type)
        error_message = F.concat(
            F.lit(f"column {name} cannot hold the value "), value.cast("string")
        )
        return F.when(
            value.isNotNull(), F.coalesce(result, F.raise_error(error_message))
        )

    return df.withColumns(
        {
            name: cast_or_raise(name, data_type)
            for name, data_type in _resolve_column_names(df, types).items()
        }
    )


def safe_cast(df: DataFrame, types: Types, failures: str | None = None) -> DataFrame:
    """Trim spaces from string columns and cast them. Values rejected by `try_cast_text` become null.

    If set, `failures` names an extra column that counts the failed casts in each row.
    """
    cast_exprs = {
        name: try_cast_text(
            F.trim(column(name)),
            DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type,
        )
        for name, data_type in _resolve_column_names(df, types).items()
    }
    if failures:
        failure_flags = [
            (column(name).isNotNull() & value.isNull()).cast("int")
            for name, value in cast_exprs.items()
        ]
        df = df.withColumn(failures, sum(failure_flags, F.lit(0)))
    return df.withColumns(cast_exprs)


def date_parts(df: DataFrame, col: str) -> DataFrame:
    """Derive zero-padded `day` and `month`, plus `year`, `month_name` and `day_label`, from a date column."""
    date_col = column(col)
    return df.withColumns(
        {
            "day": F.date_format(date_col, "dd"),
            "month": F.date_format(date_col, "MM"),
            "year": F.year(date_col),
            "month_name": month_name(date_col),
            "day_label": day_label(date_col),
        }
    )


def report_names(
    df: DataFrame, date_col: str, title: str, since_col: str | None = None
) -> DataFrame:
    """Add `report_path` and email `subject_line` columns derived from each row's date."""
    return df.withColumns(
        {
            "report_path": report_path(date_col, since_col),
            "subject_line": report_subject(title, date_col),
        }
    )


def _resolve_column_names(df: DataFrame, settings: Mapping[str, Any]) -> dict[str, Any]:
    return {
        resolve_column_name(df, name): setting for name, setting in settings.items()
    }


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if duplicates := [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]:
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*names)
