"""Helpers for 11-digit tax IDs, which may arrive with or without separators and leading zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkprep.functions.columns import ColumnOrName, column
from sparkprep.functions.text import full_match, pad_left, regex_replace

TAX_ID_DIGITS = 11


def strip_separators(col: ColumnOrName) -> Column:
    """Remove dots and dashes from an ID."""
    return F.replace(F.replace(column(col), F.lit(".")), F.lit("-"))


def normalize_id(col: ColumnOrName) -> Column:
    """Strip dots, dashes and leading zeros for comparison. An all-zero ID becomes an empty string."""
    return F.ltrim(strip_separators(col), F.lit("0"))


def format_id(col: ColumnOrName) -> Column:
    """Format a normalized ID as `ddd.ddd.ddd-dd`. Return null unless it consists of 1 to 11 digits."""
    formatted = regex_replace(
        pad_left(col, TAX_ID_DIGITS, "0"), "(...)(...)(...)(..)", "$1.$2.$3-$4"
    )
    return F.when(full_match(col, f"[0-9]{{1,{TAX_ID_DIGITS}}}"), formatted)
