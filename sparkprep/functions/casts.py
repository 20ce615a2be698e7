"""Strict string casts that return null for malformed or ambiguous input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from sparkprep.functions.columns import ColumnOrName, column
from sparkprep.functions.text import full_match

MONEY = DecimalType(12, 2)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Spark's built-in casts accept exponents, partial dates and trailing text; these patterns reject them.
_TYPE_PATTERNS = (
    (IntegralType, "[+-]?[0-9]+"),
    (DecimalType, r"[+-]?[0-9]+(\.[0-9]+)?"),
    (DateType, _DATE_PATTERN),
    ((TimestampNTZType, TimestampType), _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"),
)


def try_cast_text(col: ColumnOrName, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null if it is malformed or out of range.

    Decimals are rounded half away from zero. Dates must be yyyy-MM-dd and timestamps yyyy-MM-dd HH:mm:ss.
    """
    value = column(col).try_cast(data_type)
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return F.when(full_match(col, pattern), value)
    return value


def money(col: ColumnOrName) -> Column:
    """Parse an amount like ` 12.305 `, rounded to cents. Decimal commas, currency signs and error codes yield null."""
    return try_cast_text(F.trim(column(col)), MONEY)
