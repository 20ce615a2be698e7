"""Silver layer: conform the raw log and roster."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.audit.schema import (
    LOG_SCHEMA,
    LOOKUP_PARTY_COLUMNS,
    SENIOR_PREFIXES,
    TERMINATED,
)
from sparkprep.functions.columns import ColumnOrName, column, sql_text
from sparkprep.functions.dates import strict_date, list_strict_date_strings
from sparkprep.functions.ids import normalize_id
from sparkprep.functions.text import composite_key, starts_with_any

WATCHLIST_COLUMNS = (
    "full_name",
    "title",
    "tax_id",
    "hr_status",
    "access_status",
    "company",
    "tax_id_norm",
)

_MAX_PUSHDOWN_DAYS = 1_000


def filter_lookups_by_date(
    log: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows with a valid date from `start` to `end` inclusive and add `lookup_date`. Both bounds are optional.

    A predicate on a parsed date cannot be pushed down. Each date has only one representation in the strict format,
    so a bounded range uses an IN list of strings, which lets Parquet skip row groups and databases use an index.
    """
    lookup_date = strict_date("date_text")
    if start and end and 0 <= (end - start).days < _MAX_PUSHDOWN_DAYS:
        predicate = F.expr(
            f"date_text IN ({', '.join(map(sql_text, list_strict_date_strings(start, end)))})"
        )
    else:
        predicate = lookup_date >= start if start else lookup_date.isNotNull()
        predicate = predicate & (lookup_date <= end) if end else predicate
    return log.filter(predicate).withColumn("lookup_date", lookup_date)


def bad_dates(log: DataFrame) -> DataFrame:
    """Return log rows with a missing, invalid or wrongly formatted date. These never match any date range."""
    return log.filter(strict_date("date_text").isNull())


def lookup_key(slashed_date: ColumnOrName = "date_text") -> Column:
    """Build the composite key that auditors use to trace a lookup.

    The key has no separators and can collide, so group by its component columns instead.
    """
    return composite_key([*LOOKUP_PARTY_COLUMNS, slashed_date])


def conform_log(
    log: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Build the silver log for a date range.

    Casts columns to `LOG_SCHEMA`, adds `lookup_date` and `lookup_key`, and replaces slashes in `date_text` with dashes.
    """
    typed_log = filter_lookups_by_date(log, start, end).select(
        *(column(f.name).cast(f.dataType) for f in LOG_SCHEMA), "lookup_date"
    )
    return typed_log.withColumns(
        {
            "lookup_key": lookup_key(),
            "date_text": F.replace("date_text", F.lit("/"), F.lit("-")),
        }
    )


def filter_senior_staff(
    roster: DataFrame, prefixes: Sequence[str] = SENIOR_PREFIXES
) -> DataFrame:
    """Keep roster rows with a senior title, including terminated staff, and add `tax_id_norm`."""
    return roster.filter(starts_with_any("title", prefixes)).withColumn(
        "tax_id_norm", normalize_id("tax_id")
    )


def conform_watchlist(
    roster: DataFrame, prefixes: Sequence[str] = SENIOR_PREFIXES
) -> DataFrame:
    """Build the silver watchlist by selecting the columns the audit needs from `filter_senior_staff`."""
    return filter_senior_staff(roster, prefixes).select(*WATCHLIST_COLUMNS)


def exclude_terminated(staff: DataFrame) -> DataFrame:
    """Drop terminated staff. Rows with a null `access_status` are also dropped because their status is unknown."""
    return staff.filter(F.col("access_status") != TERMINATED)
