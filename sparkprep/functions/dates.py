"""Date parsing and formatting, independent of the session's time zone and locale."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkprep.functions.columns import ColumnOrName, column
from sparkprep.functions.text import full_match

# Portuguese month names, as they appear in report folders.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# Date formats found in manually entered data and spreadsheets. Month-first formats are excluded.
MANUAL_ENTRY_FORMATS = ("d/M/yyyy", "d-M-yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

_FIELD_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def strict_date(col: ColumnOrName) -> Column:
    """Parse a valid calendar date in exactly dd/MM/yyyy format, returning null for anything else.

    Reorders the string to ISO format and casts it, because a format pattern would depend on the session's parser policy.
    """
    text = column(col)
    iso_date = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return F.when(
        full_match(text, "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"),
        iso_date.try_cast("date"),
    )


def parse_mixed_date(
    col: ColumnOrName, formats: Sequence[str] = MANUAL_ENTRY_FORMATS
) -> Column:
    """Trim a string and parse it with the first format that yields a valid date, or return null.

    Formats require `yyyy`, `MM` or `M`, and `dd` or `d`. Optional `HH`, `mm` and `ss` are validated, then dropped.
    """
    text = F.trim(column(col))

    def parse_with_format(fmt: str) -> Column:
        tokens = re.split("([A-Za-z]+)", fmt)
        if not set(tokens[1::2]) <= set(_FIELD_PATTERNS) or not set("yMd") <= set(fmt):
            raise ValueError(f"not a date format: {fmt}")
        pattern = "".join(
            _FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
        )
        iso_date = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
        return F.when(full_match(text, pattern), iso_date.try_cast("date"))

    return F.coalesce(*map(parse_with_format, formats))


def list_strict_date_strings(start: date, end: date) -> list[str]:
    """List every string that `strict_date` parses to a date from `start` to `end` inclusive."""
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    return [f"{day.day:02}/{day.month:02}/{day.year:04}" for day in days]


def month_bounds(day: date) -> tuple[date, date]:
    """Return the first and last day of the month containing `day`."""
    month_start = day.replace(day=1)
    return month_start, (month_start + timedelta(days=31)).replace(day=1) - timedelta(
        days=1
    )


def resolve_run_window(
    start: date | None = None, end: date | None = None
) -> tuple[date, date]:
    """Return an inclusive date window. `end` defaults to today and `start` to the day before `end`."""
    end = end or date.today()
    start = start or end - timedelta(days=1)
    if start > end:
        raise ValueError(f"the window starts on {start}, after its end on {end}")
    return start, end


def parse_datetime(
    col: ColumnOrName, pattern: str, target_type: Literal["date", "timestamp"] = "date"
) -> Column:
    """Parse a date or session-time-zone timestamp with any Spark datetime pattern. Invalid input yields null."""
    return F.try_to_timestamp(column(col), F.lit(pattern)).cast(target_type)


def combine_date_time(day: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine a date and a strict HH:mm time (00:00 to 23:59) into a `timestamp_ntz`, or null if invalid."""
    timestamp_text = F.concat(column(day).cast("string"), F.lit(" "), column(time_text))
    return F.when(
        full_match(time_text, "([01][0-9]|2[0-3]):[0-5][0-9]"),
        timestamp_text.try_cast("timestamp_ntz"),
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return (column(end) - column(start)).cast("bigint")


def month_name(col: ColumnOrName, names: Sequence[str] = MONTH_NAMES) -> Column:
    return F.get(F.lit(list(names)), F.month(column(col)) - 1)


def day_label(col: ColumnOrName, separator: str = "_") -> Column:
    """Format a date in day-first order, such as `19_03_2024`."""
    return F.date_format(column(col), separator.join(("dd", "MM", "yyyy")))


def report_path(day: ColumnOrName, since: ColumnOrName | None = None) -> Column:
    """Build a daily workbook's path relative to the report folder: `2024/Março/19-03-2024.xlsx`.

    If `since` is given, the file name is the date range instead: `2024/Março/2024-03-18_2024-03-19.xlsx`.
    """
    stem = (
        day_label(day, "-")
        if since is None
        else F.concat(column(since), F.lit("_"), column(day))
    )
    return F.concat(
        F.year(column(day)),
        F.lit("/"),
        month_name(day),
        F.lit("/"),
        stem,
        F.lit(".xlsx"),
    )


def report_subject(title: str, day: ColumnOrName) -> Column:
    """Build a message subject by concatenating the title and date, such as `Monitoramento19_03_2024`."""
    return F.concat(F.lit(title), day_label(day))
