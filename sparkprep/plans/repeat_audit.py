"""The repeat audit: identical lookups made more than once a day by users who are not senior staff."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.audit.conform import conform_log
from sparkprep.audit.hits import get_daily_window
from sparkprep.audit.repeats import exclude_senior_actors, find_same_day_repeats
from sparkprep.audit.reports import REPORT_SHEET, deliver_report
from sparkprep.audit.store import (
    GOLD_HITS,
    AuditTables,
    write_gold_hits,
    write_silver_watchlist,
)
from sparkprep.functions.dates import report_path
from sparkprep.operators.filters import filter_recent
from sparkprep.sinks.tables import write_table
from sparkprep.workspace import scratch

# A separate folder avoids filename collisions with the other audits, whose workbooks are also named by date.
REPORT_SUBFOLDER = "repeats"

GOLD_REPEATS = replace(
    GOLD_HITS,
    comment="Gold: same-day repeats of a lookup by users who are not senior staff.",
)


@scratch()
def run_repeat_audit(
    log: DataFrame,
    roster: DataFrame,
    tables: AuditTables,
    run_date: date,
    report_folder: str,
    *,
    full_history: bool = False,
    workbook_rows: int = REPORT_SHEET.max_rows,
) -> DataFrame:
    """Write repeated lookups to gold, report all recent ones and return the gold table.

    Processes the dates from `get_daily_window`, or the whole log if `full_history` is true.
    """
    window = None if full_history else get_daily_window(run_date)
    lookups = conform_log(log, *window) if window else conform_log(log)
    repeats = write_table(
        find_same_day_repeats(lookups),
        tables.repeats,
        comment="Silver: the latest run's repeats.",
    )
    hits = exclude_senior_actors(repeats, write_silver_watchlist(roster, tables))
    stored_hits = write_gold_hits(hits, tables.repeat_hits, window, GOLD_REPEATS)

    recent_hits = filter_recent(stored_hits, "lookup_date", 1, run_date)
    deliver_report(
        recent_hits,
        f"{report_folder}/{REPORT_SUBFOLDER}",
        report_path(F.lit(run_date)),
        workbook_rows,
    )
    return stored_hits
