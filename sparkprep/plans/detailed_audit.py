"""Detailed audit: recent hits matched on cleansed name, delivered as a workbook and an email message."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.audit.hits import find_watchlist_hits_detailed
from sparkprep.audit.reports import REPORT_SHEET, deliver_report, report_messages
from sparkprep.audit.store import AuditTables
from sparkprep.functions.dates import report_path
from sparkprep.sinks.tables import TableSpec, replace_partition
from sparkprep.workspace import materialize, scratch

REPORT_OUTBOX = TableSpec(
    "run_date date, subject_line string, body string, report_path string, page_no int, page_count int",
    "Each run date's message for the mailer, in pages: rows as an HTML table, and the workbook that holds them.",
    partition_by=["run_date"],
)


def run_detailed_audit(
    log: DataFrame,
    roster: DataFrame,
    tables: AuditTables,
    run_date: date,
    report_folder: str,
    workbook_rows: int = REPORT_SHEET.max_rows,
) -> DataFrame:
    """Write all hits for the run date to a workbook and, once that succeeds, to the outbox. Returns the hits.

    Rows beyond `workbook_rows` overflow into numbered workbooks.
    """
    hits = materialize(
        find_watchlist_hits_detailed(log, roster, run_date), "detailed_hits"
    )
    with scratch():
        delivered = deliver_report(
            hits, report_folder, report_path(F.lit(run_date)), workbook_rows
        )
        replace_partition(
            report_messages(delivered, run_date),
            tables.messages,
            REPORT_OUTBOX,
            run_date,
        )
    return hits
