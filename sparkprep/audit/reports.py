"""Build audit workbooks and messages. Messages are returned as rows for a downstream mailer to send."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.dates import report_path, report_subject
from sparkprep.operators.filters import filter_date_range
from sparkprep.operators.render import render_pages
from sparkprep.sinks.workbooks import (
    TOO_LARGE,
    SheetFormat,
    split_oversized_reports,
    write_reports,
    write_workbooks,
)
from sparkprep.sources.inline import generate_rows, literal_table
from sparkprep.workspace import materialize, scratch

# The report title, key header and no-records marker use the wording that auditors are familiar with.
REPORT_TITLE = "Monitoramento"
REPORT_SHEET = SheetFormat(
    name=REPORT_TITLE,
    headers={"lookup_key": "Chave cons."},
    order_by=["seq"],
    marker=("LOG", "Sem registro"),
)


class ReportTooLarge(RuntimeError):
    """Raised when a report exceeds the workbook row limit."""


def export_report(
    df: DataFrame, output_dir: str, path: Column, max_rows: int = REPORT_SHEET.max_rows
) -> None:
    """Write `df`, or the no-records marker if it is empty, to a single workbook under `output_dir`.

    Raises `ReportTooLarge` without writing a file if the row count exceeds `max_rows`.
    """
    expected_reports = df.sparkSession.range(1, numPartitions=1).select(
        path.alias("report_path")
    )
    sheet_format = replace(REPORT_SHEET, max_rows=max_rows)
    with scratch():
        report = write_reports(
            df.withColumn("report_path", path),
            output_dir,
            "report_path",
            sheet_format,
            expected_reports,
        ).first()
    if report.outcome == TOO_LARGE:
        raise ReportTooLarge(
            f"{report.report_path} would have {report.rows} rows; the limit is {max_rows}"
        )


def deliver_report(
    df: DataFrame, output_dir: str, path: Column, max_rows: int = REPORT_SHEET.max_rows
) -> DataFrame:
    """Write a materialized `df`, or the no-records marker if it is empty, splitting it across workbooks as needed.

    Workbooks are written in parallel. Returns the written rows, each with the `report_path` of its workbook.
    """
    sheet_format = replace(REPORT_SHEET, max_rows=max_rows)
    row_count = df.count()
    if not row_count:
        header, no_records_text = sheet_format.marker
        df = literal_table(df.sparkSession, [(no_records_text,)], f"{header} string")
        sheet_format = replace(sheet_format, order_by=())
    report_rows = df.withColumn("report_path", path)
    if row_count > max_rows:
        report_rows = materialize(
            split_oversized_reports(report_rows, "report_path", sheet_format), "volumes"
        )
    write_workbooks(report_rows, output_dir, "report_path", sheet_format)
    return report_rows


def write_daily_reports(
    hits: DataFrame, output_dir: str, start: date, end: date
) -> DataFrame:
    """Write one workbook per day from `start` to `end`, including days with no hits, and return the manifest."""
    report_date = F.date_add(F.lit(start), F.col("row_no").cast("int"))
    date_columns = {"report_date": report_date, "report_path": report_path(report_date)}
    date_spine = generate_rows(hits.sparkSession, (end - start).days + 1, date_columns)
    report_rows = filter_date_range(hits, "lookup_date", start, end).withColumn(
        "report_path", report_path("lookup_date")
    )
    manifest = write_reports(
        report_rows, output_dir, "report_path", REPORT_SHEET, date_spine
    )
    return date_spine.join(manifest, "report_path").selectExpr(
        "report_date", "report_path", "rows AS hits", "outcome"
    )


def report_messages(report_rows: DataFrame, run_date: date) -> DataFrame:
    """Render `deliver_report` output as paginated messages, each with a subject, HTML table and workbook path."""
    display_columns = report_rows.drop("report_path").columns
    order_by = [
        name for name in REPORT_SHEET.order_by if name in display_columns
    ] or display_columns
    pages = render_pages(
        report_rows, ["report_path"], display_columns, order_by
    ).withColumn("run_date", F.lit(run_date))
    subject = report_subject(REPORT_TITLE, "run_date").alias("subject_line")
    return pages.select(
        "run_date",
        subject,
        F.col("html").alias("body"),
        "report_path",
        "page_no",
        "page_count",
    )
