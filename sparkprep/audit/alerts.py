"""Threshold alerts on the number of watchlist hits per run date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.audit.checks import date_range_metrics
from sparkprep.audit.hits import hit_count_metrics
from sparkprep.audit.reports import REPORT_TITLE
from sparkprep.functions.dates import report_path, report_subject
from sparkprep.operators.aggregate import summarize
from sparkprep.operators.filters import filter_date_range, filter_recent
from sparkprep.operators.render import render_row_as_table

_ALERT_INTRO_HTML = "<p>The audit found lookups of senior staff.</p>"


def build_alert_summary(
    hits: DataFrame, run_date: date, lookback_days: int = 1, threshold: int = 0
) -> DataFrame:
    """Summarize hits dated at most `lookback_days` before `run_date` in exactly one row, with a `fires` flag."""
    summary = summarize(
        filter_recent(hits, "lookup_date", lookback_days, run_date), [], alert_metrics()
    )
    return summary.withColumns(
        {
            "report_path": report_path(F.lit(run_date)),
            "fires": F.col("hits") > threshold,
        }
    )


def replay_alerts(
    hits: DataFrame, start: date, end: date, lookback_days: int = 1
) -> DataFrame:
    """Backfill metrics for each `run_date` from `start` to `end`, covering that day and the prior `lookback_days`."""
    run_date_col = F.explode(
        F.sequence("lookup_date", F.date_add("lookup_date", lookback_days))
    )
    hits_by_run_date = filter_date_range(
        hits.withColumn("run_date", run_date_col), "run_date", start, end
    )
    return summarize(hits_by_run_date, ["run_date"], alert_metrics())


def build_alert_messages(summaries: DataFrame, threshold: int = 0) -> DataFrame:
    """Build one message for each `run_date` whose hit count exceeds the threshold."""
    subject = report_subject(REPORT_TITLE, "run_date").alias("subject_line")
    return summaries.filter(F.col("hits") > threshold).select(
        "run_date", *hit_count_metrics(), subject, alert_body()
    )


def alert_body() -> Column:
    """Build the message `body` from the `alert_metrics` columns. Alerts write no workbook, so none is referenced."""
    return F.concat(
        F.lit(_ALERT_INTRO_HTML), render_row_as_table(list(alert_metrics()))
    ).alias("body")


def alert_metrics() -> dict[str, Column]:
    return hit_count_metrics() | date_range_metrics()
