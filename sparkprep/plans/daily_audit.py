"""Daily audit pipeline: raw log and roster through bronze, silver and gold, followed by reporting and validation.

Stages exchange data only through tables, so each can run independently and a failed run can be resumed.
Rerunning a date window overwrites it, which also picks up late-arriving log rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.audit import checks
from sparkprep.audit.hits import HIT_COLUMNS, match_watchlist
from sparkprep.audit.reports import REPORT_SHEET, deliver_report
from sparkprep.audit.roster import read_roster
from sparkprep.audit.store import (
    AuditTables,
    quarantine_bad_dates,
    write_gold_hits,
    write_silver_log,
    write_bronze_roster,
    write_silver_watchlist,
)
from sparkprep.functions.dates import report_path, resolve_run_window
from sparkprep.operators.aggregate import count_records, summarize
from sparkprep.operators.filters import filter_date_range, filter_recent
from sparkprep.operators.sets import union_by_name
from sparkprep.plans.baseline import compare_with_baseline
from sparkprep.quality.rules import enforce
from sparkprep.sinks.tables import set_table_property, table_properties, write_table
from sparkprep.sources.inline import literal_table, collect_small_table
from sparkprep.sources.landing import read_table
from sparkprep.workspace import scratch

SUCCEEDED, FAILED = "succeeded", "failed"

_RUN_LOG_SCHEMA = (
    "stage string, outcome string, detail string, start_date date, end_date date"
)
_WINDOW_PROPERTY = "audit.window"


@dataclass
class AuditRun:
    """Parameters for a single audit run.

    `log` is a table name or Parquet path and is read in place. `roster` and `baseline` may also be a workbook
    or CSV file; for a roster folder, set the format in `roster_kind`. The window defaults to yesterday and today.
    The bad-date check covers rows loaded since the last run, excluding those loaded before `loaded_since`;
    the window is always audited in full. The report covers the last `export_days`, is split into workbooks of up to
    `workbook_rows` rows, and is skipped if `report_folder` is unset. Check results are always recorded, but a failed
    blocking check aborts the run only if `enforce` is true.
    """

    log: str
    roster: str
    tables: AuditTables
    start: date | None = None
    end: date | None = None
    loaded_since: date | None = None
    roster_kind: str | None = None
    report_folder: str | None = None
    export_days: int = 1
    workbook_rows: int = REPORT_SHEET.max_rows
    baseline: str | None = None
    baseline_sheet: str = REPORT_SHEET.name
    enforce: bool = True
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self) -> None:
        self.start, self.end = resolve_run_window(self.start, self.end)

    @property
    def window_label(self) -> str:
        return f"{self.start}..{self.end}"


def bronze(spark: SparkSession, run: AuditRun) -> None:
    """Snapshot the roster and check that the sources are not empty."""
    roster = write_bronze_roster(
        read_roster(spark, run.roster, run.roster_kind), run.tables, run.run_id
    )
    rejected_count = count_records(spark.table(run.tables.rejected_roster))
    rejected_check = checks.build_check_results(
        rejected_count,
        {"rejected_roster_input": F.col("records")},
        ["rejected_roster_input"],
    )
    apply_quality_gate(
        run,
        "bronze",
        checks.check_sources(read_table(spark, run.log), roster).union(rejected_check),
    )


def silver(spark: SparkSession, run: AuditRun) -> None:
    """Conform the window's lookups and the watchlist. Previously quarantined bad dates do not fail the run."""
    source = read_table(spark, run.log)
    loaded_at = F.col("loaded_at")
    rows_to_check = (
        source.filter(loaded_at.isNull() | (loaded_at >= run.loaded_since))
        if run.loaded_since
        else source
    )
    bad_dates = quarantine_bad_dates(rows_to_check, run.tables, run.run_id)
    log = write_silver_log(source, run.tables, run.start, run.end)
    watchlist = write_silver_watchlist(spark.table(run.tables.roster), run.tables)
    apply_quality_gate(run, "silver", checks.check_silver(log, bad_dates, watchlist))
    set_table_property(spark, run.tables.log, _WINDOW_PROPERTY, run.window_label)


def gold(spark: SparkSession, run: AuditRun) -> None:
    """Overwrite the window's hits. Raises if silver was built for another window, as that would erase these dates."""
    if (
        table_properties(spark, run.tables.log).get(_WINDOW_PROPERTY)
        != run.window_label
    ):
        raise RuntimeError(f"silver has not been completed for {run.window_label}")
    hits = match_watchlist(
        spark.table(run.tables.log), spark.table(run.tables.watchlist)
    )
    write_gold_hits(hits, run.tables.hits, (run.start, run.end))


def report(spark: SparkSession, run: AuditRun) -> None:
    """Export all recent hits, or the no-records marker, to the window's workbook and any overflow workbooks."""
    if run.report_folder is None:
        return
    recent_hits = filter_recent(
        spark.table(run.tables.hits), "lookup_date", run.export_days, run.end
    )
    path = report_path(F.lit(run.end), since=F.lit(run.start))
    deliver_report(
        recent_hits.select(*HIT_COLUMNS), run.report_folder, path, run.workbook_rows
    )


def validation(spark: SparkSession, run: AuditRun) -> None:
    """Profile the window's hits, check their invariants and reconcile them against the baseline, if configured."""
    tables = run.tables
    hits = filter_date_range(
        spark.table(tables.hits), "lookup_date", run.start, run.end
    )
    record(run, checks.profile_gold(hits), tables.profiles)
    results = checks.check_gold_invariants(
        hits, spark.table(tables.log), spark.table(tables.watchlist)
    )
    if run.baseline:
        renames = {header: name for name, header in REPORT_SHEET.headers.items()}
        verdicts, findings = compare_with_baseline(
            hits,
            run.baseline,
            ["seq"],
            sheet=run.baseline_sheet,
            rename=renames,
            ignore=["lookup_date"],
        )
        record(run, findings, tables.findings)
        results = results.union(checks.check_baseline(verdicts))
    apply_quality_gate(run, "validation", results)


STAGES: dict[str, Callable[[SparkSession, AuditRun], None]] = {
    "bronze": bronze,
    "silver": silver,
    "gold": gold,
    "report": report,
    "validation": validation,
}


def run_audit(
    spark: SparkSession, run: AuditRun, stages: Sequence[str] = tuple(STAGES)
) -> None:
    """Run stages in order and log each outcome. Notifications should use the row whose stage is `run`."""
    if unknown_stages := [name for name in stages if name not in STAGES]:
        raise ValueError(f"no such stages: {unknown_stages}")
    for name in stages:
        try:
            with scratch():
                STAGES[name](spark, run)
        except Exception as error:
            _log_outcome(spark, run, [name, "run"], FAILED, f"{name}: {error}")
            raise
        _log_outcome(
            spark, run, [name, "run"] if name == "validation" else [name], SUCCEEDED
        )


def resume_audit(spark: SparkSession, run: AuditRun) -> list[str]:
    """Resume from the first stage that has not succeeded for this run ID and window. Returns the executed stage names."""
    completed = set()
    if spark.catalog.tableExists(run.tables.runs):
        is_same_run = (
            (F.col("run_id") == run.run_id)
            & (F.col("start_date") == run.start)
            & (F.col("end_date") == run.end)
        )
        latest_outcomes = (
            spark.table(run.tables.runs)
            .filter(is_same_run)
            .groupBy("stage")
            .agg(F.max_by("outcome", "recorded_at"))
        )
        completed = {
            stage
            for stage, outcome in latest_outcomes.collect()
            if outcome == SUCCEEDED
        }
    remaining = list(STAGES)
    while remaining and remaining[0] in completed:
        remaining.pop(0)
    run_audit(spark, run, remaining)
    return remaining


def layer_counts(spark: SparkSession, run: AuditRun) -> DataFrame:
    """Return one row per table with its `row_count` and, if it has a `lookup_date` column, its date range."""
    tables = {
        "source_log": read_table(spark, run.log),
        "bronze_roster": spark.table(run.tables.roster),
        "silver_log": spark.table(run.tables.log),
        "bad_dates": spark.table(run.tables.bad_dates),
        "silver_watchlist": spark.table(run.tables.watchlist),
        "gold_hits": spark.table(run.tables.hits),
    }

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        date_metrics = (
            checks.date_range_metrics() if "lookup_date" in df.columns else {}
        )
        return summarize(
            df,
            [],
            {"table_name": F.lit(name), "row_count": F.count("*"), **date_metrics},
        )

    return union_by_name(summarize_table(name, df) for name, df in tables.items())


def apply_quality_gate(run: AuditRun, stage: str, results: DataFrame) -> None:
    """Record check results and, if `run.enforce` is true, raise when a blocking check has failed."""
    collected_results = collect_small_table(results)
    record(
        run,
        collected_results.select(F.lit(stage).alias("stage"), "*"),
        run.tables.checks,
    )
    enforce(collected_results, stop=run.enforce)


def _log_outcome(
    spark: SparkSession,
    run: AuditRun,
    stages: list[str],
    outcome: str,
    detail: str = "",
) -> None:
    rows = [(stage, outcome, detail, run.start, run.end) for stage in stages]
    record(run, literal_table(spark, rows, _RUN_LOG_SCHEMA), run.tables.runs)


def record(run: AuditRun, summary: DataFrame, table: str) -> None:
    """Append a small summary to a history table as a single file, adding the run ID and a timestamp."""
    metadata_cols = [
        F.lit(run.run_id).alias("run_id"),
        F.lit(datetime.now(timezone.utc)).alias("recorded_at"),
    ]
    write_table(summary.select(*metadata_cols, "*").coalesce(1), table, "append")
