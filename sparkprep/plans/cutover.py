"""Validate the migrated audit against the legacy system's daily workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.audit.checks import check_baseline
from sparkprep.audit.reports import REPORT_SHEET
from sparkprep.functions.dates import parse_mixed_date
from sparkprep.operators.aggregate import count_records, summarize
from sparkprep.operators.filters import filter_date_range
from sparkprep.operators.joins import join_multiple
from sparkprep.plans.baseline import align_with_text_baseline
from sparkprep.plans.daily_audit import AuditRun, apply_quality_gate, record, run_audit
from sparkprep.quality.reconcile import compare_keys, reconcile
from sparkprep.sources.inline import generate_rows
from sparkprep.sources.lineage import SOURCE_FILE
from sparkprep.sources.listing import extension_glob, list_files
from sparkprep.sources.workbooks import SHEET_ROW, read_workbooks
from sparkprep.workspace import scratch

# Captures the workbook's date and, for multi-part workbooks, the total number of parts for that date.
_WORKBOOK_NAME_PATTERN = (
    r"(?i)(?:\A|/)([0-9]{2}-[0-9]{2}-[0-9]{4})(?:_part-[0-9]+-of-([0-9]+))?\.xlsx\z"
)


def validate_cutover(
    spark: SparkSession, run: AuditRun, baseline_folder: str
) -> DataFrame:
    """Audit the run's window and compare each day's gold with its workbook `dd-MM-yyyy.xlsx` below the folder.

    A workbook with the no-records marker means no hits, whereas a missing or unreadable one is an error. The checks of
    the whole window are recorded under one verdict, which fails the job if the run enforces its checks. Returns, for
    each day, the rows of both sides, those whose `seq` the other side lacks, and whether the `rows_agree`.
    """
    run_audit(spark, run, ["bronze", "silver", "gold"])
    lookup_date = F.date_add(F.lit(run.start), F.col("row_no").cast("int"))
    dates_df = generate_rows(
        spark, (run.end - run.start).days + 1, {"lookup_date": lookup_date}
    ).drop("row_no")
    gold_df = filter_date_range(
        spark.table(run.tables.hits), "lookup_date", run.start, run.end
    )

    with scratch() as persist_result:
        baseline_df = _read_baseline(dates_df, baseline_folder)
        has_only_markers = baseline_df.columns == ["lookup_date"]
        expected_df, actual_df = align_with_text_baseline(
            gold_df.limit(0) if has_only_markers else baseline_df, gold_df
        )
        results_df, findings_df = reconcile(
            expected_df, actual_df, ["lookup_date", "seq"]
        )
        record(run, findings_df, run.tables.findings)
        apply_quality_gate(run, "cutover", check_baseline(results_df))
        return persist_result(_compare_days(dates_df, expected_df, actual_df))


def _read_baseline(dates_df: DataFrame, folder: str) -> DataFrame:
    """Read the baseline hits for the given dates as strings, with `lookup_date` parsed from each file name."""

    def filter_by_file_date(df: DataFrame, path_col: str) -> DataFrame:
        file_date = parse_mixed_date(
            F.regexp_extract(path_col, _WORKBOOK_NAME_PATTERN, 1), ["dd-MM-yyyy"]
        )
        return df.withColumn("lookup_date", file_date).join(
            F.broadcast(dates_df), "lookup_date", "left_semi"
        )

    baseline_df, rejected_df = read_workbooks(
        dates_df.sparkSession, folder, REPORT_SHEET.name
    )
    if rejected_row := filter_by_file_date(rejected_df, SOURCE_FILE).first():
        raise ValueError(
            f"the baseline {rejected_row[SOURCE_FILE]} cannot be read: {rejected_row.reason}"
        )

    files_df = filter_by_file_date(
        list_files(dates_df.sparkSession, folder, extension_glob("xlsx")), "file_path"
    )
    expected_parts = F.coalesce(
        F.max(F.regexp_extract("file_path", _WORKBOOK_NAME_PATTERN, 2).try_cast("int")),
        F.lit(1),
    )
    complete_dates_df = summarize(
        files_df, ["lookup_date"], {"complete": F.count("*") == expected_parts}
    ).filter("complete")
    if (
        missing_row := dates_df.join(complete_dates_df, "lookup_date", "left_anti")
        .orderBy("lookup_date")
        .first()
    ):
        raise FileNotFoundError(
            f"the baseline of {missing_row.lookup_date} is missing, incomplete or there twice"
        )

    marker_col, marker_text = REPORT_SHEET.marker
    if marker_col in baseline_df.columns:
        baseline_df = baseline_df.filter(
            ~F.col(marker_col).eqNullSafe(marker_text)
        ).drop(marker_col)
    header_to_column = {header: name for name, header in REPORT_SHEET.headers.items()}
    return (
        filter_by_file_date(baseline_df, SOURCE_FILE)
        .withColumnsRenamed(header_to_column)
        .drop(SOURCE_FILE, SHEET_ROW)
    )


def _compare_days(
    dates_df: DataFrame, expected_df: DataFrame, actual_df: DataFrame
) -> DataFrame:
    sides = ("only_expected", "only_actual")
    unmatched_aggs = {
        side: F.sum(F.when(F.col("side") == side, F.col("row_count"))) for side in sides
    }
    count_dfs = [
        dates_df,
        count_records(expected_df, ["lookup_date"], "expected_rows"),
        count_records(actual_df, ["lookup_date"], "actual_rows"),
        summarize(
            compare_keys(expected_df, actual_df, ["lookup_date", "seq"]),
            ["lookup_date"],
            unmatched_aggs,
        ),
    ]
    rows_agree = F.expr(
        "only_expected = 0 AND only_actual = 0 AND expected_rows = actual_rows"
    )
    return (
        join_multiple(count_dfs, ["lookup_date"], "left")
        .fillna(0)
        .withColumn("rows_agree", rows_agree)
    )
