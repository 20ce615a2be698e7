"""Start one of the jobs. Tables are catalog names or Parquet paths, and dates are yyyy-MM-dd."""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from sparkprep.audit.names import match_names_by_model
from sparkprep.audit.schema import LOG_COLUMNS
from sparkprep.audit.store import AuditTables
from sparkprep.functions.documents import string_struct
from sparkprep.plans.alerting import run_alert
from sparkprep.plans.baseline import validate_against_baseline
from sparkprep.plans.cutover import validate_cutover
from sparkprep.plans.daily_audit import STAGES, AuditRun, resume_audit, run_audit
from sparkprep.plans.detailed_audit import run_detailed_audit
from sparkprep.plans.incremental_audit import run_incremental_audit
from sparkprep.plans.landing_load import load_landing
from sparkprep.plans.log_merge import merge_corrections, initialize_log
from sparkprep.plans.prices import run_price_index, run_price_summary
from sparkprep.plans.repeat_audit import run_repeat_audit
from sparkprep.plans.roster_merge import merge_roster_changes, initialize_roster
from sparkprep.quality.rules import QualityError
from sparkprep.session import session_builder
from sparkprep.sinks.tables import write_table
from sparkprep.sources.landing import read_table
from sparkprep.streaming.audit import (
    stream_alert_counts,
    stream_repeat_lookups,
    stream_watchlist_hits,
)
from sparkprep.streaming.feed import Feed
from sparkprep.streaming.ingest import ingest_incremental
from sparkprep.streaming.roster import stream_upsert_roster
from sparkprep.workspace import scratch

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace


def daily_audit(spark: SparkSession, args: Arguments) -> None:
    """Find the lookups of senior staff, from raw sources to report and validation."""
    if args.resume and not args.run_id:
        raise SystemExit("--resume needs the --run-id of the stopped run")
    run = AuditRun(
        log=args.log,
        roster=args.roster,
        tables=_audit_tables(args),
        start=args.start,
        end=args.end,
        loaded_since=args.loaded_since,
        roster_kind=args.roster_kind,
        report_folder=args.report_folder,
        export_days=args.export_days,
        baseline=args.baseline,
        enforce=not args.record_only,
        run_id=args.run_id or uuid.uuid4().hex,
    )
    logger.info("audit run %s covers %s", run.run_id, run.window_label)
    if args.resume:
        resume_audit(spark, run)
    else:
        run_audit(spark, run, args.stages)


def incremental_audit(spark: SparkSession, args: Arguments) -> None:
    """Audit the log rows loaded since the last run, however late, and queue a message about new hits."""
    run_incremental_audit(
        read_table(spark, args.log),
        read_table(spark, args.roster),
        args.schema,
        by_seq=args.by_seq,
    )


def cutover(spark: SparkSession, args: Arguments) -> None:
    """Audit a period and compare each day with the old system's dated workbook."""
    run = AuditRun(
        args.log,
        args.roster,
        _audit_tables(args),
        args.start,
        args.end,
        enforce=not args.record_only,
    )
    validate_cutover(spark, run, args.baseline_folder).orderBy("lookup_date").show(
        (run.end - run.start).days + 1
    )


def detailed_audit(spark: SparkSession, args: Arguments) -> None:
    """Report the recent lookups of senior staff by cleansed name, with staff details."""
    sources = read_table(spark, args.log), read_table(spark, args.roster)
    run_detailed_audit(*sources, _audit_tables(args), args.run_date, args.report_folder)


def repeat_audit(spark: SparkSession, args: Arguments) -> None:
    """Report the repeated lookups of users who are not senior staff."""
    sources = read_table(spark, args.log), read_table(spark, args.roster)
    run_repeat_audit(
        *sources,
        _audit_tables(args),
        args.run_date,
        args.report_folder,
        full_history=args.full_history,
    )


def alert(spark: SparkSession, args: Arguments) -> None:
    """Queue a message if the gold table has more recent hits than the threshold."""
    run_alert(
        spark, _audit_tables(args), args.run_date, args.days, args.threshold
    ).show(truncate=False)


def match_names(spark: SparkSession, args: Arguments) -> None:
    """Match looked-up names to senior staff with the schema's name model, which the first run learns."""
    found = match_names_by_model(
        read_table(spark, args.log),
        read_table(spark, args.roster),
        f"{args.schema}.name_model",
    )
    write_table(found, f"{args.schema}.name_matches")


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """Compare a table with a baseline, and fail if they differ."""
    actual = read_table(spark, args.table)
    validate_against_baseline(
        actual, args.baseline, args.keys, sheet=args.sheet, stop=not args.record_only
    ).show()


def landing(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of log files and staff workbooks into bronze, and account for every file."""
    write_table(
        load_landing(spark, args.folder, args.schema), f"{args.schema}.landed_files"
    )


def merge_roster(spark: SparkSession, args: Arguments) -> None:
    """Merge HR changes into the current roster, which --snapshot first starts afresh."""
    table = f"{args.schema}.current_roster"
    if args.snapshot:
        initialize_roster(read_table(spark, args.snapshot), table)
    merge_roster_changes(
        read_table(spark, args.changes), table, f"{args.schema}.rejected_changes"
    )


def merge_log(spark: SparkSession, args: Arguments) -> None:
    """Merge corrections and missing rows into the stored log, which --snapshot first starts afresh."""
    table = f"{args.schema}.corrected_log"
    if args.snapshot:
        initialize_log(read_table(spark, args.snapshot), table)
    merge_corrections(
        read_table(spark, args.changes), table, f"{args.schema}.rejected_corrections"
    )


def price_summary(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of CSV price quotes through bronze and silver into a daily summary."""
    run_price_summary(spark, args.folder, args.schema, stop=not args.record_only)


def price_index(spark: SparkSession, args: Arguments) -> None:
    """Compute the monthly price indices."""
    run_price_index(read_table(spark, args.quotes), args.schema)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Process the files that arrived in a folder since the last start, or keep doing so at an --interval."""
    feed = Feed(args.folder, args.checkpoint, args.files_per_batch, args.interval)
    schema = args.schema
    if args.kind in ("hits", "alert-counts") and not args.roster:
        raise SystemExit(f"the {args.kind} stream needs a --roster")
    roster = read_table(spark, args.roster) if args.roster else None
    match args.kind:
        case "ingest":
            ingest_incremental(
                spark,
                feed,
                string_struct(LOG_COLUMNS),
                f"{schema}.bronze_log",
                f"{schema}.rejected_log",
            )
        case "hits":
            stream_watchlist_hits(spark, feed, roster, f"{schema}.streamed_hits")
        case "alert-counts":
            stream_alert_counts(
                spark, feed, roster, f"{schema}.daily_counts", f"{schema}.hit_tallies"
            )
        case "repeats":
            stream_repeat_lookups(
                spark, feed, f"{schema}.repeat_groups", f"{schema}.seen_lookups"
            )
        case "roster":
            stream_upsert_roster(
                spark, feed, f"{schema}.current_roster", f"{schema}.rejected_changes"
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkprep", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        job: Callable[[SparkSession, Arguments], None], *required: str
    ) -> Callable[..., object]:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for option in required:
            command.add_argument(option, required=True)
        if job in (daily_audit, cutover, detailed_audit, repeat_audit, alert):
            command.add_argument("--silver-schema", help="default: --schema")
            command.add_argument("--gold-schema", help="default: --schema")
        if job in (detailed_audit, repeat_audit, alert):
            command.add_argument(
                "--run-date",
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
        if job in (daily_audit, cutover, reconcile, price_summary):
            command.add_argument(
                "--record-only",
                action="store_true",
                help="do not stop on a failed check",
            )
        return command.add_argument

    option = add(daily_audit, "--log", "--roster", "--schema")
    option(
        "--roster-kind",
        choices=["xlsx", "csv"],
        help="what to read if --roster is a folder of such files",
    )
    option("--start", type=date.fromisoformat, help="default: the day before --end")
    option("--end", type=date.fromisoformat, help="default: today")
    option(
        "--loaded-since",
        type=date.fromisoformat,
        help="seek no bad dates in the rows loaded before it",
    )
    option("--report-folder", help="default: write no workbook")
    option("--export-days", type=int, default=1)
    option("--baseline", help="the old system's result, as workbook, CSV file or table")
    option("--run-id")
    option("--stages", nargs="+", choices=list(STAGES), default=list(STAGES))
    option(
        "--resume",
        action="store_true",
        help="begin at the first stage of --run-id that has not succeeded",
    )

    option = add(incremental_audit, "--log", "--roster", "--schema")
    option(
        "--by-seq",
        action="store_true",
        help="seq rises with every load, so old files can be skipped",
    )

    add(match_names, "--log", "--roster", "--schema")

    option = add(cutover, "--log", "--roster", "--schema", "--baseline-folder")
    option("--start", type=date.fromisoformat, required=True)
    option("--end", type=date.fromisoformat, required=True)

    add(detailed_audit, "--log", "--roster", "--schema", "--report-folder")

    option = add(repeat_audit, "--log", "--roster", "--schema", "--report-folder")
    option("--full-history", action="store_true")

    option = add(alert, "--schema")
    option("--days", type=int, default=1)
    option("--threshold", type=int, default=0)

    option = add(reconcile, "--table", "--baseline")
    option("--keys", nargs="+", default=[])
    option("--sheet", help="the sheet of a baseline workbook")

    add(landing, "--folder", "--schema")

    for merge in (merge_roster, merge_log):
        option = add(merge, "--changes", "--schema")
        option("--snapshot")

    add(price_summary, "--folder", "--schema")
    add(price_index, "--quotes", "--schema")

    option = add(stream, "--folder", "--checkpoint", "--schema")
    option("kind", choices=["ingest", "hits", "alert-counts", "repeats", "roster"])
    option("--roster")
    option("--files-per-batch", type=int, default=Feed.files_per_batch)
    option("--interval", help="such as '5 minutes'")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sparkprep").setLevel(logging.INFO)
    spark = spark or session_builder().getOrCreate()
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        logger.warning(
            "the catalog is in memory, so a later run will not know this run's tables"
        )
    try:
        with scratch():
            args.job(spark, args)
    except QualityError as error:
        raise SystemExit(
            f"stopped by failed checks: {', '.join(error.failed)}"
        ) from error


def _audit_tables(args: Arguments) -> AuditTables:
    return AuditTables.in_schemas(args.schema, args.silver_schema, args.gold_schema)
