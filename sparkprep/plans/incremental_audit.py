"""Incremental audit: each run processes the log rows loaded since the previous run, regardless of lookup date.

Each run writes only to its own partition of each table and saves its checkpoint last. Retries are therefore
idempotent: a failed run is retried under the same run number and overwrites its partial output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sparkprep.audit.alerts import alert_body, alert_metrics
from sparkprep.audit.conform import bad_dates
from sparkprep.audit.hits import find_watchlist_hits
from sparkprep.audit.progress import Progress
from sparkprep.audit.reports import REPORT_TITLE
from sparkprep.audit.store import GOLD_HITS, bad_dates_spec
from sparkprep.operators.aggregate import count_records, summarize
from sparkprep.operators.sets import combine_summaries
from sparkprep.sinks.tables import TableSpec, cluster_for_write, replace_partition
from sparkprep.workspace import materialize, scratch

NEW_HITS = replace(
    GOLD_HITS,
    schema=StructType([*GOLD_HITS.schema, StructField("run_no", IntegerType())]),
    partition_by=["run_no"],
)
RUN_OUTBOX = TableSpec(
    "subject_line string, body string, run_no int",
    "One message for the mailer per run that found new hits.",
    partition_by=["run_no"],
)
RUNS = TableSpec(
    "new_rows bigint, bad_dates bigint, hits bigint, actors bigint, subjects bigint, first_date date, last_date date, "
    "gold_rows bigint, run_no int",
    "What was new to each run, and how many hits were stored after it.",
    partition_by=["run_no"],
)


@scratch()
def run_incremental_audit(
    log: DataFrame, roster: DataFrame, schema: str, *, by_seq: bool = False
) -> DataFrame:
    """Audit newly loaded rows and write to the `incremental_` tables in `schema`. Returns the summaries of all runs.

    New rows are detected by load time or, with `by_seq`, by sequence number, which is cheaper. Do not mix the two
    modes within a schema.
    """
    spark = log.sparkSession
    runs_table = f"{schema}.incremental_runs"
    hits_table = f"{schema}.incremental_hits"
    progress = Progress.of(spark, runs_table)
    run_no = progress.reads + 1
    unprocessed, get_next_progress = progress.unread(log, by_seq)
    new_rows = materialize(unprocessed, "new_rows")

    quarantined = replace_partition(
        bad_dates(new_rows),
        f"{schema}.incremental_bad_dates",
        bad_dates_spec(new_rows),
        run_no,
    )
    new_hits = find_watchlist_hits(new_rows, roster).hint("rebalance")
    stored_hits = replace_partition(
        cluster_for_write(new_hits, GOLD_HITS), hits_table, NEW_HITS, run_no
    )
    counts = combine_summaries(
        count_records(new_rows, name="new_rows"),
        count_records(quarantined, name="bad_dates"),
        summarize(stored_hits, [], alert_metrics()),
        count_records(spark.table(hits_table), name="gold_rows"),
    )
    summary = replace_partition(counts, runs_table, RUNS, run_no)

    subject = F.format_string(f"{REPORT_TITLE}: %d new hit(s)", "hits").alias(
        "subject_line"
    )
    message = summary.filter("hits > 0").select(subject, alert_body())
    replace_partition(message, f"{schema}.incremental_outbox", RUN_OUTBOX, run_no)
    get_next_progress().save(spark, runs_table)
    return spark.table(runs_table).select("run_no", *counts.columns)
