"""Alerting jobs. They run independently of the daily audit and read only its gold table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.audit.alerts import (
    build_alert_messages,
    build_alert_summary,
    replay_alerts,
)
from sparkprep.audit.store import AuditTables
from sparkprep.operators.filters import filter_date_range
from sparkprep.sinks.tables import TableSpec, create_table_if_not_exists, write_table
from sparkprep.workspace import materialize

ALERT_OUTBOX = TableSpec(
    "run_date date, hits bigint, actors bigint, subjects bigint, subject_line string, body string",
    "One message for the mailer per run date on which the alert fired.",
)


def run_alert(
    spark: SparkSession,
    tables: AuditTables,
    run_date: date,
    days: int = 1,
    threshold: int = 0,
) -> DataFrame:
    """Evaluate the alert for `run_date`, enqueue a message if it fires, and return the single-row summary."""
    summary_df = build_alert_summary(
        spark.table(tables.hits), run_date, days, threshold
    )
    alert_df = materialize(summary_df.withColumn("run_date", F.lit(run_date)), "alert")
    _enqueue_new_messages(build_alert_messages(alert_df, threshold), tables.alerts)
    return alert_df.drop("run_date")


def backfill_alerts(
    hits_df: DataFrame,
    tables: AuditTables,
    start_date: date,
    end_date: date,
    days: int = 1,
    threshold: int = 0,
) -> DataFrame:
    """Enqueue a message for each run date in the inclusive range on which the alert fires, and return the outbox."""
    hits_in_range_df = filter_date_range(
        hits_df, "lookup_date", start_date - timedelta(days=days), end_date
    )
    return _enqueue_new_messages(
        build_alert_messages(
            replay_alerts(hits_in_range_df, start_date, end_date, days), threshold
        ),
        tables.alerts,
    )


def _enqueue_new_messages(messages_df: DataFrame, outbox_table: str) -> DataFrame:
    """Append messages only for run dates not yet in the outbox, since existing ones may already have been sent."""
    spark = messages_df.sparkSession
    create_table_if_not_exists(spark, outbox_table, ALERT_OUTBOX)
    return write_table(
        messages_df.join(spark.table(outbox_table), "run_date", "left_anti"),
        outbox_table,
        "append",
    )
