"""Audit table definitions and writers. Audit stages and jobs exchange data only through these tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from sparkprep.audit.conform import bad_dates, conform_log, conform_watchlist
from sparkprep.audit.hits import HIT_COLUMNS
from sparkprep.audit.progress import Progress
from sparkprep.audit.schema import LOG_SCHEMA
from sparkprep.sinks.tables import (
    TableSpec,
    replace_partition,
    replace_range,
    write_clustered,
    write_table,
)
from sparkprep.sources.lineage import ReadResult, with_lineage

logger = logging.getLogger(__name__)

GOLD_HITS = TableSpec(
    schema=StructType(
        [
            StructField("lookup_date", DateType()),
            *LOG_SCHEMA,
            StructField("lookup_key", StringType()),
        ]
    ),
    comment="Gold: one row per lookup and watched member of staff whose name was looked up.",
    column_comments={
        "lookup_date": "The day of the lookup, not of the run.",
        "seq": "The row id in the source log.",
        "actor": "The user who made the lookup.",
        "actor_name": "That user's name.",
        "subject_name": "The name that was looked up, as written.",
        "subject_id": "The tax id that was looked up, as written.",
        "date_text": "The day as dd-MM-yyyy.",
        "time_text": "The time of day, as written.",
        "lookup_key": "User, user's name, looked-up name, tax id and dd/MM/yyyy date, run together.",
    },
    partition_by=["lookup_date"],
    sort_by=["actor", "subject_id"],
)


@dataclass(frozen=True)
class AuditTables:
    """Catalog names of the audit tables. Create an instance with `in_schemas`."""

    roster: str
    rejected_roster: str
    log: str
    bad_dates: str
    watchlist: str
    repeats: str
    hits: str
    repeat_hits: str
    checks: str
    profiles: str
    findings: str
    runs: str
    alerts: str
    messages: str

    @classmethod
    def in_schemas(
        cls, bronze: str, silver: str | None = None, gold: str | None = None
    ) -> AuditTables:
        """Build the standard table names. The silver and gold schemas default to the bronze schema."""
        silver, gold = silver or bronze, gold or bronze
        return cls(
            roster=f"{bronze}.bronze_roster",
            rejected_roster=f"{bronze}.rejected_roster",
            log=f"{silver}.silver_log",
            bad_dates=f"{silver}.bad_dates",
            watchlist=f"{silver}.silver_watchlist",
            repeats=f"{silver}.silver_repeats",
            hits=f"{gold}.gold_hits",
            repeat_hits=f"{gold}.gold_repeats",
            checks=f"{gold}.audit_checks",
            profiles=f"{gold}.gold_profiles",
            findings=f"{gold}.baseline_findings",
            runs=f"{gold}.audit_runs",
            alerts=f"{gold}.alert_outbox",
            messages=f"{gold}.report_outbox",
        )


def write_bronze_roster(
    roster: ReadResult, tables: AuditTables, batch_id: str
) -> DataFrame:
    """Overwrite the bronze roster table and its rejected records table."""
    write_table(
        roster.rejected,
        tables.rejected_roster,
        comment="Bronze: roster input that was not loaded.",
    )
    return write_table(
        with_lineage(roster.rows, batch_id),
        tables.roster,
        comment="Bronze: the latest staff roster, as delivered.",
    )


def write_silver_log(
    log_df: DataFrame,
    tables: AuditTables,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Overwrite the silver log with the rows in the date window. `quarantine_bad_dates` handles invalid dates."""
    return write_table(
        conform_log(log_df, start, end),
        tables.log,
        comment="Silver: the dated lookups of the latest run.",
    )


def quarantine_bad_dates(
    log_df: DataFrame, tables: AuditTables, run_id: str
) -> DataFrame:
    """Quarantine rows with invalid dates loaded since the last scan, and return those found by `run_id`.

    The first scan reads the full log. The next scan overwrites a failed one's output, so retries add no duplicates.
    """
    spark = log_df.sparkSession
    progress = Progress.of(spark, tables.bad_dates)
    unread_df, get_updated_progress = progress.unread(log_df, by_seq=True)
    bad_dates_df, get_row_count = _observe_row_count(
        bad_dates(unread_df).withColumn("run_id", F.lit(run_id))
    )
    replace_partition(
        bad_dates_df, tables.bad_dates, bad_dates_spec(bad_dates_df), progress.reads + 1
    )
    if count := get_row_count():
        logger.warning(
            "%d newly loaded log rows have a bad date; see %s", count, tables.bad_dates
        )
    get_updated_progress().save(spark, tables.bad_dates)
    return spark.table(tables.bad_dates).filter(F.col("run_id") == run_id)


def bad_dates_spec(df: DataFrame) -> TableSpec:
    """Build the quarantine table spec, which preserves the source schema and has one partition per run."""
    schema = StructType([*df.schema, StructField("run_no", IntegerType())])
    return TableSpec(
        schema, "Silver: log rows without a usable date.", partition_by=["run_no"]
    )


def write_silver_watchlist(roster_df: DataFrame, tables: AuditTables) -> DataFrame:
    """Overwrite the silver watchlist."""
    watchlist_df, get_row_count = _observe_row_count(conform_watchlist(roster_df))
    stored_df = write_table(
        watchlist_df,
        tables.watchlist,
        comment="Silver: senior staff, terminated or not.",
    )
    if not get_row_count():
        logger.warning("the watchlist is empty, so the audit can find nothing")
    return stored_df


def write_gold_hits(
    hits_df: DataFrame,
    table: str,
    window: tuple[date, date] | None = None,
    spec: TableSpec = GOLD_HITS,
) -> DataFrame:
    """Overwrite the date window in a gold table, or the whole table if no window is given. Return the table."""
    # The extra shuffle lets Spark sample the hits for range partitioning without recomputing the log join.
    rebalanced_df = hits_df.hint("rebalance")
    stored_df = (
        replace_range(rebalanced_df, table, spec, *window)
        if window
        else write_clustered(rebalanced_df, table, spec)
    )
    return stored_df.select(*HIT_COLUMNS)


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that gets its row count after a write, without another scan."""
    observation = Observation()
    return (
        df.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )
