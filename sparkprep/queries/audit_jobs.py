"""Queries that run the audit jobs and build their layers in new tables."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.audit import hits
from sparkprep.audit.store import (
    quarantine_bad_dates,
    write_gold_hits,
    write_silver_log,
    write_silver_watchlist,
)
from sparkprep.operators.aggregate import summarize
from sparkprep.plans.daily_audit import AuditRun, layer_counts, resume_audit, run_audit
from sparkprep.plans.detailed_audit import run_detailed_audit
from sparkprep.plans.repeat_audit import run_repeat_audit
from sparkprep.queries.tables import (
    FIRST_DAY,
    IN_PERIOD,
    LAST_DAY,
    RUN_DATE,
    WITH_AUDIT_LAYERS,
    cleansed_name_sql,
    load,
    load_log_and_roster,
    create_audit_tables,
    table_path,
)
from sparkprep.workspace import new_folder


def _new_run(spark: SparkSession, data_dir: str, **options: object) -> AuditRun:
    source_paths = table_path(data_dir, "access_log"), table_path(data_dir, "roster")
    return AuditRun(*source_paths, create_audit_tables(spark), enforce=False, **options)


def watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit period's lookups of non-terminated senior staff to the gold table and return them."""
    hits_df = hits.find_watchlist_hits(
        *load_log_and_roster(spark, data_dir), FIRST_DAY, LAST_DAY
    )
    return write_gold_hits(
        hits_df, create_audit_tables(spark).hits, (FIRST_DAY, LAST_DAY)
    )


WATCHLIST_HITS_SQL = f"{WITH_AUDIT_LAYERS} SELECT * FROM hits WHERE {IN_PERIOD}"


def daily_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily audit and return the gold table. Failed checks are recorded but not enforced."""
    run = _new_run(
        spark, data_dir, end=RUN_DATE, report_folder=new_folder(spark, "reports")
    )
    run_audit(spark, run)
    return spark.table(run.tables.hits).select(*hits.HIT_COLUMNS)


DAILY_AUDIT_JOB_SQL = f"{WITH_AUDIT_LAYERS} SELECT * FROM hits WHERE lookup_date IN ('2024-03-18', '2024-03-19')"


def run_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full audit period and return the row counts for each layer."""
    run = _new_run(spark, data_dir, start=FIRST_DAY, end=LAST_DAY)
    run_audit(spark, run, ["bronze", "silver", "gold", "validation"])
    return layer_counts(spark, run)


RUN_LAYERS_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT 'silver_log' AS table_name, count(*) AS row_count, min(lookup_date) AS first_date, max(lookup_date) AS last_date
FROM silver WHERE {IN_PERIOD}
UNION ALL SELECT 'gold_hits', count(*), min(lookup_date), max(lookup_date) FROM hits WHERE {IN_PERIOD}
UNION ALL SELECT 'source_log', count(*), NULL, NULL FROM access_log
UNION ALL SELECT 'bronze_roster', count(*), NULL, NULL FROM roster
UNION ALL SELECT 'bad_dates', count(*), NULL, NULL FROM parsed WHERE lookup_date IS NULL
UNION ALL SELECT 'silver_watchlist', count(*), NULL, NULL FROM senior
"""


def audit_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hits after a full run and an overlapping second run that stops after silver and is resumed."""
    first_run = _new_run(spark, data_dir, start=FIRST_DAY, end=date(2024, 2, 29))
    run_audit(spark, first_run)
    second_run = replace(
        first_run, start=date(2024, 2, 1), end=LAST_DAY, run_id=uuid.uuid4().hex
    )
    run_audit(spark, second_run, ["bronze", "silver"])
    resume_audit(spark, second_run)
    aggregations = {"hits": F.count("*"), "lookups": F.count_distinct("seq")}
    return summarize(spark.table(second_run.tables.hits), ["lookup_date"], aggregations)


AUDIT_JOB_RESTART_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT lookup_date, count(*) AS hits, count(DISTINCT seq) AS lookups FROM hits WHERE {IN_PERIOD} GROUP BY ALL
"""


def conform_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and count rows with invalid dates, then write and return the silver log for the audit period."""
    log = load(spark, data_dir, "access_log")
    tables = create_audit_tables(spark)
    quarantine_bad_dates(log, tables, uuid.uuid4().hex)
    return write_silver_log(log, tables, FIRST_DAY, LAST_DAY)


CONFORM_LOG_SQL = f"{WITH_AUDIT_LAYERS} SELECT * FROM silver WHERE {IN_PERIOD}"


def conform_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver watchlist."""
    return write_silver_watchlist(
        load(spark, data_dir, "roster"), create_audit_tables(spark)
    )


CONFORM_WATCHLIST_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT full_name, title, tax_id, hr_status, access_status, company, tax_id_norm FROM senior
"""


def watchlist_hits_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detailed audit and return the rows reported in its workbook and message."""
    log, roster = load_log_and_roster(spark, data_dir)
    return run_detailed_audit(
        log, roster, create_audit_tables(spark), RUN_DATE, new_folder(spark, "reports")
    )


WATCHLIST_HITS_DETAILED_SQL = f"""{WITH_AUDIT_LAYERS},
recent AS (
    SELECT * EXCLUDE (lookup_date, lookup_key) REPLACE ({cleansed_name_sql("subject_name")} AS subject_name)
    FROM silver WHERE lookup_date BETWEEN '2024-03-18' AND '2024-03-31'),
staff AS (
    SELECT {cleansed_name_sql("full_name")} AS full_name, login, tax_id, email, access_status, title, department,
           manager, tax_id_norm, true AS role_flag
    FROM watched)
SELECT * FROM recent JOIN staff ON subject_name = full_name
"""


def repeat_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repeat audit and return its gold rows: recent same-day repeat lookups by non-senior users."""
    log, roster = load_log_and_roster(spark, data_dir)
    return run_repeat_audit(
        log, roster, create_audit_tables(spark), RUN_DATE, new_folder(spark, "reports")
    ).drop("lookup_date")


REPEAT_LOOKUPS_SQL = f"""{WITH_AUDIT_LAYERS},
repeats AS (
    SELECT * FROM silver WHERE date_trunc('month', lookup_date) = DATE '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY coalesce(actor, ''), coalesce(actor_name, ''), coalesce(subject_name, ''),
                                            coalesce(subject_id, ''), date_text ORDER BY seq) > 1)
SELECT * EXCLUDE (lookup_date) FROM repeats ANTI JOIN senior ON actor = full_name WHERE lookup_date >= '2024-03-18'
"""
