"""Queries that build Excel reports, HTML tables and alerts from the audit's watchlist hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.audit.reports import (
    REPORT_SHEET,
    REPORT_TITLE,
    export_report,
    write_daily_reports,
)
from sparkprep.audit.store import write_gold_hits
from sparkprep.functions.dates import report_path, resolve_run_window
from sparkprep.operators import prepare, render, sets
from sparkprep.operators.aggregate import count_records
from sparkprep.operators.filters import filter_recent
from sparkprep.plans.alerting import backfill_alerts, run_alert
from sparkprep.queries.tables import (
    FIRST_DAY,
    LAST_REPORT_DAY,
    RUN_DATE,
    WITH_AUDIT_LAYERS,
    load_watchlist_hits,
    create_audit_tables,
    report_path_sql,
)
from sparkprep.sources.lineage import SOURCE_FILE
from sparkprep.sources.workbooks import read_workbooks
from sparkprep.workspace import materialize, new_folder, staged

DISPLAY_COLUMNS = ("seq", "actor", "subject_name", "note")
HITS_PER_PAGE = 20

_REPORT_DAYS = f"SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_REPORT_DAY}', INTERVAL 1 DAY))::DATE"


def export_recent_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recent hits to a workbook and read back its rows, or the no-records marker if there are none."""
    folder = new_folder(spark, "reports")
    start, end = resolve_run_window(end=RUN_DATE)
    with staged(
        filter_recent(load_watchlist_hits(spark, data_dir), "lookup_date", 1, end)
    ) as recent_hits:
        export_report(recent_hits, folder, report_path(F.lit(end), since=F.lit(start)))

    text_cols = ("actor", "subject_name", "date_text", "note")
    headers = {name: name for name in ("seq", *text_cols)} | {
        REPORT_SHEET.marker[0]: "marker"
    }
    report_df = read_workbooks(spark, folder, REPORT_SHEET.name, headers).rows
    return report_df.select(
        F.col(SOURCE_FILE).alias("report_path"),
        F.col("seq").cast("bigint"),
        *text_cols,
        "marker",
    )


EXPORT_RECENT_HITS_SQL = f"""{WITH_AUDIT_LAYERS},
recent AS (SELECT * FROM hits WHERE lookup_date >= '2024-03-18')
SELECT '2024/Março/2024-03-18_2024-03-19.xlsx' AS report_path, * FROM (
    SELECT seq, nullif(actor, '') AS actor, nullif(subject_name, '') AS subject_name, date_text,
           nullif(note, '') AS note, NULL AS marker FROM recent
    UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, 'Sem registro' WHERE NOT EXISTS (FROM recent))
"""


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one workbook of hits per day and return the manifest."""
    with staged(load_watchlist_hits(spark, data_dir)) as hits:
        return write_daily_reports(
            hits, new_folder(spark, "reports"), FIRST_DAY, LAST_REPORT_DAY
        )


WRITE_REPORTS_SQL = f"""{WITH_AUDIT_LAYERS}, days(report_date) AS ({_REPORT_DAYS})
SELECT report_date, {report_path_sql("report_date")} AS report_path, count(seq) AS hits,
       CASE WHEN count(seq) = 0 THEN 'marker' WHEN count(seq) > 500000 THEN 'too_large' ELSE 'written' END AS outcome
FROM days LEFT JOIN hits ON lookup_date = report_date GROUP BY report_date
"""


def _load_display_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_watchlist_hits(spark, data_dir).select("lookup_date", *DISPLAY_COLUMNS),
        "hits",
    )


def render_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each day's hits as a single HTML table."""
    tables = render.render_tables(
        _load_display_hits(spark, data_dir), ["lookup_date"], DISPLAY_COLUMNS, ["seq"]
    )
    return tables.selectExpr("lookup_date", "rows AS hits", "html")


_WITH_ESCAPED_HITS = f"""{WITH_AUDIT_LAYERS},
escaped AS (
    SELECT lookup_date, seq, replace(replace(replace(coalesce(COLUMNS(['actor', 'subject_name', 'note']), ''),
                                                     '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
    FROM hits)
"""
_HTML_TABLE = """'<table><tr><th>seq</th><th>actor</th><th>subject_name</th><th>note</th></tr>'
    || string_agg(printf('<tr><td>%d</td><td>%s</td><td>%s</td><td>%s</td></tr>', seq, actor, subject_name, note),
                  '' ORDER BY seq)
    || '</table>'"""

RENDER_TABLES_SQL = f"""{_WITH_ESCAPED_HITS}
SELECT lookup_date, count(*) AS hits, {_HTML_TABLE} AS html FROM escaped GROUP BY lookup_date
"""


def render_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each day's hits as numbered HTML pages of at most `HITS_PER_PAGE` rows."""
    pages = render.render_pages(
        _load_display_hits(spark, data_dir),
        ["lookup_date"],
        DISPLAY_COLUMNS,
        ["seq"],
        HITS_PER_PAGE,
    )
    return pages.withColumnRenamed("rows", "hits")


RENDER_PAGES_SQL = f"""{_WITH_ESCAPED_HITS}
SELECT lookup_date, page_no, max(page_no) OVER (PARTITION BY lookup_date) AS page_count, count(*) AS hits,
       {_HTML_TABLE} AS html
FROM (SELECT *, ceil(row_number() OVER (PARTITION BY lookup_date ORDER BY seq) / 20)::INT AS page_no FROM escaped)
GROUP BY lookup_date, page_no
"""


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hits to a gold table and evaluate the run date's alert against it."""
    tables = create_audit_tables(spark)
    write_gold_hits(load_watchlist_hits(spark, data_dir), tables.hits)
    return run_alert(spark, tables, RUN_DATE)


ALERT_SUMMARY_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT count(*) AS hits, count(DISTINCT actor) AS actors, count(DISTINCT subject_id) AS subjects,
       min(lookup_date) AS first_date, max(lookup_date) AS last_date,
       '2024/Março/19-03-2024.xlsx' AS report_path, count(*) > 0 AS fires
FROM hits WHERE lookup_date >= '2024-03-18'
"""


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for every run date and return the outbox."""
    return backfill_alerts(
        load_watchlist_hits(spark, data_dir),
        create_audit_tables(spark),
        FIRST_DAY,
        LAST_REPORT_DAY,
    )


ALERT_OUTBOX_SQL = f"""{WITH_AUDIT_LAYERS}, days(run_date) AS ({_REPORT_DAYS}),
seen AS (
    SELECT run_date, count(*) AS hits, count(DISTINCT actor) AS actors, count(DISTINCT subject_id) AS subjects,
           min(lookup_date) AS first_date, max(lookup_date) AS last_date
    FROM days JOIN hits ON lookup_date BETWEEN run_date - 1 AND run_date GROUP BY run_date)
SELECT * EXCLUDE (first_date, last_date), strftime(run_date, 'Monitoramento%d_%m_%Y') AS subject_line,
       '<p>The audit found lookups of senior staff.</p><table><tr><th>hits</th><th>actors</th><th>subjects</th>'
       || '<th>first_date</th><th>last_date</th></tr><tr><td>'
       || concat_ws('</td><td>', seen.hits, actors, subjects, first_date, last_date) || '</td></tr></table>' AS body
FROM seen
"""


def report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report archive index: the workbook path and subject line for each day with hits."""
    daily_counts = count_records(
        load_watchlist_hits(spark, data_dir), ["lookup_date"], "hits"
    )
    return prepare.report_names(daily_counts, "lookup_date", REPORT_TITLE)


REPORT_NAMES_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT lookup_date, count(*) AS hits, {report_path_sql("lookup_date")} AS report_path,
       strftime(lookup_date, 'Monitoramento%d_%m_%Y') AS subject_line
FROM hits GROUP BY lookup_date
"""


def with_empty_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits where senior staff looked up their own name, or a single marker row if there are none."""
    self_lookups = load_watchlist_hits(spark, data_dir).filter(
        F.upper("actor_name") == F.upper("subject_name")
    )
    _, marker_text = REPORT_SHEET.marker
    return sets.with_empty_marker(
        self_lookups.select("lookup_date", "seq", "actor", "subject_name"),
        "marker",
        marker_text,
    )


WITH_EMPTY_MARKER_SQL = f"""{WITH_AUDIT_LAYERS},
own AS (SELECT lookup_date, seq, actor, subject_name FROM hits WHERE upper(actor_name) = upper(subject_name))
SELECT *, NULL AS marker FROM own UNION ALL SELECT NULL, NULL, NULL, NULL, 'Sem registro' WHERE NOT EXISTS (FROM own)
"""
