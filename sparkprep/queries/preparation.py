"""Queries for cleansing, type casting, filtering, imputation and sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.audit.conform import filter_lookups_by_date
from sparkprep.functions.casts import MONEY, money
from sparkprep.functions.columns import case_when
from sparkprep.functions.text import is_empty
from sparkprep.operators import filters, prepare
from sparkprep.operators import impute as imputation
from sparkprep.operators.sets import union_by_position
from sparkprep.queries.tables import RUN_DATE, WITH_AUDIT_LAYERS, WITH_PRICES, load
from sparkprep.sinks.tables import write_table
from sparkprep.workspace import new_schema

IDENTIFYING_COLUMNS = ("full_name", "login", "tax_id", "employee_no", "email")
TRACEABILITY_COLUMNS = ("actor", "subject_name", "subject_id")


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the legacy extract for sharing: put IDs first, drop free text and cast load timestamps to dates."""
    return prepare.select_fields(
        prepare.enforce_schema(
            load(spark, data_dir, "legacy_extract"), {"seq": "bigint", "flag": "bigint"}
        ),
        keep=["export_batch", "seq"],
        drop=["note"],
        rename={"export_batch": "export_run", "loaded_at": "loaded_on"},
        cast={"loaded_at": "date"},
    )


SELECT_FIELDS_SQL = """
SELECT export_batch AS export_run, seq, actor, actor_name, subject_name, subject_id, date_text, time_text,
       loaded_at::DATE AS loaded_on, loaded_by, flag
FROM legacy_extract
"""


def formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's amount, tax, total and price band using decimal arithmetic."""
    total = F.col("total")
    derived_cols = [
        ("price", money("price_text")),
        ("quantity", "IF(quantity < 0, 0, quantity)"),
        ("amount", "CAST(price * quantity AS decimal(24,2))"),
        ("tax", "CAST(amount * 0.075 AS decimal(24,2))"),
        ("total", "CAST(amount + tax AS decimal(24,2))"),
        (
            "band",
            case_when(
                [
                    (total.isNull(), "unknown"),
                    (total >= 1000, "high"),
                    (total >= 100, "medium"),
                ],
                "low",
            ),
        ),
    ]
    return prepare.formula(load(spark, data_dir, "price_quotes"), derived_cols).select(
        "quote_id", *dict(derived_cols)
    )


FORMULA_SQL = f"""{WITH_PRICES}
SELECT quote_id, price, units AS quantity, price::DECIMAL(24, 2) * units AS amount,
       round(amount * 0.075, 2)::DECIMAL(24, 2) AS tax, amount + tax AS total,
       CASE WHEN total >= 1000 THEN 'high' WHEN total >= 100 THEN 'medium' WHEN total < 100 THEN 'low'
            ELSE 'unknown' END AS band
FROM (SELECT *, CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS units FROM priced)
"""


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every roster column and convert blank strings to null."""
    return prepare.blank_to_null(load(spark, data_dir, "roster"), trim=True)


BLANK_TO_NULL_SQL = r"SELECT nullif(trim(COLUMNS(*), E' \t\r\n'), '') FROM roster"


def cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip digits, punctuation and extra whitespace from the log's two name columns, and fill null flags with 0."""
    log = load(spark, data_dir, "access_log").select(
        "seq", "subject_name", "actor_name", "flag"
    )
    options = {"strip_digits": True, "strip_punctuation": True, "collapse_spaces": True}
    cleansed = prepare.cleanse(log, ["subject_name", "flag"], case="upper", **options)
    return prepare.cleanse(cleansed, ["actor_name"], case="lower", **options)


CLEANSE_SQL = r"""
SELECT seq, upper(subject_name) AS subject_name, lower(actor_name) AS actor_name, coalesce(flag, 0) AS flag FROM (
    SELECT seq, flag,
           trim(regexp_replace(regexp_replace(coalesce(COLUMNS(['subject_name', 'actor_name']), ''),
                                              '[0-9[:punct:]]', '', 'g'), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ')
    FROM access_log)
"""


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each quote's price and class to numeric types and count the failed casts per row."""
    quotes = load(spark, data_dir, "price_quotes")
    raw_values = quotes.selectExpr(
        "quote_id", "price_text AS price", "class_code AS class_no"
    )
    return prepare.safe_cast(
        raw_values, {"price": MONEY, "class_no": "int"}, failures="failed_casts"
    )


SAFE_CAST_SQL = rf"""{WITH_PRICES}
SELECT quote_id, price,
       CASE WHEN regexp_full_match(trim(class_code, ' '), '[+-]?\d+') THEN try_cast(class_code AS INT) END AS class_no,
       (price_text IS NOT NULL AND price IS NULL)::INT + (class_code IS NOT NULL AND class_no IS NULL)::INT
           AS failed_casts
FROM priced
"""


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop roster rows with null identifying columns under the `any` and `all` rules, and union the two results."""
    roster = load(spark, data_dir, "roster").select(*IDENTIFYING_COLUMNS)
    filtered_by_rule = {
        how: filters.drop_null_rows(roster, IDENTIFYING_COLUMNS, how)
        for how in ("any", "all")
    }
    return union_by_position(filtered_by_rule, "drop_rule")


DROP_NULL_ROWS_SQL = """
WITH counted AS (
    SELECT full_name, login, tax_id, employee_no, email,
           list_count([full_name, login, tax_id, employee_no, email]) AS filled FROM roster)
SELECT 'any' AS drop_rule, * EXCLUDE (filled) FROM counted WHERE filled = 5
UNION ALL SELECT 'all', * EXCLUDE (filled) FROM counted WHERE filled > 0
"""


def filter_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookups with a null or empty traceability column. `missing` names the first such column."""
    first_missing = case_when(
        [(is_empty(name), name) for name in TRACEABILITY_COLUMNS]
    ).alias("missing")
    incomplete_lookups = filters.filter_empty(
        load(spark, data_dir, "access_log"), TRACEABILITY_COLUMNS
    )
    return incomplete_lookups.select(
        "seq", *TRACEABILITY_COLUMNS, "date_text", first_missing
    )


FILTER_EMPTY_SQL = """
SELECT seq, actor, subject_name, subject_id, date_text,
       CASE '' WHEN coalesce(actor, '') THEN 'actor' WHEN coalesce(subject_name, '') THEN 'subject_name'
               WHEN coalesce(subject_id, '') THEN 'subject_id' END AS missing
FROM access_log WHERE missing IS NOT NULL
"""


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each session `bulk` if its bytes sent per keystroke suggest a bulk download, or `other` if not."""
    sessions = load(spark, data_dir, "terminal_sessions").select(
        "session_id", "actor", "keystrokes", "bytes_sent"
    )
    bulk_df, other_df = filters.filter_rows(
        sessions, "bytes_sent > 1000L * keystrokes AND actor IS NOT NULL"
    )
    return union_by_position({"bulk": bulk_df, "other": other_df}, "side")


FILTER_ROWS_SQL = """
SELECT CASE WHEN bytes_sent > 1000::BIGINT * keystrokes AND actor IS NOT NULL THEN 'bulk' ELSE 'other' END AS side,
       session_id, actor, keystrokes, bytes_sent
FROM terminal_sessions
"""


def run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookups selected by each of the three date window types, to compare their coverage for a run."""
    lookups = filter_lookups_by_date(load(spark, data_dir, "access_log")).select(
        "seq", "lookup_date"
    )
    lookups_by_window = {
        "date_range": filters.filter_date_range(lookups, "lookup_date", end=RUN_DATE),
        "recent": filters.filter_recent(lookups, "lookup_date", 1, RUN_DATE),
        "current_month": filters.filter_current_month(lookups, "lookup_date", RUN_DATE),
    }
    return union_by_position(lookups_by_window, "window_kind")


RUN_WINDOWS_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT 'date_range' AS window_kind, seq, lookup_date FROM silver WHERE lookup_date IN ('2024-03-18', '2024-03-19')
UNION ALL SELECT 'recent', seq, lookup_date FROM silver WHERE lookup_date >= '2024-03-18'
UNION ALL SELECT 'current_month', seq, lookup_date FROM silver WHERE strftime(lookup_date, '%Y-%m') = '2024-03'
"""


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null session metrics with the mean, median, mode or 0, depending on the column."""
    strategies = {"duration_s": "mean", "bytes_sent": "median", "screens": "mode"}
    constants = {"keystrokes": 0}
    null_count = sum(
        F.col(name).isNull().cast("int") for name in strategies | constants
    ).alias("missing_fields")
    sessions = load(spark, data_dir, "terminal_sessions").select(
        "session_id", *strategies, *constants, null_count
    )
    return imputation.impute(sessions, strategies, constants)


IMPUTE_SQL = """
SELECT session_id, coalesce(duration_s, avg(duration_s) OVER ()) AS duration_s,
       coalesce(bytes_sent, median(bytes_sent) OVER ()) AS bytes_sent,
       coalesce(screens, (SELECT screens FROM terminal_sessions WHERE screens IS NOT NULL
                          GROUP BY screens ORDER BY count(*) DESC, screens LIMIT 1)) AS screens,
       coalesce(keystrokes, 0) AS keystrokes,
       (4 - list_count([s.duration_s, s.bytes_sent, s.screens, s.keystrokes]))::INT AS missing_fields
FROM terminal_sessions s
"""


def impute_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save approximate medians on sessions before March, then use them to impute sessions from March on."""
    sessions = load(spark, data_dir, "terminal_sessions")
    cutoff_date = date(2024, 3, 1)
    strategies = dict.fromkeys(["duration_s", "bytes_sent"], "approximate_median")
    table = f"{new_schema(spark, 'models')}.fill_values"
    write_table(
        imputation.fit_fill_values(
            sessions.filter(F.col("started_at") < cutoff_date), strategies
        ),
        table,
    )

    null_flags = [
        "duration_s IS NULL AS duration_missing",
        "bytes_sent IS NULL AS bytes_missing",
    ]
    holdout_df = sessions.filter(F.col("started_at") >= cutoff_date).selectExpr(
        "session_id", *strategies, *null_flags
    )
    return imputation.apply_fill_values(holdout_df, spark.table(table))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% random sample of the sessions."""
    sessions = load(spark, data_dir, "terminal_sessions").select(
        "session_id", "actor", "branch_id", "started_at"
    )
    return filters.sample_rows(sessions, 0.1, seed=42)


def sample_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lookups for a deterministic 10% sample of tax IDs."""
    log = load(spark, data_dir, "access_log").select(
        "seq", *TRACEABILITY_COLUMNS, "date_text"
    )
    return filters.sample_rows(log, 0.1, seed=42, key="subject_id")


SAMPLE_BY_KEY_SQL = """
SELECT seq, actor, subject_name, subject_id, date_text
FROM access_log WHERE ('0x' || md5('42:' || subject_id)[:8])::BIGINT < 429496730
"""
