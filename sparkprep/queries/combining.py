"""Exact-match join and union queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.audit import roster as staff_audit
from sparkprep.audit.conform import filter_lookups_by_date
from sparkprep.functions.text import empty_as_null
from sparkprep.operators import joins, sets
from sparkprep.operators.aggregate import summarize
from sparkprep.queries.tables import (
    WITH_AUDIT_LAYERS,
    load,
    load_log_and_roster,
    mixed_date_sql,
)
from sparkprep.sources.inline import literal_table

SESSION_LIMITS = (("short", 60), ("normal", 600), ("long", 3600))


def join_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join lookups to staff on login, tagging each row as matched, left-only or right-only."""
    log, roster = load_log_and_roster(spark, data_dir)
    lookups = log.select("seq", "actor")
    staff = roster.select("login", "full_name", "hr_status")
    return joins.join_tagged(lookups, staff, "actor", empty_as_null("login"))


JOIN_SPLIT_SQL = """
SELECT CASE WHEN seq IS NULL THEN 'right_only' WHEN login IS NULL THEN 'left_only' ELSE 'matched' END AS side,
       seq, actor, login, full_name, hr_status
FROM access_log FULL JOIN roster ON actor = nullif(login, '')
"""


def lookups_after_leaving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookups made after the last employment linked to the login ended. Logins match case-insensitively."""
    return staff_audit.find_post_termination_lookups(
        *load_log_and_roster(spark, data_dir)
    )


LOOKUPS_AFTER_LEAVING_SQL = f"""{WITH_AUDIT_LAYERS},
employments AS (
    SELECT lower(login) AS login, access_status, {mixed_date_sql("left_on")} AS last_day FROM roster WHERE login <> ''),
leavers AS (
    SELECT login, max(last_day) AS left_on FROM employments GROUP BY login
    HAVING count(last_day) FILTER (upper(access_status) = 'DESLIGADO COMPLETAMENTE') = count(*))
SELECT seq, actor, lookup_date, left_on, subject_id
FROM silver JOIN leavers ON lower(actor) = login WHERE lookup_date > left_on
"""


def lookups_without_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookups whose user started no terminal session on the same date."""
    lookups = filter_lookups_by_date(load(spark, data_dir, "access_log")).select(
        "seq", "actor", "lookup_date", "subject_id"
    )
    sessions = load(spark, data_dir, "terminal_sessions")
    return joins.join_anti(
        lookups,
        sessions,
        ["actor", "lookup_date"],
        ["actor", F.col("started_at").cast("date")],
    )


LOOKUPS_WITHOUT_SESSION_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT seq, actor, lookup_date, subject_id
FROM silver ANTI JOIN terminal_sessions s ON silver.actor = s.actor AND lookup_date = started_at::DATE
"""


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's name, segment, nation and region."""
    regions = load(spark, data_dir, "region").select("r_regionkey", "r_name")
    nations = load(spark, data_dir, "nation").select(
        "n_nationkey", "n_regionkey", "n_name"
    )
    customers = load(spark, data_dir, "customer").select(
        "c_custkey", "c_nationkey", "c_name", "c_mktsegment"
    )
    orders = load(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    # Join the small dimension tables first so that the orders table is joined only once.
    nations = joins.join_lookup(nations, regions, "n_regionkey", "r_regionkey").drop(
        "n_regionkey", "r_regionkey"
    )
    customers = joins.join_lookup(
        customers, nations, "c_nationkey", "n_nationkey"
    ).drop("c_nationkey", "n_nationkey")
    return joins.join_lookup(orders, customers, "o_custkey", "c_custkey").drop(
        "c_custkey"
    )


JOIN_LOOKUP_SQL = """
SELECT o_orderkey, o_custkey, c_name, c_mktsegment, n_name, r_name
FROM orders LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
"""


def join_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per account found in the access log, sessions or roster."""

    def agg_by_account(
        table: str, account_col: str, **aggregations: Column
    ) -> DataFrame:
        df = load(spark, data_dir, table).withColumnRenamed(account_col, "account")
        return summarize(df.filter("account != ''"), ["account"], aggregations)

    summary = joins.join_multiple(
        [
            agg_by_account(
                "access_log",
                "actor",
                lookups=F.count("*"),
                last_loaded_at=F.max("loaded_at"),
            ),
            agg_by_account(
                "terminal_sessions",
                "actor",
                sessions=F.count("*"),
                last_session_at=F.max("started_at"),
            ),
            agg_by_account(
                "roster",
                "login",
                roster_rows=F.count("*"),
                full_name=F.min("full_name"),
            ),
        ],
        ["account"],
    )
    count_cols = ["lookups", "sessions", "roster_rows"]
    return summary.fillna(0, count_cols).select(
        "account", *count_cols, "last_loaded_at", "last_session_at", "full_name"
    )


JOIN_MULTIPLE_SQL = """
SELECT account, count(seq) AS lookups, count(started_at) AS sessions, count(on_roster) AS roster_rows,
       max(loaded_at) AS last_loaded_at, max(started_at) AS last_session_at, min(full_name) AS full_name
FROM (SELECT actor AS account, seq, loaded_at FROM access_log
      UNION ALL BY NAME SELECT actor AS account, started_at FROM terminal_sessions
      UNION ALL BY NAME SELECT login AS account, true AS on_roster, full_name FROM roster)
WHERE account <> '' GROUP BY account
"""


def append_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join sessions with three duration limits and flag whether each limit is exceeded."""
    limits = literal_table(spark, SESSION_LIMITS, "limit_name string, limit_s int")
    joined = joins.append_fields(load(spark, data_dir, "terminal_sessions"), limits)
    return joined.selectExpr(
        "session_id",
        "limit_name",
        "limit_s",
        "duration_s",
        "duration_s > limit_s AS exceeded",
    )


APPEND_FIELDS_SQL = """
SELECT *, duration_s > limit_s AS exceeded FROM (
    SELECT session_id, unnest(['short', 'normal', 'long']) AS limit_name, unnest([60, 600, 3600]) AS limit_s, duration_s
    FROM terminal_sessions)
"""


def find_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the roster's department names using the alias lookup table."""
    roster = load(spark, data_dir, "roster").selectExpr(
        "employee_no", "department AS original", "department"
    )
    aliases = load(spark, data_dir, "department_aliases")
    return joins.find_replace(
        roster, "department", aliases, "spelling", "replacement", flag="replaced"
    )


FIND_REPLACE_SQL = """
SELECT employee_no, roster.department AS original, coalesce(replacement, roster.department) AS department,
       replacement IS NOT NULL AS replaced
FROM roster LEFT JOIN department_aliases ON roster.department = spelling
"""


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the access log and the legacy extract by column name and deduplicate the result."""
    return sets.union_by_name(
        (load(spark, data_dir, name) for name in ("access_log", "legacy_extract")),
        distinct=True,
    )


UNION_BY_NAME_SQL = (
    "SELECT * FROM access_log UNION BY NAME SELECT * FROM legacy_extract"
)
