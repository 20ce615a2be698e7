"""Queries that reconcile the log with the legacy extract, profile it and run data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.audit.conform import conform_log, filter_lookups_by_date
from sparkprep.audit.schema import LOG_COLUMNS
from sparkprep.functions.dates import month_bounds
from sparkprep.operators.sets import union_by_name
from sparkprep.plans.baseline import validate_against_baseline
from sparkprep.quality import integrity, profile, reconcile, rules
from sparkprep.queries.tables import (
    WITH_AUDIT_LAYERS,
    load,
    load_log_and_roster,
    table_path,
)

EXTRACT_MONTH = date(2024, 2, 1)
EMAIL_DOMAIN = "@corp.example"

# Maps each relation to (child table, foreign key, parent table, parent key).
RELATIONS = {
    "log_actor": ("access_log", "actor", "roster", "login"),
    "session_branch": ("terminal_sessions", "branch_id", "branches", "branch_id"),
    "staff_manager": ("roster", "manager_email", "roster", "email"),
}

_WITH_COMPARISONS = f"""{WITH_AUDIT_LAYERS},
actual AS (SELECT * EXCLUDE (lookup_date) FROM parsed WHERE date_trunc('month', lookup_date) = DATE '{EXTRACT_MONTH}'),
type_names(column_type, type_name) AS (
    VALUES ('VARCHAR', 'string'), ('INTEGER', 'int'), ('BIGINT', 'bigint'), ('TIMESTAMP', 'timestamp_ntz')),
old AS (
    SELECT column_name, type_name, value AS nulls FROM (DESCRIBE legacy_extract) JOIN type_names USING (column_type)
    JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM legacy_extract) ON COLUMNS(*)) ON name = column_name),
new AS (
    SELECT column_name, type_name, value AS nulls FROM (DESCRIBE access_log) JOIN type_names USING (column_type)
    JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM actual) ON COLUMNS(*)) ON name = column_name),
by_column AS (
    SELECT column_name, old.type_name AS expected_type, new.type_name AS actual_type,
           old.nulls AS expected_nulls, new.nulls AS actual_nulls
    FROM old FULL JOIN new USING (column_name)),
numbers AS (
    SELECT 'expected' AS side, unnest(['seq', 'flag']) AS column_name, unnest([seq, flag]) AS n FROM legacy_extract
    UNION ALL SELECT 'actual', unnest(['seq', 'flag']), unnest([seq, flag]) FROM actual
    UNION ALL SELECT 'actual', unnest(['seq', 'flag']), NULL),
statistics AS (
    SELECT side, column_name, unnest(['sum', 'avg', 'min', 'max']) AS statistic,
           unnest([sum(n)::DOUBLE, avg(n), min(n), max(n)]) AS value
    FROM numbers GROUP BY side, column_name),
by_statistic AS (
    SELECT column_name, statistic, max(value) FILTER (side = 'expected') AS expected,
           max(value) FILTER (side = 'actual') AS actual,
           coalesce(abs(expected - actual) <= 1e-6, expected IS NULL AND actual IS NULL) AS passed
    FROM statistics GROUP BY column_name, statistic),
by_key AS (
    SELECT 'only_expected' AS side, seq, count(*) AS row_count
    FROM legacy_extract ANTI JOIN actual USING (seq) GROUP BY seq
    UNION ALL SELECT 'only_actual', seq, count(*) FROM actual ANTI JOIN legacy_extract USING (seq) GROUP BY seq)
"""


def _load_migrated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_lookups_by_date(
        load(spark, data_dir, "access_log"), *month_bounds(EXTRACT_MONTH)
    ).drop("lookup_date")


def _load_expected_and_actual(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "legacy_extract"), _load_migrated_log(spark, data_dir)


def reconcile_baseline(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Run six checks reconciling February's log with the legacy extract. With `enforce`, raise on failure."""
    baseline_path = table_path(data_dir, "legacy_extract")
    return validate_against_baseline(
        _load_migrated_log(spark, data_dir), baseline_path, ["seq"], stop=enforce
    )


RECONCILE_BASELINE_SQL = f"""{_WITH_COMPARISONS},
checks AS (
    SELECT 'row_count' AS check_name, count(*) - (SELECT count(*) FROM legacy_extract) AS difference FROM actual
    UNION ALL SELECT 'schema', count(*) FROM by_column WHERE expected_type IS NULL OR actual_type IS NULL
    UNION ALL SELECT 'data_types', count(*) FROM by_column WHERE expected_type <> actual_type
    UNION ALL SELECT 'null_counts', count(*) FROM by_column WHERE expected_nulls <> actual_nulls
    UNION ALL SELECT 'numeric_aggregations', count(DISTINCT column_name) FROM by_statistic WHERE NOT passed
    UNION ALL SELECT 'row_diff', coalesce(sum(row_count), 0)::BIGINT FROM by_key)
SELECT *, difference = 0 AS passed
FROM (FROM checks UNION ALL SELECT 'overall', count(*) FROM checks WHERE difference <> 0)
"""


def compare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legacy and migrated row counts, the cheapest check for lost or duplicated rows."""
    return reconcile.compare_counts(*_load_expected_and_actual(spark, data_dir))


COMPARE_COUNTS_SQL = f"""{_WITH_COMPARISONS}
SELECT *, actual_rows - expected_rows AS difference, actual_rows = expected_rows AS passed
FROM (SELECT (SELECT count(*) FROM legacy_extract) AS expected_rows, count(*) AS actual_rows FROM actual)
"""


def compare_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's presence, data type and null count between the legacy and migrated data."""
    return reconcile.compare_columns(*_load_expected_and_actual(spark, data_dir))


COMPARE_COLUMNS_SQL = f"""{_WITH_COMPARISONS}
SELECT *, coalesce(expected_type = actual_type AND expected_nulls = actual_nulls, false) AS passed FROM by_column
"""


def compare_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sum, mean, min and max of each numeric column present in both datasets."""
    return reconcile.compare_numeric(*_load_expected_and_actual(spark, data_dir))


COMPARE_NUMERIC_SQL = f"{_WITH_COMPARISONS} SELECT * FROM by_statistic"


def compare_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `seq` keys present in only one of the two datasets."""
    return reconcile.compare_keys(*_load_expected_and_actual(spark, data_dir), ["seq"])


COMPARE_KEYS_SQL = f"{_WITH_COMPARISONS} SELECT * FROM by_key"


def compare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """For keys present in both datasets, return the column values found in only one of them."""
    return reconcile.compare_values(
        *_load_expected_and_actual(spark, data_dir), ["seq"]
    )


COMPARE_VALUES_SQL = f"""{_WITH_COMPARISONS},
texts AS (
    SELECT 'expected' AS side, seq, COLUMNS(* EXCLUDE (seq, export_batch))::VARCHAR FROM legacy_extract
    UNION ALL BY NAME SELECT 'actual' AS side, seq, COLUMNS(* EXCLUDE (seq, file_name))::VARCHAR FROM actual),
cells AS (
    SELECT * FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (side, seq))))
    WHERE seq IN (SELECT seq FROM legacy_extract) AND seq IN (SELECT seq FROM actual))
SELECT seq, column_name, cell AS value, 'only_' || min(side) AS side, count(*) AS row_count
FROM cells GROUP BY seq, column_name, cell HAVING count(DISTINCT cells.side) = 1
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every log column: null, empty and distinct counts, plus min and max values."""
    return profile.profile(load(spark, data_dir, "access_log"))


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(*) FILTER ({name}::VARCHAR = '') AS empty_count, count(DISTINCT {name}) AS distinct_count,
               (min({name})::VARCHAR){slice_sql} AS min_value, (max({name})::VARCHAR){slice_sql} AS max_value
        FROM access_log"""
    for name, slice_sql in (
        dict.fromkeys(LOG_COLUMNS, "") | {"loaded_at": "[:19]"}
    ).items()
)


def profile_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts and approximate distinct counts of users, tax IDs and lookup keys."""
    log = load(spark, data_dir, "access_log")
    lookups = conform_log(log).withColumn(
        "month_start", F.trunc("lookup_date", "month")
    )
    distinct_cols = {
        "actors": "actor",
        "subjects": "subject_id",
        "lookup_keys": "lookup_key",
    }
    return profile.profile_approximate(lookups, ["month_start"], distinct_cols)


def check_rules(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """Run data quality rules on the raw log and roster. With `enforce`, raise an error listing any failed rules."""
    log, roster = load_log_and_roster(spark, data_dir)
    log_rules = [
        rules.check_not_null("actor_filled", "actor", max_share=0.01),
        rules.check_range("flag_range", "flag", 0, 1),
        rules.check_format("date_format", "date_text", "-"),
        rules.check_unique("seq_unique", ["seq"]),
    ]
    roster_rules = [
        rules.check_unique("employee_no_unique", ["employee_no"]),
        rules.check_derived(
            "email_derived", "email", F.concat("login", F.lit(EMAIL_DOMAIN))
        ),
    ]
    results = rules.check_rules(log, log_rules).union(
        rules.check_rules(roster, roster_rules)
    )
    if enforce:
        rules.enforce(results)
    return results.withColumnRenamed("check_name", "rule_name").drop("blocking")


CHECK_RULES_SQL = """
SELECT *, violations * 100 <= CASE rule_name WHEN 'actor_filled' THEN checked ELSE 0 END AS passed FROM (
    SELECT 'actor_filled' AS rule_name, count(*) AS checked, count(*) - count(actor) AS violations FROM access_log
    UNION ALL SELECT 'flag_range', count(*), count(*) FILTER (flag NOT IN (0, 1)) FROM access_log
    UNION ALL SELECT 'date_format', count(*), count(*) FILTER (date_text LIKE '%-%') FROM access_log
    UNION ALL SELECT 'seq_unique', count(*), count(*) - count(DISTINCT seq) FROM access_log
    UNION ALL SELECT 'employee_no_unique', count(*), count(*) - count(DISTINCT employee_no) FROM roster
    UNION ALL SELECT 'email_derived', count(*), count(*) FILTER (email IS DISTINCT FROM login || '@corp.example')
              FROM roster)
"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign keys for each relation in `RELATIONS`."""

    def find_orphan_keys(
        relation: str, child: str, child_key: str, parent: str, parent_key: str
    ) -> DataFrame:
        child_df = load(spark, data_dir, child)
        parent_df = load(spark, data_dir, parent)
        return integrity.check_references(
            child_df, parent_df, [child_key], [parent_key]
        ).select(
            F.lit(relation).alias("relation"),
            F.col(child_key).cast("string").alias("orphan_key"),
            "child_rows",
        )

    return union_by_name(
        find_orphan_keys(relation, *spec) for relation, spec in RELATIONS.items()
    )


CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, child.{child_key}::VARCHAR AS orphan_key, count(*) AS child_rows
        FROM {child} child ANTI JOIN {parent} parent ON child.{child_key} = parent.{parent_key}
        WHERE child.{child_key} IS NOT NULL GROUP BY ALL"""
    for relation, (child, child_key, parent, parent_key) in RELATIONS.items()
)


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether joining the log to the roster on login would drop or duplicate rows."""
    result = integrity.check_join_cardinality(
        *load_log_and_roster(spark, data_dir), ["actor"], ["login"]
    )
    return result.withColumnRenamed("total_rows", "log_rows")


CHECK_JOIN_CARDINALITY_SQL = """
SELECT count(*) AS log_rows, count(*) FILTER (n = 0) AS unmatched_rows, count(*) FILTER (n = 1) AS single_rows,
       count(*) FILTER (n > 1) AS multiple_rows, coalesce(sum(n), 0)::BIGINT AS joined_rows,
       unmatched_rows = 0 AND multiple_rows = 0 AS passed
FROM (SELECT (SELECT count(*) FROM roster WHERE login = actor) AS n FROM access_log)
"""
