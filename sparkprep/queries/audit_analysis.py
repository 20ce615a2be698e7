"""Access log analysis queries, plus the audit's data profiles and quality gates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkprep.audit import checks, conform, hits, repeats
from sparkprep.audit.store import (
    write_gold_hits,
    write_silver_log,
    write_silver_watchlist,
)
from sparkprep.quality import rules
from sparkprep.queries.tables import (
    FIRST_DAY,
    IN_PERIOD,
    LAST_DAY,
    WITH_AUDIT_LAYERS,
    load_watchlist_hits,
    cleansed_name_sql,
    load_log_and_roster,
    create_audit_tables,
)
from sparkprep.sources.inline import literal_table

CONTROL_ROWS = (
    ("directors", "DIR", FIRST_DAY, LAST_DAY),
    ("board", "MEMBRO", date(2024, 1, 1), LAST_DAY),
    ("presidency", "PRES", FIRST_DAY, date(2024, 2, 29)),
    ("all_staff", "", FIRST_DAY, LAST_DAY),
)


def bronze_source_checks(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Profile and validate both raw sources. If `enforce` is set, raise on a failed check."""
    log, roster = load_log_and_roster(spark, data_dir)
    if enforce:
        rules.enforce(checks.check_sources(log, roster))
    return checks.profile_sources(log, roster)


BRONZE_SOURCE_CHECKS_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT *, log_rows > 0 AND roster_rows > 0 AND active_staff > 0 AS passed
FROM (SELECT count(*) AS log_rows, count(DISTINCT seq) AS distinct_seq,
             min(lookup_date) AS first_date, max(lookup_date) AS last_date FROM parsed)
POSITIONAL JOIN (
    SELECT count(*) AS roster_rows, count(DISTINCT full_name) AS distinct_names,
           count(*) FILTER (upper(hr_status) = 'ATIVO') AS active_staff,
           count(*) FILTER (upper(hr_status) <> 'ATIVO') AS inactive_staff,
           count(*) - count(tax_id) AS null_tax_ids FROM roster)
"""


def silver_quality_gate(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Profile and validate the silver tables for the audit period. If `enforce` is set, raise on a failed check."""
    log, roster = load_log_and_roster(spark, data_dir)
    silver = (
        conform.conform_log(log, FIRST_DAY, LAST_DAY),
        conform.bad_dates(log),
        conform.conform_watchlist(roster),
    )
    if enforce:
        rules.enforce(checks.check_silver(*silver))
    return checks.profile_silver(*silver)


SILVER_QUALITY_GATE_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT *, bad_dates = 0 AND null_names = 0 AS passed
FROM (SELECT count(*) AS log_rows, count(DISTINCT lookup_key) AS distinct_keys, count(*) - count(actor) AS null_actors,
             (SELECT count(*) FROM parsed WHERE lookup_date IS NULL) AS bad_dates,
             min(lookup_date) AS first_date, max(lookup_date) AS last_date FROM silver WHERE {IN_PERIOD})
POSITIONAL JOIN (
    SELECT count(*) AS watchlist_rows, count(DISTINCT full_name) AS distinct_names,
           count(*) - count(full_name) AS null_names,
           count(*) FILTER (length(translate(tax_id, '.-', '')) <> 11) AS odd_tax_ids FROM senior)
"""


def gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row profile of all watchlist hits."""
    return checks.profile_gold(load_watchlist_hits(spark, data_dir))


GOLD_PROFILE_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT count(*) AS hits, count(DISTINCT seq) AS distinct_seq, count(DISTINCT lookup_key) AS distinct_keys,
       count(DISTINCT actor) AS actors, count(DISTINCT subject_id) AS subjects,
       min(lookup_date) AS first_date, max(lookup_date) AS last_date,
       count(*) - count(actor) AS null_actors, count(*) - count(subject_name) AS null_subject_names,
       count(*) - count(subject_id) AS null_subject_ids, count(*) - count(date_text) AS null_dates,
       count(*) - count(lookup_key) AS null_keys
FROM hits
"""


def gold_invariants(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Write silver and gold tables from the full log and check their five invariants.

    If `enforce` is set, raise on a failed check.
    """
    log, roster = load_log_and_roster(spark, data_dir)
    tables = create_audit_tables(spark)
    silver_log = write_silver_log(log, tables)
    watchlist = write_silver_watchlist(roster, tables)
    gold_hits = write_gold_hits(
        hits.match_watchlist(silver_log, watchlist), tables.hits
    )
    results = checks.check_gold_invariants(gold_hits, silver_log, watchlist)
    if enforce:
        rules.enforce(results)
    return results.drop("blocking")


GOLD_INVARIANTS_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT *, violations = 0 AS passed FROM (
    SELECT 'date_format' AS check_name, count(*) AS violations FROM hits WHERE contains(date_text, '/')
    UNION ALL SELECT 'key_in_silver', count(DISTINCT lookup_key) FROM hits ANTI JOIN silver USING (lookup_key)
    UNION ALL SELECT 'single_match', count(*) FROM hits
        WHERE (SELECT count(*) FROM watched WHERE upper(full_name) = upper(subject_name)) <> 1
    UNION ALL SELECT 'key_formula', count(*) FROM hits
        WHERE lookup_key <> concat(actor, actor_name, subject_name, subject_id, strftime(lookup_date, '%d/%m/%Y'))
    UNION ALL SELECT 'unique_seq', count(*) - count(DISTINCT seq) FROM hits)
"""


def spot_check_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten watchlist hits for manual review."""
    return hits.sample_hits(load_watchlist_hits(spark, data_dir))


SPOT_CHECK_HITS_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT seq, actor, subject_name, subject_id, date_text, time_text
FROM hits ORDER BY actor NULLS FIRST, date_text, seq LIMIT 10
"""


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by watchlist hit count."""
    return hits.get_top_actors(load_watchlist_hits(spark, data_dir))


TOP_ACTORS_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT actor, count(*) AS hits, count(DISTINCT subject_id) AS subjects
FROM hits GROUP BY actor ORDER BY 2 DESC, actor NULLS FIRST LIMIT 20
"""


def repeat_lookups_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat lookups by non-senior users within a rolling 30-day window."""
    return repeats.find_rolling_repeats(*load_log_and_roster(spark, data_dir))


REPEAT_LOOKUPS_ROLLING_SQL = f"""{WITH_AUDIT_LAYERS},
linked AS (
    SELECT seq, actor, subject_id, lookup_date, lag(seq) OVER same AS previous_seq,
           (lookup_date - lag(lookup_date) OVER same)::INT AS days_since
    FROM (SELECT DISTINCT * FROM silver)
    WINDOW same AS (PARTITION BY coalesce(actor, ''), coalesce(actor_name, ''), coalesce(subject_name, ''),
                                 coalesce(subject_id, '') ORDER BY lookup_date, seq))
SELECT * FROM linked ANTI JOIN senior ON actor = full_name WHERE days_since <= 30
"""


def lookups_by_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lookups and repeat lookups made by senior staff."""
    return repeats.summarize_senior_staff_lookups(*load_log_and_roster(spark, data_dir))


LOOKUPS_BY_WATCHLIST_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT actor, count(*) AS lookups,
       count(*) - count(DISTINCT (coalesce(actor_name, ''), coalesce(subject_name, ''), coalesce(subject_id, ''),
                                  date_text)) AS repeats,
       count(DISTINCT subject_id) AS subjects, min(lookup_date) AS first_date, max(lookup_date) AS last_date
FROM silver
WHERE actor <> '' AND actor IN (SELECT full_name FROM senior UNION SELECT login FROM senior)
GROUP BY actor
"""


def watchlist_hits_by_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookups of senior staff, joining on tax ID instead of name."""
    return hits.find_watchlist_hits_by_tax_id(*load_log_and_roster(spark, data_dir))


WATCHLIST_HITS_BY_TAX_ID_SQL = f"""{WITH_AUDIT_LAYERS}
SELECT seq, lookup_date, actor, subject_name, full_name, tax_id_norm,
       coalesce(upper(subject_name) = upper(full_name), false) AS name_agrees
FROM silver JOIN watched ON ltrim(translate(subject_id, '.-', ''), '0') = tax_id_norm
WHERE tax_id_norm <> ''
"""


def workflow_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookups whose name match counts differ between the daily and detailed audits."""
    return hits.find_match_discrepancies(*load_log_and_roster(spark, data_dir))


WORKFLOW_PARITY_SQL = f"""{WITH_AUDIT_LAYERS},
counted AS (
    SELECT DISTINCT seq, lookup_date, subject_name,
           (SELECT count(*) FROM watched WHERE upper(full_name) = upper(subject_name)) AS migrated_matches,
           (SELECT count(*) FROM watched
            WHERE {cleansed_name_sql("full_name")} = {cleansed_name_sql("subject_name")}) AS original_matches
    FROM silver)
SELECT * FROM counted WHERE migrated_matches <> original_matches
"""


def batch_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hits for four staff groups, each defined by a job title prefix and a date range."""
    control_table = literal_table(
        spark, CONTROL_ROWS, "label string, prefix string, start date, end date"
    )
    return hits.count_hits_per_control_row(
        *load_log_and_roster(spark, data_dir), control_table
    )


BATCH_MACRO_SQL = f"""{WITH_AUDIT_LAYERS},
control(label, prefix, first_day, last_day) AS (VALUES
    ('directors', 'DIR', DATE '2023-12-18', DATE '2024-03-20'),
    ('board', 'MEMBRO', DATE '2024-01-01', DATE '2024-03-20'),
    ('presidency', 'PRES', DATE '2023-12-18', DATE '2024-02-29'),
    ('all_staff', '', DATE '2023-12-18', DATE '2024-03-20'))
SELECT label, lookup_date, count(*) AS hits, count(DISTINCT actor) AS actors
FROM silver
JOIN roster ON upper(subject_name) = upper(full_name) AND access_status <> 'DESLIGADO COMPLETAMENTE'
JOIN control ON starts_with(upper(title), prefix) AND lookup_date BETWEEN first_day AND last_day
GROUP BY ALL
"""
