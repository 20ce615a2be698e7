"""Table loaders, date range constants and SQL common table expressions shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkprep.audit.hits import find_watchlist_hits
from sparkprep.audit.store import AuditTables
from sparkprep.workspace import new_schema

FIRST_DAY = date(2023, 12, 18)
LAST_DAY = date(2024, 3, 20)
RUN_DATE = date(2024, 3, 19)
LAST_REPORT_DAY = date(2024, 3, 24)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def load_log_and_roster(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "access_log"), load(spark, data_dir, "roster")


def load_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_watchlist_hits(*load_log_and_roster(spark, data_dir))


def create_audit_tables(spark: SparkSession) -> AuditTables:
    return AuditTables.in_schemas(new_schema(spark, "audit"))


IN_PERIOD = f"lookup_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'"

WITH_AUDIT_LAYERS = r"""
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4}') AND date_text NOT LIKE '%0000'
                   THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS lookup_date
    FROM access_log),
silver AS (
    SELECT * REPLACE (replace(date_text, '/', '-') AS date_text),
           concat(actor, actor_name, subject_name, subject_id, parsed.date_text) AS lookup_key
    FROM parsed WHERE lookup_date IS NOT NULL),
senior AS (
    SELECT *, ltrim(translate(tax_id, '.-', ''), '0') AS tax_id_norm
    FROM roster WHERE regexp_matches(upper(title), '^(DIR|MEMBRO|PRES)')),
watched AS (SELECT * FROM senior WHERE access_status <> 'DESLIGADO COMPLETAMENTE'),
hits AS (
    SELECT lookup_date, silver.* EXCLUDE (lookup_date)
    FROM silver JOIN watched ON upper(subject_name) = upper(full_name))
"""

WITH_PRICES = r"""
WITH priced AS (
    SELECT *, CASE WHEN regexp_full_match(trim(price_text, ' '), '[+-]?\d+(\.\d+)?')
                   THEN try_cast(trim(price_text, ' ') AS DECIMAL(12, 2)) END AS price
    FROM price_quotes)
"""


def cleansed_name_sql(col: str) -> str:
    return rf"upper(trim(regexp_replace(coalesce({col}, ''), '[0-9[:punct:]]', '', 'g'), E' \t\r\n'))"


def mixed_date_sql(col: str) -> str:
    trimmed = f"trim({col}, ' ')"
    return rf"""CASE WHEN {trimmed} LIKE '%0000%' THEN NULL
        WHEN regexp_full_match({trimmed}, '\d\d?(/\d\d?/|-\d\d?-)\d{{4}}')
            THEN try_strptime(replace({trimmed}, '-', '/'), '%d/%m/%Y')::DATE
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast({trimmed}[:10] AS DATE) END"""


def month_name_sql(date_expr: str) -> str:
    return f"""['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month({date_expr})]"""


def report_path_sql(date_expr: str) -> str:
    return f"year({date_expr}) || '/' || {month_name_sql(date_expr)} || strftime({date_expr}, '/%d-%m-%Y.xlsx')"
