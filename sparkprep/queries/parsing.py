"""Queries that parse IDs, free-text notes, dates, delimited paths and embedded JSON and XML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from sparkprep.audit.roster import compute_tenure
from sparkprep.functions import dates
from sparkprep.functions.casts import try_cast_text
from sparkprep.functions.documents import XML_VALUE_TAG
from sparkprep.functions.ids import format_id, normalize_id
from sparkprep.operators import parse, prepare
from sparkprep.operators.sets import union_by_name
from sparkprep.queries.tables import (
    RUN_DATE,
    WITH_AUDIT_LAYERS,
    load,
    load_log_and_roster,
    mixed_date_sql,
    month_name_sql,
)

REVIEW_DAYS = 30
TICKET_PATTERN = r"(?s)PROT-([0-9]{7}) canal=([A-Za-z]+) motivo=(.*)"
CLIENT_SCHEMA = "app string, build int, device struct<os: string, managed: boolean>, tags array<string>"


def string_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and format each lookup's subject tax ID."""
    derived_cols = [
        ("bare_id", normalize_id(F.trim("subject_id"))),
        ("bare_length", F.length("bare_id")),
        ("formatted_id", format_id("bare_id")),
        ("masked", F.col("subject_id").contains("#")),
    ]
    return prepare.formula(load(spark, data_dir, "access_log"), derived_cols).select(
        "seq", *dict(derived_cols)
    )


STRING_OPS_SQL = r"""
SELECT seq, bare_id, length(bare_id)::INT AS bare_length,
       CASE WHEN regexp_full_match(bare_id, '\d{1,11}')
            THEN p[1:3] || '.' || p[4:6] || '.' || p[7:9] || '-' || p[10:11] END AS formatted_id,
       contains(subject_id, '#') AS masked
FROM (SELECT *, ltrim(translate(trim(subject_id, ' '), '.-', ''), '0') AS bare_id, lpad(bare_id, 11, '0') AS p
      FROM access_log)
"""


def regex_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ticket, channel and reason from each lookup's note."""
    group_names = ["ticket", "channel", "reason"]
    parsed = parse.regex_parse(
        load(spark, data_dir, "access_log"), "note", TICKET_PATTERN, group_names
    )
    return parsed.select("seq", "is_match", *group_names)


REGEX_PARSE_SQL = f"""
SELECT seq, is_match, if(is_match, found.ticket, NULL) AS ticket, if(is_match, found.channel, NULL) AS channel,
       if(is_match, found.reason, NULL) AS reason
FROM (SELECT seq, coalesce(regexp_matches(note, '{TICKET_PATTERN}'), false) AS is_match,
             regexp_extract(note, '{TICKET_PATTERN}', ['ticket', 'channel', 'reason']) AS found FROM access_log)
"""


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lookup's date and timestamp, then derive its load delay, review due date and calendar labels."""
    derived_cols = [
        ("lookup_date", dates.strict_date("date_text")),
        ("looked_up_at", dates.combine_date_time("lookup_date", "time_text")),
        ("delay_days", F.datediff("loaded_at", "lookup_date")),
        ("review_by", F.date_add("lookup_date", REVIEW_DAYS)),
    ]
    parsed = prepare.formula(load(spark, data_dir, "access_log"), derived_cols)
    return prepare.date_parts(parsed, "lookup_date").select(
        "seq", *dict(derived_cols), "day_label", "month_name"
    )


PARSE_DATETIME_SQL = rf"""{WITH_AUDIT_LAYERS}
SELECT seq, lookup_date,
       CASE WHEN regexp_full_match(time_text, '\d\d:\d\d') AND time_text < '24'
            THEN lookup_date + try_cast(time_text AS TIME) END AS looked_up_at,
       (loaded_at::DATE - lookup_date)::INT AS delay_days, lookup_date + 30 AS review_by,
       strftime(lookup_date, '%d_%m_%Y') AS day_label, {month_name_sql("lookup_date")} AS month_name
FROM parsed
"""


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-format date strings in the log and roster, flagging blank and unparseable values."""
    log, roster = load_log_and_roster(spark, data_dir)
    raw_dates = union_by_name(
        df.unpivot(
            [F.col(key_col).cast("string").alias("record_key")],
            date_cols,
            "column_name",
            "raw_text",
        )
        for df, key_col, date_cols in (
            (log, "seq", ["date_text"]),
            (roster, "employee_no", ["hired_on", "left_on"]),
        )
    ).select("column_name", "record_key", "raw_text")
    return parse.parse_dates(raw_dates, "raw_text", "parsed_date", "outcome")


PARSE_MIXED_DATES_SQL = f"""
WITH cells(column_name, record_key, raw_text) AS (
    SELECT 'date_text', seq::VARCHAR, date_text FROM access_log
    UNION ALL SELECT 'hired_on', employee_no, hired_on FROM roster
    UNION ALL SELECT 'left_on', employee_no, left_on FROM roster)
SELECT *, {mixed_date_sql("raw_text")} AS parsed_date,
       CASE WHEN parsed_date IS NOT NULL THEN 'parsed' WHEN trim(raw_text, ' ') <> '' THEN 'unreadable'
            ELSE 'blank' END AS outcome
FROM cells
"""


def date_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tenure, probation end date and days since termination for each roster row as of the run date."""
    return compute_tenure(load(spark, data_dir, "roster"), RUN_DATE)


DATE_MATH_SQL = f"""
SELECT employee_no, access_status, began AS hired_on, ended AS left_on,
       CASE WHEN coalesce(trim(cells.hired_on, ' '), '') = '' THEN 'no hiring date'
            WHEN began IS NULL THEN 'unreadable hiring date'
            WHEN ended IS NULL AND trim(cells.left_on, ' ') <> '' THEN 'unreadable leaving date'
            WHEN ended < began THEN 'left before hired' WHEN began > today THEN 'not hired yet' END AS date_problem,
       CASE WHEN date_problem IS NULL THEN (least(ended, today) - began)::INT END AS days_employed,
       began + 90 AS probation_ends, CASE WHEN ended <= today THEN (today - ended)::INT END AS days_since_leaving
FROM (SELECT *, DATE '{RUN_DATE}' AS today, {mixed_date_sql("hired_on")} AS began, {mixed_date_sql("left_on")} AS ended
      FROM roster) cells
"""


def text_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session's workstation code into site, storey and desk columns."""
    output_cols = ["site", "storey", "desk"]
    sessions = load(spark, data_dir, "terminal_sessions")
    return parse.text_to_columns(sessions, "workstation", ".", output_cols).select(
        "session_id", *output_cols
    )


TEXT_TO_COLUMNS_SQL = """
SELECT session_id, pieces[1] AS site, pieces[2] AS storey, pieces[3] AS desk
FROM (SELECT session_id, string_split(workstation, '.') AS pieces FROM terminal_sessions)
"""


def text_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each session's menu path into one row per screen visited."""
    sessions = load(spark, data_dir, "terminal_sessions").select(
        "session_id", "menu_path"
    )
    return parse.text_to_rows(sessions, "menu_path", "|", "step_no", "screen")


TEXT_TO_ROWS_SQL = """
SELECT session_id, generate_subscripts(screens, 1)::INT AS step_no, unnest(screens) AS screen
FROM (SELECT session_id, string_split(menu_path, '|') AS screens FROM terminal_sessions)
"""


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each session's client JSON into typed columns."""
    parsed = parse.json_parse(
        load(spark, data_dir, "terminal_sessions"), "client_json", CLIENT_SCHEMA
    )
    return parsed.select("session_id", "is_valid", "app", "build", "device.*", "tags")


JSON_PARSE_SQL = """
SELECT session_id, doc IS NOT NULL AS is_valid, doc ->> '$.app' AS app,
       CASE WHEN json_type(doc, '$.build') LIKE '%BIGINT' THEN try_cast(doc ->> '$.build' AS INT) END AS build,
       doc ->> '$.device.os' AS os, try_cast(doc ->> '$.device.managed' AS BOOLEAN) AS managed,
       try_cast(doc -> '$.tags' AS VARCHAR[]) AS tags
FROM (SELECT session_id, CASE WHEN json_valid(client_json) AND regexp_matches(client_json, '^\\s*[{]')
                              THEN client_json END AS doc FROM terminal_sessions)
"""


def xml_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each session's grants XML into one row per permission."""
    sessions = load(spark, data_dir, "terminal_sessions").select(
        "session_id", "grants_xml"
    )
    field_mapping = {"grant_name": XML_VALUE_TAG, "grant_level": "@level"}
    grants = parse.xml_parse(sessions, "grants_xml", "grant", field_mapping, "grant_no")
    return grants.withColumn("grant_level", try_cast_text("grant_level", IntegerType()))
