"""Staff roster ingestion, change processing and management hierarchy resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.audit.conform import filter_lookups_by_date
from sparkprep.audit.schema import (
    ROSTER_COLUMNS,
    ROSTER_HEADERS,
    ROSTER_SHEET,
    TERMINATED,
)
from sparkprep.functions.columns import case_when, column
from sparkprep.functions.dates import parse_mixed_date
from sparkprep.functions.text import is_empty
from sparkprep.operators.aggregate import summarize
from sparkprep.operators.filters import FilterResult, filter_rows
from sparkprep.operators.graphs import find_roots
from sparkprep.operators.joins import join_lookup, join_normalized
from sparkprep.operators.parse import BLANK, UNREADABLE, parse_dates
from sparkprep.operators.prepare import formula
from sparkprep.operators.windows import unique
from sparkprep.sources.landing import FileLayout, read_any
from sparkprep.sources.lineage import SOURCE_FILE, ReadResult
from sparkprep.sources.workbooks import SHEET_ROW

ROSTER_LAYOUT = FileLayout(sheet=ROSTER_SHEET, headers=ROSTER_HEADERS)

PROBATION_PERIOD_DAYS = 90

STAFF_KEY = "employee_no"
# The change with the latest effective time takes precedence. Delivery order breaks ties within the same hour.
CHANGE_VERSION_COLUMNS = ("changed_at", "change_id")


def read_roster(
    spark: SparkSession, source: str, source_format: str | None = None
) -> ReadResult:
    """Read the roster as strings from workbooks, CSV or a table, accepting either sheet headers or column names."""
    raw_roster, rejected = read_any(spark, source, ROSTER_LAYOUT, source_format)
    header_mapping = {header.lower(): name for header, name in ROSTER_HEADERS.items()}
    source_columns = {
        header_mapping.get(name.strip().lower(), name.lower()): column(name)
        for name in reversed(raw_roster.columns)
    }
    lineage_columns = [
        name for name in (SOURCE_FILE, SHEET_ROW) if name in source_columns
    ]
    string_columns = [
        source_columns.get(name, F.lit(None)).cast("string").alias(name)
        for name in ROSTER_COLUMNS
    ]
    return ReadResult(raw_roster.select(*lineage_columns, *string_columns), rejected)


def get_latest_changes(changes: DataFrame) -> FilterResult:
    """Return the latest change per employee and the changes rejected for a missing employee number."""
    valid_changes, rejected_changes = filter_rows(changes, ~is_empty(STAFF_KEY))
    return FilterResult(
        unique(
            valid_changes,
            [STAFF_KEY],
            [F.desc(name) for name in CHANGE_VERSION_COLUMNS],
        ),
        rejected_changes,
    )


def compute_tenure(roster: DataFrame, as_of: date) -> DataFrame:
    """Parse employment dates and compute tenure, probation end date and days since leaving on the `as_of` date.

    If tenure cannot be computed from the manually entered dates, it is null and `date_problem` gives the reason.
    """
    hired_on = F.col("hired_on")
    left_on = F.col("left_on")
    as_of_col = F.lit(as_of)
    date_checks = [
        (F.col("hired") == BLANK, "no hiring date"),
        (F.col("hired") == UNREADABLE, "unreadable hiring date"),
        (F.col("left") == UNREADABLE, "unreadable leaving date"),
        (left_on < hired_on, "left before hired"),
        (hired_on > as_of_col, "not hired yet"),
    ]
    derived_columns = {
        "date_problem": case_when(date_checks),
        "days_employed": F.when(
            F.col("date_problem").isNull(),
            F.datediff(F.least(left_on, as_of_col), hired_on),
        ),
        "probation_ends": F.date_add(hired_on, PROBATION_PERIOD_DAYS),
        "days_since_leaving": F.when(
            left_on <= as_of_col, F.datediff(as_of_col, left_on)
        ),
    }
    parsed_roster = parse_dates(
        parse_dates(roster, "hired_on", "hired_on", "hired"),
        "left_on",
        "left_on",
        "left",
    )
    return formula(parsed_roster, derived_columns.items()).select(
        STAFF_KEY, "access_status", hired_on, left_on, *derived_columns
    )


def find_post_termination_lookups(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Find lookups made with a login (case-insensitive) after all of its employment records were terminated."""
    employments = roster.filter("login != ''").withColumns(
        {"login": F.lower("login"), "left_on": parse_mixed_date("left_on")}
    )
    is_terminated = F.col("left_on").isNotNull() & F.upper("access_status").eqNullSafe(
        TERMINATED
    )
    terminated_logins = summarize(
        employments,
        ["login"],
        {"left_on": F.max("left_on"), "gone": F.bool_and(is_terminated)},
    ).filter("gone")
    matched_lookups = join_normalized(
        filter_lookups_by_date(log), terminated_logins, "actor", "login", F.lower
    )
    return matched_lookups.filter("lookup_date > left_on").select(
        "seq", "actor", "lookup_date", "left_on", "subject_id"
    )


def resolve_management_chains(roster: DataFrame) -> DataFrame:
    """Resolve the hierarchy root (`top_email`) and `depth` for each lowercased `email`, or flag a cycle in `loops`.

    If an employee's rows list several managers, use the smallest email that belongs to another employee.
    """
    email_pairs = roster.select(
        F.lower("email").alias("email"), F.lower("manager_email").alias("named")
    ).filter("email != ''")
    employee_emails = email_pairs.select(F.col("email").alias("manager")).distinct()
    manager = F.min(F.nullif("manager", "email")).alias("manager")
    edges = (
        join_lookup(email_pairs, employee_emails, "named", "manager")
        .groupBy("email")
        .agg(manager)
    )
    hierarchy = find_roots(edges, "email", "manager")
    return hierarchy.select(
        "email", F.col("top").alias("top_email"), F.col("depth").cast("int"), "loops"
    )
