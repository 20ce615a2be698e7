"""Gold layer: match lookups against the staff watchlist.

A hit is a lookup paired with a matching watchlist row. Staff who share a name therefore cause join fan-out,
which the gold invariant checks report.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.audit.conform import (
    conform_log,
    conform_watchlist,
    filter_lookups_by_date,
    exclude_terminated,
    filter_senior_staff,
)
from sparkprep.audit.schema import LOG_COLUMNS
from sparkprep.functions.dates import month_bounds
from sparkprep.functions.ids import normalize_id
from sparkprep.functions.text import cleanse_text
from sparkprep.operators.aggregate import count_records, summarize, top_groups
from sparkprep.operators.joins import join_inner, join_lookup, join_normalized
from sparkprep.operators.ordering import first_n

HIT_COLUMNS = ("lookup_date", *LOG_COLUMNS, "lookup_key")
STAFF_DETAIL_COLUMNS = (
    "full_name",
    "login",
    "tax_id",
    "email",
    "access_status",
    "title",
    "department",
    "manager",
)


def match_watchlist(
    silver_log: DataFrame, watchlist: DataFrame, *staff_columns: str
) -> DataFrame:
    """Return hits by name, plus any `staff_columns`. Matching ignores case but not whitespace or accents."""
    monitored_staff = exclude_terminated(watchlist).select("full_name", *staff_columns)
    return join_normalized(
        silver_log, monitored_staff, "subject_name", "full_name"
    ).select(*HIT_COLUMNS, *staff_columns)


def find_watchlist_hits(
    log: DataFrame,
    roster: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Find all lookups of non-terminated senior staff directly from the raw tables."""
    return match_watchlist(conform_log(log, start, end), conform_watchlist(roster))


def hit_count_metrics() -> dict[str, Column]:
    """Return aggregates that count hits, distinct actors and distinct subject tax ids."""
    return {
        "hits": F.count("*"),
        "actors": F.count_distinct("actor"),
        "subjects": F.count_distinct("subject_id"),
    }


def sample_hits(hits: DataFrame, n: int = 10) -> DataFrame:
    """Return a deterministic sample of hits for auditors to verify against the source."""
    projected_hits = hits.select(
        "seq", "actor", "subject_name", "subject_id", "date_text", "time_text"
    )
    return first_n(projected_hits, n, ["actor", "date_text", "seq"])


def get_top_actors(hits: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` actors with the most hits, as a starting point for investigation."""
    count_metrics = hit_count_metrics()
    return top_groups(
        hits,
        ["actor"],
        {"hits": count_metrics["hits"], "subjects": count_metrics["subjects"]},
        k,
    )


def cleansed_name(col: str) -> Column:
    """Uppercase a name and strip digits, punctuation and surrounding whitespace. Null becomes an empty string."""
    return cleanse_text(col, strip_digits=True, strip_punctuation=True, case="upper")


def get_daily_window(run_date: date) -> tuple[date, date]:
    """Return the date range from the day before `run_date` to the end of the run date's month.

    The range is clamped to that month, so a run on the first excludes the previous day.
    """
    month_start, month_end = month_bounds(run_date)
    return max(month_start, run_date - timedelta(days=1)), month_end


def find_watchlist_hits_detailed(
    log: DataFrame, roster: DataFrame, run_date: date
) -> DataFrame:
    """Find hits within `get_daily_window` by cleansed name and add staff details. Output names are cleansed."""
    lookups = conform_log(log, *get_daily_window(run_date)).withColumn(
        "subject_name", cleansed_name("subject_name")
    )
    staff = exclude_terminated(filter_senior_staff(roster)).withColumn(
        "full_name", cleansed_name("full_name")
    )
    staff_details = staff.select(
        *STAFF_DETAIL_COLUMNS, "tax_id_norm", F.lit(True).alias("role_flag")
    )
    return join_inner(
        lookups.select(*LOG_COLUMNS), staff_details, "subject_name", "full_name"
    )


def find_watchlist_hits_by_tax_id(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Find hits by normalized tax id and flag whether the name also matches.

    Joining on tax id is robust to misspelled and duplicate names.
    """
    monitored_staff = (
        exclude_terminated(filter_senior_staff(roster))
        .filter(F.col("tax_id_norm") != "")
        .select("full_name", "tax_id_norm")
    )
    is_name_match = (F.upper("subject_name") == F.upper("full_name")).eqNullSafe(True)
    return join_inner(
        filter_lookups_by_date(log),
        monitored_staff,
        normalize_id("subject_id"),
        "tax_id_norm",
    ).select(
        "seq",
        "lookup_date",
        "actor",
        "subject_name",
        "full_name",
        "tax_id_norm",
        is_name_match.alias("name_agrees"),
    )


def find_match_discrepancies(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Find lookups whose match count differs between uppercased (migrated) and cleansed (original) name matching."""
    monitored_staff = exclude_terminated(filter_senior_staff(roster))
    lookups = filter_lookups_by_date(log).select("seq", "lookup_date", "subject_name")
    for count_col, normalize in (
        ("migrated_matches", F.upper),
        ("original_matches", cleansed_name),
    ):
        name_counts = count_records(
            monitored_staff.select(normalize("full_name").alias("name")),
            ["name"],
            count_col,
        )
        lookups = (
            join_lookup(lookups, name_counts, normalize("subject_name"), "name")
            .drop("name")
            .fillna(0, count_col)
        )
    return lookups.filter("migrated_matches != original_matches").distinct()


def count_hits_per_control_row(
    log: DataFrame, roster: DataFrame, control: DataFrame
) -> DataFrame:
    """Count daily hits and distinct actors for each control row (`label`, title `prefix`, `start` and `end`).

    The log is joined and aggregated once. The counts are then equi-joined to the control table on title prefix,
    so the control table can be any size.
    """
    prefix_lengths, start, end = control.agg(
        F.collect_set(F.length(F.upper("prefix"))), F.min("start"), F.max("end")
    ).first()
    staff = (
        exclude_terminated(roster)
        .filter("title IS NOT NULL")
        .select("full_name", F.upper("title").alias("title"))
    )
    matched_lookups = join_normalized(
        filter_lookups_by_date(log, start, end), staff, "subject_name", "full_name"
    )
    title_prefixes = F.transform(
        F.lit(prefix_lengths).cast("array<int>"), lambda length: F.left("title", length)
    )
    counts = count_records(matched_lookups, ["lookup_date", "title", "actor"])
    counts = counts.withColumn("beginning", F.explode(F.array_distinct(title_prefixes)))
    matched_counts = join_inner(
        counts,
        control.select("label", "prefix", "start", "end"),
        "beginning",
        F.upper("prefix"),
    )
    metrics = {"hits": F.sum("records"), "actors": F.count_distinct("actor")}
    return summarize(
        matched_counts.filter("lookup_date BETWEEN start AND `end`"),
        ["label", "lookup_date"],
        metrics,
    )
