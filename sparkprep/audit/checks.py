"""Data profiling and quality checks for each audit layer."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.audit.conform import lookup_key, exclude_terminated
from sparkprep.audit.hits import hit_count_metrics
from sparkprep.audit.schema import ACTIVE
from sparkprep.functions.columns import all_of, explode_records
from sparkprep.functions.dates import strict_date
from sparkprep.functions.ids import TAX_ID_DIGITS, strip_separators
from sparkprep.operators.aggregate import count_records, summarize
from sparkprep.operators.sets import combine_summaries
from sparkprep.quality.integrity import check_join_cardinality, check_references
from sparkprep.quality.rules import check_derived, check_format, check_unique
from sparkprep.sources.inline import literal_table


def profile_sources(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Profile both raw sources in one row. `passed` requires non-empty sources and at least one active employee."""
    status = F.upper("hr_status")
    log_metrics = {
        "log_rows": F.count("*"),
        "distinct_seq": F.count_distinct("seq"),
        **date_range_metrics(),
    }
    roster_metrics = {
        "roster_rows": F.count("*"),
        "distinct_names": F.count_distinct("full_name"),
        "active_staff": F.count_if(status == ACTIVE),
        "inactive_staff": F.count_if(status != ACTIVE),
        "null_tax_ids": _count_nulls("tax_id"),
    }
    parsed_log = log.withColumn("lookup_date", strict_date("date_text"))
    return _with_passed_flag(
        combine_summaries(
            summarize(parsed_log, [], log_metrics),
            summarize(roster, [], roster_metrics),
        ),
        _source_failure_conditions(),
    )


def check_sources(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Run the bronze quality checks. The log is only checked for emptiness, so one row is enough."""
    projected_log = log.select("seq", "date_text")
    log_sample = literal_table(
        log.sparkSession, projected_log.take(1), projected_log.schema
    )
    return build_check_results(
        profile_sources(log_sample, roster), _source_failure_conditions()
    )


def profile_silver(
    silver_log: DataFrame, bad_dates: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Profile the silver tables in one row. `passed` requires no invalid dates and no null watchlist names."""
    log_metrics = {
        "log_rows": F.count("*"),
        "distinct_keys": F.count_distinct("lookup_key"),
        "null_actors": _count_nulls("actor"),
    }
    watchlist_metrics = {
        "watchlist_rows": F.count("*"),
        "distinct_names": F.count_distinct("full_name"),
        "null_names": _count_nulls("full_name"),
        "odd_tax_ids": F.count_if(
            F.length(strip_separators("tax_id")) != TAX_ID_DIGITS
        ),
    }
    profile = combine_summaries(
        summarize(silver_log, [], log_metrics | date_range_metrics()),
        count_records(bad_dates, name="bad_dates"),
        summarize(watchlist, [], watchlist_metrics),
    )
    return _with_passed_flag(
        profile.select(
            *log_metrics, "bad_dates", *date_range_metrics(), *watchlist_metrics
        ),
        _silver_failure_conditions(),
    )


def check_silver(
    silver_log: DataFrame, bad_dates: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Run the silver quality checks. Invalid dates and null names cause missed hits and block; the rest only warn.

    No check uses the log metrics. Spark would prune them but still scan the log, so an empty DataFrame with the
    same schema is profiled instead.
    """
    warnings = {
        "odd_tax_ids": F.col("odd_tax_ids"),
        "empty_watchlist": F.col("watchlist_rows") == 0,
    }
    return build_check_results(
        profile_silver(silver_log.limit(0), bad_dates, watchlist),
        _silver_failure_conditions() | warnings,
        warnings,
    )


def profile_gold(hits: DataFrame) -> DataFrame:
    """Profile the hits in one row, as a fallback when there is no baseline to reconcile against."""
    count_metrics = hit_count_metrics()
    metrics = {
        "hits": count_metrics["hits"],
        "distinct_seq": F.count_distinct("seq"),
        "distinct_keys": F.count_distinct("lookup_key"),
        "actors": count_metrics["actors"],
        "subjects": count_metrics["subjects"],
        **date_range_metrics(),
        "null_actors": _count_nulls("actor"),
        "null_subject_names": _count_nulls("subject_name"),
        "null_subject_ids": _count_nulls("subject_id"),
        "null_dates": _count_nulls("date_text"),
        "null_keys": _count_nulls("lookup_key"),
    }
    return summarize(hits, [], metrics)


def check_gold_invariants(
    hits: DataFrame, silver_log: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Run the gold quality checks: date format, key derivation, referential integrity and no double counting."""
    rules = [
        check_format("date_format", "date_text", "/"),
        check_derived(
            "key_formula",
            "lookup_key",
            lookup_key(F.replace("date_text", F.lit("-"), F.lit("/"))),
        ),
        check_unique("unique_seq", ["seq"]),
    ]
    subject_names = hits.select(F.upper("subject_name").alias("name"))
    watchlist_names = exclude_terminated(watchlist).select(
        F.upper("full_name").alias("name")
    )
    violations = combine_summaries(
        summarize(hits, [], {rule.name: rule.violations for rule in rules}),
        count_records(
            check_references(hits, silver_log, ["lookup_key"]), name="key_in_silver"
        ),
        check_join_cardinality(subject_names, watchlist_names, ["name"]).selectExpr(
            "total_rows - single_rows AS single_match"
        ),
    )
    return build_check_results(
        violations, {name: F.col(name) for name in violations.columns}
    )


def check_baseline(reconciliation_results: DataFrame) -> DataFrame:
    """Convert reconciliation results into blocking check results."""
    check_name_expr = "'baseline_' || check_name AS check_name"
    return reconciliation_results.selectExpr(
        check_name_expr, "abs(difference) AS violations", "passed", "true AS blocking"
    )


def build_check_results(
    summary: DataFrame,
    failure_conditions: Mapping[str, Column],
    warnings: Collection[str] = (),
) -> DataFrame:
    """Convert a one-row summary into check results. Each failure condition is a violation count or a boolean."""
    violation_counts = {
        name: condition.cast("bigint") for name, condition in failure_conditions.items()
    }
    return summary.select(
        explode_records(
            {
                "check_name": name,
                "violations": count,
                "passed": count == 0,
                "blocking": name not in warnings,
            }
            for name, count in violation_counts.items()
        )
    )


def date_range_metrics() -> dict[str, Column]:
    """Return min and max aggregates of `lookup_date`, since day-first date strings do not sort chronologically."""
    return {"first_date": F.min("lookup_date"), "last_date": F.max("lookup_date")}


def _source_failure_conditions() -> dict[str, Column]:
    return {
        "empty_log": F.col("log_rows") == 0,
        "empty_roster": F.col("roster_rows") == 0,
        "nobody_active": F.col("active_staff") == 0,
    }


def _silver_failure_conditions() -> dict[str, Column]:
    return {"bad_dates": F.col("bad_dates"), "null_names": F.col("null_names")}


def _with_passed_flag(
    profile: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    return profile.withColumn(
        "passed",
        all_of(
            condition.cast("bigint") == 0 for condition in failure_conditions.values()
        ),
    )


def _count_nulls(col: str) -> Column:
    return F.count_if(F.col(col).isNull())
