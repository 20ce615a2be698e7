"""Detect repeated lookups. Nulls are treated as empty strings when comparing lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from sparkprep.audit.conform import filter_lookups_by_date, filter_senior_staff
from sparkprep.audit.schema import LOOKUP_PARTY_COLUMNS
from sparkprep.functions.text import null_as_empty
from sparkprep.operators.aggregate import count_records, summarize
from sparkprep.operators.joins import join_anti, join_semi
from sparkprep.operators.prepare import multi_field_formula
from sparkprep.operators.windows import get_duplicates, multi_row_formula


def find_same_day_repeats(silver_log: DataFrame) -> DataFrame:
    """Return same-day duplicate lookups, excluding the first occurrence. Redelivered rows also count as repeats."""
    keyed_log = silver_log.withColumn("_parties", _parties())
    return get_duplicates(keyed_log, ["lookup_date", "_parties"], ["seq"]).drop(
        "_parties"
    )


def exclude_senior_actors(lookups: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Drop lookups whose actor exactly matches a name on the watchlist."""
    return join_anti(lookups, watchlist, "actor", "full_name")


def find_rolling_repeats(
    log: DataFrame, roster: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Find lookups by non-senior actors that repeat one within `lookback_days`, even across month boundaries."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_seq": F.lag("seq").over(window),
            "days_since": F.datediff("lookup_date", F.lag("lookup_date").over(window)),
        }

    lookups = filter_lookups_by_date(log).select(
        "seq", "actor", "subject_id", "lookup_date", _parties().alias("_parties")
    )
    lookups_with_lag = multi_row_formula(
        lookups,
        ["_parties"],
        ["lookup_date", "seq"],
        build_lag_columns,
        before=1,
        distinct=True,
    )
    return exclude_senior_actors(
        lookups_with_lag.filter(F.col("days_since") <= lookback_days).drop("_parties"),
        filter_senior_staff(roster),
    )


def prepare_repeat_candidates(log: DataFrame) -> DataFrame:
    """Select the columns that `repeat_groups` needs from lookups with a valid date."""
    lookups = filter_lookups_by_date(log).select(
        "seq", *LOOKUP_PARTY_COLUMNS, "lookup_date"
    )
    return multi_field_formula(lookups, LOOKUP_PARTY_COLUMNS, null_as_empty)


def repeat_groups(lookups: DataFrame) -> DataFrame:
    """Return one row per lookup with multiple distinct `seq` values on the same day, with its first and last `seq`."""
    metrics = {
        "first_seq": F.min("seq"),
        "repeats": F.count_distinct("seq") - 1,
        "last_seq": F.max("seq"),
    }
    groups = summarize(lookups, [*LOOKUP_PARTY_COLUMNS, "lookup_date"], metrics).filter(
        "repeats > 0"
    )
    return groups.select(
        "first_seq", *LOOKUP_PARTY_COLUMNS, "lookup_date", "repeats", "last_seq"
    )


def summarize_senior_staff_lookups(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Summarize lookups, same-day repeats, distinct tax ids and date range per senior actor (by name or login)."""
    accounts = filter_senior_staff(roster).select(
        F.explode(F.array("full_name", "login")).alias("account")
    )
    senior_actor_lookups = join_semi(
        filter_lookups_by_date(log),
        accounts.filter(F.col("account") != ""),
        "actor",
        "account",
    )
    lookup_counts = count_records(
        senior_actor_lookups, [*LOOKUP_PARTY_COLUMNS, "lookup_date"]
    )
    metrics = {
        "lookups": F.sum("records"),
        "repeats": F.sum("records") - F.count_distinct(_parties(), "lookup_date"),
        "subjects": F.count_distinct("subject_id"),
        "first_date": F.min("lookup_date"),
        "last_date": F.max("lookup_date"),
    }
    return summarize(lookup_counts, ["actor"], metrics)


def _parties() -> Column:
    """Build a composite key from `LOOKUP_PARTY_COLUMNS`, length-prefixing each value to prevent collisions."""
    key_columns = [null_as_empty(name) for name in LOOKUP_PARTY_COLUMNS]
    return F.concat_ws(
        ":", *(part for col in key_columns for part in (F.octet_length(col), col))
    )
