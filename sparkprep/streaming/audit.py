"""Streaming audit jobs over Parquet log files. Results do not depend on arrival order, batch size or restarts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.audit.conform import conform_log, conform_watchlist
from sparkprep.audit.hits import match_watchlist
from sparkprep.audit.repeats import prepare_repeat_candidates, repeat_groups
from sparkprep.audit.schema import LOG_SCHEMA, LOOKUP_PARTY_COLUMNS
from sparkprep.functions.columns import explode_records
from sparkprep.operators.aggregate import count_records, summarize
from sparkprep.operators.joins import join_anti, join_semi
from sparkprep.sinks.tables import (
    TableSpec,
    append_by_date,
    cluster_for_write,
    find_existing_partition_dates,
    create_table_if_not_exists,
    observe_dates,
    replace_partitions,
    swap_table,
)
from sparkprep.streaming.feed import Feed
from sparkprep.workspace import materialize

_PARTY_COLUMNS_DDL = (
    "actor string, actor_name string, subject_name string, subject_id string"
)

STREAMED_HITS = TableSpec(
    "lookup_date date, seq bigint, actor string, subject_name string, subject_id string, "
    "loaded_at timestamp_ntz, title string, batch_id string",
    "Lookups of senior staff, in the batches in which they arrived.",
    partition_by=["batch_id"],
)
BATCH_HIT_COUNTS = TableSpec(
    "lookup_date date, batch_id string, kind string, value string, hits bigint",
    "Each batch's hits per day and user, and per day and tax id.",
    partition_by=["lookup_date"],
)
DAILY_COUNTS = TableSpec(
    "lookup_date date, hits bigint, actors bigint, subjects bigint",
    "The alert's exact counts for each day so far.",
)
SEEN_LOOKUPS = TableSpec(
    f"seq bigint, {_PARTY_COLUMNS_DDL}, lookup_date date",
    "Every dated lookup that has arrived.",
    partition_by=["lookup_date"],
    in_ranges=False,
)
REPEAT_GROUPS = TableSpec(
    f"first_seq bigint, {_PARTY_COLUMNS_DDL}, lookup_date date, repeats bigint, last_seq bigint",
    "Lookups that were made more than once on one day.",
    partition_by=["lookup_date"],
)


def stream_watchlist_hits(
    spark: SparkSession, feed: Feed, roster: DataFrame, table: str
) -> None:
    """Append each batch's watchlist hits with the subject's title. A replayed batch overwrites its own partition."""
    create_table_if_not_exists(spark, table, STREAMED_HITS)
    watchlist_df = conform_watchlist(roster)

    def write_hits(log_df: DataFrame, batch_id: str) -> None:
        hits_df = match_watchlist(
            conform_log(log_df), watchlist_df, "title"
        ).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(hits_df.select(*spark.table(table).columns), table)

    feed.run(feed.read(spark, LOG_SCHEMA), write_hits, [table])


def stream_alert_counts(
    spark: SparkSession, feed: Feed, roster: DataFrame, table: str, tally_table: str
) -> None:
    """Maintain exact daily counts of hits and of distinct users and tax ids. A batch recomputes only its own days."""
    create_table_if_not_exists(spark, table, DAILY_COUNTS)
    create_table_if_not_exists(spark, tally_table, BATCH_HIT_COUNTS)
    watchlist_df = conform_watchlist(roster)
    kind = F.col("kind")
    measures = {
        "hits": F.sum(F.when(kind == "actor", F.col("hits"))),
        "actors": F.count(F.when(kind == "actor", F.col("value"))),
        "subjects": F.count(F.when(kind == "subject_id", F.col("value"))),
    }

    def update_daily_counts(log_df: DataFrame, batch_id: str) -> None:
        unpivoted_df = match_watchlist(conform_log(log_df), watchlist_df).select(
            "lookup_date",
            F.lit(batch_id).alias("batch_id"),
            explode_records(
                {"kind": name, "value": F.col(name)} for name in ("actor", "subject_id")
            ),
        )
        hit_counts_df = _append_and_read_days(
            count_records(unpivoted_df, unpivoted_df.columns, "hits"),
            tally_table,
            BATCH_HIT_COUNTS,
        )
        per_batch_df = summarize(
            hit_counts_df, unpivoted_df.columns, {"hits": F.max("hits")}
        )
        per_value_df = summarize(
            per_batch_df, ["lookup_date", "kind", "value"], {"hits": F.sum("hits")}
        )
        recomputed_df = summarize(per_value_df, ["lookup_date"], measures)
        # Counts never decrease, so the maximum of the stored and recomputed values is the current count.
        combined_df = log_df.sparkSession.table(table).unionByName(recomputed_df)
        swap_table(
            summarize(
                combined_df, ["lookup_date"], {name: F.max(name) for name in measures}
            ),
            table,
        )

    feed.run(feed.read(spark, LOG_SCHEMA), update_daily_counts, [table, tally_table])


def stream_repeat_lookups(
    spark: SparkSession, feed: Feed, table: str, seen_table: str
) -> None:
    """Maintain the table of same-day repeat lookups. A redelivered row does not count as a repeat.

    Each batch re-aggregates only the lookup keys it contains and overwrites only the date partitions where it finds
    repeats. The join against either table is skipped unless that table already has one of the affected dates.
    """
    create_table_if_not_exists(spark, table, REPEAT_GROUPS)
    create_table_if_not_exists(spark, seen_table, SEEN_LOOKUPS)
    join_keys = [*LOOKUP_PARTY_COLUMNS, "lookup_date"]

    def upsert_repeat_groups(log_df: DataFrame, _: str) -> None:
        session = log_df.sparkSession
        incoming_df, days = _materialize_with_days(
            prepare_repeat_candidates(log_df), "lookups"
        )
        seen_days = find_existing_partition_dates(session, seen_table, days)
        affected_df = _append_and_read_days(incoming_df, seen_table, SEEN_LOOKUPS)
        if seen_days:
            affected_df = join_semi(
                affected_df, incoming_df, _fingerprint(), _fingerprint()
            )

        groups_df, repeat_days = _materialize_with_days(
            repeat_groups(affected_df), "repeats"
        )
        if existing_days := find_existing_partition_dates(session, table, repeat_days):
            unchanged_df = join_anti(
                _filter_by_days(session.table(table), existing_days),
                _filter_by_days(groups_df, existing_days),
                join_keys,
                join_keys,
            )
            groups_df = materialize(unchanged_df.unionByName(groups_df), "days")
        if repeat_days:
            replace_partitions(cluster_for_write(groups_df, REPEAT_GROUPS), table)

    feed.run(feed.read(spark, LOG_SCHEMA), upsert_repeat_groups, [table, seen_table])


def _fingerprint() -> Column:
    """Return a 64-bit hash of the lookup key, used to select the groups to recompute.

    A hash collision only recomputes an extra group and does not change the result.
    """
    return F.xxhash64(*LOOKUP_PARTY_COLUMNS, "lookup_date")


def _materialize_with_days(rows: DataFrame, label: str) -> tuple[DataFrame, set[date]]:
    observed_df, get_days = observe_dates(rows, "lookup_date")
    return materialize(observed_df, label), get_days()


def _append_and_read_days(rows: DataFrame, table: str, spec: TableSpec) -> DataFrame:
    """Append a batch and return all of the table's rows for the dates in that batch.

    A replayed batch is appended again, so callers must deduplicate to avoid double counting.
    """
    days = append_by_date(rows, table, spec)
    return _filter_by_days(rows.sparkSession.table(table), days)


def _filter_by_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    return df.filter(
        F.col("lookup_date").isin([F.expr(f"DATE '{day}'") for day in days])
    )
