"""Streaming upserts into the roster table from Parquet change files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sparkprep.audit.schema import CHANGE_SCHEMA
from sparkprep.plans.roster_merge import (
    CURRENT_ROSTER,
    REJECTED_CHANGES,
    ROSTER_PARTITION_EXPR,
    merge_roster_changes,
)
from sparkprep.sinks.merge import create_partitioned_table
from sparkprep.sinks.tables import create_table_if_not_exists
from sparkprep.streaming.feed import Feed


def stream_upsert_roster(
    spark: SparkSession, feed: Feed, table: str, rejected_table: str
) -> None:
    """Merge each batch into the table. Rows are versioned, so stale and replayed changes have no effect."""
    create_partitioned_table(spark, table, CURRENT_ROSTER, ROSTER_PARTITION_EXPR)
    create_table_if_not_exists(spark, rejected_table, REJECTED_CHANGES)
    feed.run(
        feed.read(spark, CHANGE_SCHEMA),
        lambda changes_df, _: merge_roster_changes(changes_df, table, rejected_table),
        [table, rejected_table],
    )
