"""Merge the HR change feed into the roster table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.audit.roster import CHANGE_VERSION_COLUMNS, STAFF_KEY, get_latest_changes
from sparkprep.audit.schema import CHANGE_SCHEMA, ROSTER_COLUMNS
from sparkprep.sinks.merge import create_partitioned_table, merge_into, store_in_parts
from sparkprep.sinks.tables import TableSpec, create_table_if_not_exists, write_table

CURRENT_ROSTER = TableSpec(
    CHANGE_SCHEMA,
    "The staff roster with all changes applied.",
    {
        "change_id": "The change that the row comes from, if any.",
        "changed_at": "When that change took effect.",
    },
)
ROSTER_PARTITION_EXPR = f"pmod(xxhash64({STAFF_KEY}), 16)"
REJECTED_CHANGES = TableSpec(CHANGE_SCHEMA, "Changes that name no employee.")


def initialize_roster(roster: DataFrame, table: str) -> None:
    """Overwrite the table with a roster snapshot. Its rows are unversioned, so any change supersedes them."""
    unversioned = roster.select(
        *ROSTER_COLUMNS, *(F.lit(None).alias(name) for name in CHANGE_VERSION_COLUMNS)
    )
    store_in_parts(unversioned, table, CURRENT_ROSTER, ROSTER_PARTITION_EXPR)


def merge_roster_changes(
    changes: DataFrame, table: str, rejected_table: str
) -> DataFrame:
    """Upsert staff records, ignoring duplicate and stale changes. Returns the updated table."""
    spark = changes.sparkSession
    create_partitioned_table(spark, table, CURRENT_ROSTER, ROSTER_PARTITION_EXPR)
    create_table_if_not_exists(spark, rejected_table, REJECTED_CHANGES)
    latest_changes, missing_key_changes = get_latest_changes(changes)
    newly_rejected = missing_key_changes.distinct().join(
        spark.table(rejected_table), "change_id", "left_anti"
    )
    write_table(newly_rejected, rejected_table, "append")
    return merge_into(latest_changes, table, [STAFF_KEY], CHANGE_VERSION_COLUMNS)
