"""Upsert corrections and missing rows into the large log table, rewriting only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sparkprep.audit.schema import LOG_COLUMNS, LOG_SCHEMA
from sparkprep.functions.columns import all_of, case_when, columns
from sparkprep.operators.filters import FilterResult, filter_rows
from sparkprep.operators.skew import skew_safe_join
from sparkprep.sinks.merge import (
    find_duplicate_keys,
    merge_into,
    read_affected_partitions,
    store_in_parts,
)
from sparkprep.sinks.tables import TableSpec, create_table_if_not_exists, write_table
from sparkprep.workspace import materialize, scratch

STORED_LOG = TableSpec(
    StructType([*LOG_SCHEMA, StructField("outcome", StringType())]),
    "The log with one row per seq and all corrections applied.",
    {
        "outcome": "Whether a correction has inserted or updated the row, or it is unchanged."
    },
    sort_by=["seq"],
)
PART_ROWS = 10_000_000

_MIN_PARTS = 8


def initialize_log(
    log: DataFrame, table: str, rows_per_partition: int = PART_ROWS
) -> None:
    """Drop exact duplicates and write the log, range-partitioned on `seq` with about `rows_per_partition` rows each.

    Since `seq` increases over time, the corrections for a given period affect only a few partitions.
    """
    row_count, quartiles = log.agg(
        F.count("*"), F.approx_percentile("seq", [0.25, 0.75])
    ).first()
    q1, q3 = quartiles or (0, 0)
    range_width = max(
        1, 2 * (q3 - q1) // max(_MIN_PARTS, row_count // rows_per_partition)
    )
    deduplicated = _deduplicate_after_shuffle(log.select(*LOG_COLUMNS)).withColumn(
        "outcome", F.lit("unchanged")
    )
    store_in_parts(
        deduplicated,
        table,
        STORED_LOG,
        f"seq div {range_width if q3 > q1 else rows_per_partition}",
    )


@scratch()
def merge_corrections(changes: DataFrame, table: str, rejected_table: str) -> DataFrame:
    """Upsert changes on `seq` and return the updated table. Nulls in a change overwrite existing values.

    Log columns missing from `changes` are preserved on update and null on insert. Rejected changes are appended to
    `rejected_table` with a reason. The merge is idempotent for both tables.
    """
    spark = changes.sparkSession
    source_cols = [name for name in LOG_COLUMNS if name in changes.columns]
    accepted, rejected = validate_corrections(changes.select(*source_cols))
    create_table_if_not_exists(
        spark,
        rejected_table,
        TableSpec(rejected.schema, "Corrections that were not merged, and why."),
    )
    write_table(
        rejected.subtract(spark.table(rejected_table)), rejected_table, "append"
    )

    old_row = F.col("old")
    target = read_affected_partitions(accepted, table).select(
        "seq", F.struct("*").alias("old")
    )
    is_unchanged = all_of(old_row[name].eqNullSafe(F.col(name)) for name in source_cols)
    outcome = F.when(
        old_row.isNull() | (old_row.outcome == "inserted"), "inserted"
    ).otherwise("updated")
    merged_cols = [
        (
            F.col(f.name).cast(f.dataType) if f.name in source_cols else old_row[f.name]
        ).alias(f.name)
        for f in LOG_SCHEMA
    ]
    changed_rows = accepted.join(target, "seq", "left").filter(~is_unchanged)
    upserts = changed_rows.select(
        *merged_cols, outcome.alias("outcome"), old_row.isNotNull().alias("_matched")
    )
    return merge_into(upserts, table, ["seq"], matched="_matched")


def validate_corrections(changes: DataFrame) -> FilterResult:
    """Deduplicate changes and split them into accepted and rejected rows. Rejected rows include a `reason`."""
    deduplicated = materialize(_deduplicate_after_shuffle(changes), "corrections")
    duplicate_keys = find_duplicate_keys(deduplicated, ["seq"], "_versions")
    reasons = [
        (F.col("seq").isNull(), "no seq"),
        (F.col("_versions").isNotNull(), "another change has this seq"),
    ]
    for field in (field for field in LOG_SCHEMA if field.name in changes.columns):
        value = F.col(field.name)
        reasons.append(
            (
                value.isNotNull() & value.try_cast(field.dataType).isNull(),
                f"{field.name} does not fit",
            )
        )
    validated = skew_safe_join(
        deduplicated, duplicate_keys, ["seq"], "left"
    ).withColumn("reason", case_when(reasons))
    accepted, rejected = filter_rows(validated.drop("_versions"), "reason IS NULL")
    return FilterResult(accepted.drop("reason"), rejected)


def _deduplicate_after_shuffle(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates, repartitioning first to avoid map-side aggregation.

    Duplicates are rare, so a plain `distinct` would hold each input split in memory, uncompressed, for no benefit.
    """
    return rows.repartition(*columns(rows.columns)).distinct()
