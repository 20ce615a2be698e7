"""Upsert changes into a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkprep.functions.columns import all_of, any_of, column, columns
from sparkprep.functions.documents import as_struct
from sparkprep.operators.aggregate import count_records
from sparkprep.operators.ordering import sort_rows
from sparkprep.operators.skew import (
    get_hot_key_threshold,
    detect_hot_keys,
    join_hot_keys,
    get_shuffle_partitions,
    skew_safe_join,
)
from sparkprep.sinks.tables import (
    TableSpec,
    create_table_if_not_exists,
    replace_partitions,
    set_table_property,
    swap_table,
    table_properties,
    write_clustered,
)
from sparkprep.workspace import discard, materialize, new_folder, scratch

PARTITION_COL = "_part"

_PART_RULE = "merge.part"
_PENDING = "merge.pending"
_KEY_COUNT = "merge.keyCount"
# When sizing tasks, this many key-only rows count as one full row.
_KEYS_PER_ROW = 10


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Return the target with matched rows updated and unmatched changes inserted. Nulls overwrite existing values.

    Keys must be non-null and unique in `changes`, but not in the target. With `version` columns, a row is updated
    only by a change with a higher version, so stale and replayed changes have no effect.
    """
    return _merged(target, changes, keys, version, known=target).drop("_changed")


def find_duplicate_keys(
    changes: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Return the duplicate keys that would fail a merge, with their row counts in column `name`.

    The result is materialized to avoid rescanning and reshuffling all change keys on each use.
    """
    return materialize(
        count_records(changes, keys, name).filter(column(name) > 1), "contested"
    )


def create_partitioned_table(
    spark: SparkSession, table: str, spec: TableSpec, part_rule: str
) -> None:
    """Create a partitioned table if it does not exist, so merges can skip unaffected partitions.

    `part_rule` is a Spark SQL expression mapping a row's key to an integer partition. It is saved as a table property.
    """
    create_table_if_not_exists(spark, table, _partitioned_spec(spec))
    if _PART_RULE not in table_properties(spark, table):
        set_table_property(spark, table, _PART_RULE, part_rule)


def store_in_parts(df: DataFrame, table: str, spec: TableSpec, part_rule: str) -> None:
    """Overwrite the table with `df`, partitioned as in `create_partitioned_table`."""
    spark = df.sparkSession
    write_clustered(
        df.withColumn(PARTITION_COL, F.expr(part_rule)), table, _partitioned_spec(spec)
    )
    set_table_property(spark, table, _PENDING, "")
    set_table_property(spark, table, _PART_RULE, part_rule)


def read_affected_partitions(changes: DataFrame, table: str) -> DataFrame:
    """Read the partitions that the changes could match, or the whole table if it has no partition rule.

    Any pending partition commit left by a failed merge is completed first.
    """
    spark = changes.sparkSession
    properties = table_properties(spark, table)
    if _PART_RULE not in properties:
        return spark.table(table)
    if properties.get(_PENDING):
        _commit_staged_partitions(spark, properties[_PENDING], table)
    partitions = changes.agg(F.collect_set(F.expr(properties[_PART_RULE]))).first()[0]
    return (
        spark.table(table)
        .filter(F.col(PARTITION_COL).isin(partitions))
        .drop(PARTITION_COL)
    )


@scratch()
def merge_into(
    changes: DataFrame,
    table: str,
    keys: Sequence[str],
    version: Sequence[str] = (),
    *,
    matched: str | None = None,
) -> DataFrame:
    """Apply `upsert` to a catalog table and return the table. A failed merge loses no rows and is safe to retry.

    For a partitioned table, only partitions with changed rows are rewritten. They are first staged in the shared
    folder, whose path is kept in a table property until the commit completes. Other tables are fully rewritten.

    If the caller has already filtered out no-op changes, `matched` can name a boolean column of `changes` that flags
    keys present in the table. This avoids rescanning the table for changed partitions and new keys.
    """
    spark = changes.sparkSession
    changes = materialize(changes, "changes")
    target = read_affected_partitions(changes, table)
    merged = _merged(
        target,
        changes,
        keys,
        version,
        known=changes.filter(column(matched)) if matched else target,
    )
    part_rule = table_properties(spark, table).get(_PART_RULE)
    if part_rule is None:
        return swap_table(merged.drop("_changed"), table)

    partition_expr = F.expr(part_rule).cast("bigint")
    merged = merged.withColumn(PARTITION_COL, partition_expr)
    changed = changes if matched else merged.filter("_changed")
    if changed_partitions := changed.agg(F.collect_set(partition_expr)).first()[0]:
        staging_folder = new_folder(spark, "merge")
        try:
            ordered_cols = columns([*keys, *merged.drop("_changed", *keys).columns])
            merged.filter(F.col(PARTITION_COL).isin(changed_partitions)).select(
                *ordered_cols
            ).write.parquet(staging_folder)
        except Exception:
            discard(staging_folder)
            raise
        set_table_property(spark, table, _KEY_COUNT, str(len(keys)))
        set_table_property(spark, table, _PENDING, staging_folder)
        _commit_staged_partitions(spark, staging_folder, table)
    return spark.table(table).drop(PARTITION_COL)


def _merged(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    known: DataFrame,
) -> DataFrame:
    """Return the `upsert` result with a `_changed` flag. Changes whose keys are not in `known` are inserted."""
    is_invalid_key = (F.col("records") > 1) | any_of(
        key.isNull() for key in columns(keys)
    )
    if invalid_key := count_records(changes, keys).filter(is_invalid_key).first():
        raise ValueError(
            f"changes need complete and unique keys, but there is {invalid_key.asDict()}"
        )

    change = F.col("_change")
    should_update = change.isNotNull() & ~all_of(
        change[name].eqNullSafe(column(name)) for name in target.columns
    )
    if version:
        should_update &= F.struct(
            *(change[name].alias(name) for name in version)
        ) > F.struct(*columns(version))
    change_structs = changes.select(
        *columns(keys), F.struct(*columns(target.columns)).alias("_change")
    )
    joined = skew_safe_join(target, change_structs, keys, "left").withColumn(
        "_changed", should_update
    )
    values = [
        F.when(F.col("_changed"), change[name]).otherwise(column(name)).alias(name)
        for name in target.columns
    ]
    inserted = changes.join(_distinct_target_keys(known, keys), list(keys), "left_anti")
    return joined.select(*values, "_changed").union(
        inserted.select(*columns(target.columns), F.lit(True))
    )


def _distinct_target_keys(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target's distinct keys, sizing shuffle partitions by row count.

    Spark sizes tasks by compressed bytes, and key columns compress so well that a task would get over ten million rows.
    """
    spark = target.sparkSession
    target_keys = target.select(*columns(keys))
    num_partitions = (
        target_keys.count() // (_KEYS_PER_ROW * get_hot_key_threshold(spark)) + 1
    )
    if num_partitions == 1:
        return target_keys.distinct()
    if (hot_keys := detect_hot_keys(target_keys, keys)) is not None:
        target_keys = join_hot_keys(target_keys, hot_keys, keys, "left_anti").union(
            hot_keys.drop("_parts")
        )
    return target_keys.repartition(
        max(num_partitions, get_shuffle_partitions(spark)), *columns(keys)
    ).distinct()


def _partitioned_spec(spec: TableSpec) -> TableSpec:
    schema = StructType(
        [*as_struct(spec.schema), StructField(PARTITION_COL, LongType())]
    )
    return replace(spec, schema=schema, partition_by=[PARTITION_COL])


def _commit_staged_partitions(spark: SparkSession, folder: str, table: str) -> None:
    """Sort the staged rows and commit them. Without this shuffle, each writer would sort a whole input split."""
    staged = spark.read.parquet(folder)
    keys = staged.columns[: int(table_properties(spark, table).get(_KEY_COUNT, 0))]
    replace_partitions(sort_rows(staged, [PARTITION_COL, *keys]), table)
    set_table_property(spark, table, _PENDING, "")
    discard(folder)
