"""Manage Parquet tables in the session catalog. Each table is assumed to have one writer at a time."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Literal

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkprep.functions.columns import column, columns, quoted, sql_text
from sparkprep.functions.documents import as_struct
from sparkprep.operators.ordering import sort_rows
from sparkprep.workspace import discard, unique_folder_path

_PARTITION_INFO_HEADER = "# Partition Information"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, comments and file layout; see `cluster_for_write` for `in_ranges`."""

    schema: StructType | str
    comment: str
    column_comments: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    in_ranges: bool = True


def create_table_if_not_exists(spark: SparkSession, name: str, spec: TableSpec) -> None:
    """Create the table and its parent schema if they do not exist. Existing data is never modified."""
    _ensure_parent_schema(spark, name)
    definitions = []
    for struct_field in as_struct(spec.schema):
        comment = spec.column_comments.get(struct_field.name)
        suffix = f" COMMENT {sql_text(comment)}" if comment else ""
        definitions.append(
            f"{quoted(struct_field.name)} {struct_field.dataType.simpleString()}{suffix}"
        )
    partitioning = (
        f"PARTITIONED BY ({', '.join(map(quoted, spec.partition_by))})"
        if spec.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(definitions)}) USING parquet {partitioning} "
        f"COMMENT {sql_text(spec.comment)}"
    )


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as `Location` and `Comment`."""
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    """Atomically set a table property in the catalog."""
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({sql_text(key)} = {sql_text(value)})"
    )


def write_table(
    df: DataFrame,
    name: str,
    mode: Literal["overwrite", "append"] = "overwrite",
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite a table's data and schema, or append to it, creating it if needed. Return the table."""
    spark = df.sparkSession
    _ensure_parent_schema(spark, name)
    for col, text in (column_comments or {}).items():
        df = df.withMetadata(col, {"comment": text})
    df.write.format("parquet").mode(mode).saveAsTable(name)
    if comment:
        spark.sql(f"COMMENT ON TABLE {name} IS {sql_text(comment)}")
    return spark.table(name)


def cluster_for_write(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Range-partition and sort rows by the partition and sort columns before a write.

    A small partition goes to one task and a large one to many, whose files cover disjoint ranges, enabling data
    skipping via Parquet statistics. Spark samples `df` for the range boundaries, which costs an extra scan.
    `in_ranges=False` avoids it: rows are rebalanced by partition, and adaptive execution splits skewed partitions.
    """
    cluster_cols = [*spec.partition_by, *spec.sort_by]
    if cluster_cols and not spec.in_ranges:
        return df.hint("rebalance", *columns(spec.partition_by)).sortWithinPartitions(
            *columns(cluster_cols)
        )
    return sort_rows(df, cluster_cols) if cluster_cols else df


def write_clustered(df: DataFrame, name: str, spec: TableSpec) -> DataFrame:
    """Overwrite the table with `df`, clustered according to `spec`, and return the table."""
    create_table_if_not_exists(df.sparkSession, name, spec)
    _insert(cluster_for_write(df, spec), name, overwrite="static")
    return df.sparkSession.table(name)


def append_by_date(df: DataFrame, name: str, spec: TableSpec) -> set[date]:
    """Add rows to a table that is partitioned by one date column, and return the dates that got any."""
    clustered, get_written_dates = _cluster_and_observe_dates(df, spec)
    _insert(clustered, name)
    return get_written_dates()


def find_existing_partition_dates(
    spark: SparkSession, name: str, days: set[date]
) -> set[date]:
    """Those of `days` for which a table that is partitioned by one date column has a partition. No row is read."""
    return days.intersection(_list_partition_dates(spark, name))


def observe_dates(df: DataFrame, col: str) -> tuple[DataFrame, Callable[[], set[date]]]:
    """Return the observed DataFrame and a callable that gets its dates after the write, without another scan."""
    observation = Observation()
    observed = df.observe(
        observation, F.collect_set(column(col)).cast("array<string>").alias("days")
    )
    return observed, lambda: set(map(date.fromisoformat, observation.get["days"]))


def replace_partitions(df: DataFrame, name: str) -> None:
    """Dynamically overwrite the partitions present in `df`. They are replaced only after all tasks succeed."""
    if _PARTITION_INFO_HEADER not in describe_table(df.sparkSession, name):
        raise ValueError(
            f"{name} is not partitioned, so all its rows would be replaced"
        )
    _insert(df, name, overwrite="dynamic")


def replace_partition(
    df: DataFrame, name: str, spec: TableSpec, value: object
) -> DataFrame:
    """Overwrite the partition for `value` with `df`, even if `df` is empty, and return that partition."""
    spark = df.sparkSession
    (col,) = spec.partition_by
    create_table_if_not_exists(spark, name, spec)
    rows = df.select(*columns(spark.table(name).drop(col).columns))
    spark.sql(
        f"INSERT OVERWRITE {name} PARTITION ({quoted(col)} = {sql_text(str(value))}) TABLE {{rows}}",
        rows=rows,
    )
    return spark.table(name).filter(column(col) == value)


def replace_range(
    df: DataFrame, name: str, spec: TableSpec, start: date, end: date
) -> DataFrame:
    """Overwrite the partitions from `start` to `end` inclusive with `df`, and return the table.

    The table must be partitioned by one date column. Partitions outside the range are not rewritten, and those
    inside it that get no rows are dropped. An out-of-range row raises `ValueError` and leaves the table unchanged.
    """
    spark = df.sparkSession
    (col,) = spec.partition_by
    create_table_if_not_exists(spark, name, spec)
    existing_dates = {
        day for day in _list_partition_dates(spark, name) if start <= day <= end
    }

    error_message = f"a row for {name} is not dated from {start} to {end}"
    validated_date = F.when(column(col).between(start, end), column(col)).otherwise(
        F.raise_error(F.lit(error_message))
    )
    clustered, get_written_dates = _cluster_and_observe_dates(
        df.withColumn(col, validated_date), spec
    )
    try:
        replace_partitions(clustered, name)
    except SparkRuntimeException as error:
        if error_message in str(error):
            raise ValueError(error_message) from error
        raise

    if stale_dates := existing_dates - get_written_dates():
        partitions = ", ".join(
            f"PARTITION ({quoted(col)} = '{day}')" for day in sorted(stale_dates)
        )
        spark.sql(f"ALTER TABLE {name} DROP {partitions}")
    return spark.table(name)


def swap_table(df: DataFrame, name: str) -> DataFrame:
    """Atomically overwrite an unpartitioned table, even if `df` reads from it, and return the table.

    The new version is written next to the old one before the table location is updated, so a failure leaves
    the table unchanged. The version that predates this process is kept for rollback; versions written by this
    process are deleted once superseded.
    """
    spark = df.sparkSession
    metadata = describe_table(spark, name)
    if _PARTITION_INFO_HEADER in metadata:
        raise ValueError(
            f"{name} is partitioned, and its partitions would not move with it"
        )
    old_location = metadata["Location"]
    new_location = unique_folder_path(
        re.sub(r"\.version-\w+$", "", old_location) + ".version-"
    )
    try:
        df.to(spark.table(name).schema).write.parquet(new_location)
    except Exception:
        discard(new_location)
        raise
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(new_location)}")
    discard(old_location)
    return spark.table(name)


def _ensure_parent_schema(spark: SparkSession, table: str) -> None:
    if schema := table.rpartition(".")[0]:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")


def _insert(
    df: DataFrame, name: str, overwrite: Literal["static", "dynamic"] | None = None
) -> None:
    """Insert by column name, using SQL because `insertInto` only reads the overwrite mode from shared session config."""
    target = (
        f"OVERWRITE {name} WITH (partitionOverwriteMode = '{overwrite}')"
        if overwrite
        else f"INTO {name}"
    )
    df.sparkSession.sql(f"INSERT {target} BY NAME SELECT * FROM {{rows}}", rows=df)


def _cluster_and_observe_dates(
    df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, Callable[[], set[date]]]:
    """Return the clustered DataFrame and a callable that gets its dates after the write, without another scan."""
    (col,) = spec.partition_by
    return observe_dates(cluster_for_write(df, spec), col)


def _list_partition_dates(spark: SparkSession, name: str) -> list[date]:
    values = (
        row.partition.rpartition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    )
    return [date.fromisoformat(value) for value in values if value[0].isdigit()]
