"""Hot key detection and skew-safe joins.

A single service account, blank name or busy day can account for a large share of a table. The statistics
collected here only select the execution strategy; every strategy returns the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sparkprep.functions.columns import all_of, column, columns

BROADCAST_BYTES_SETTING = "spark.sparkprep.broadcastBytes"
GROUP_ROWS_SETTING = "spark.sparkprep.groupRows"

# Once this many keys are split, any remaining key holds less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLED_PER_HOT_KEY = 100
_SALTS_PER_TASK = 4
_ROW_OVERHEAD_BYTES = 32
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Keys above this threshold are hot."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of `df` is within the broadcast threshold (64 MB by default).

    Spark's own estimate ignores filters and counts compressed bytes, so it can be too high or too low.
    """
    max_bytes = int(df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(64 << 20)))
    overhead = F.lit(_ROW_OVERHEAD_BYTES).cast("bigint")
    row_bytes = sum(
        (_estimate_bytes(column(field.name), field.dataType) for field in df.schema),
        overhead,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect hot keys by sampling, for use with `join_hot_keys`. Returns None if there are none."""
    spark = df.sparkSession
    threshold = get_hot_key_threshold(spark)
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / threshold)
    hot_keys_df = (
        df.select(*(column(key).alias(f"_hot_{i}") for i, key in enumerate(keys)))
        .sample(fraction, seed=0)
        .groupBy(*(f"_hot_{i}" for i in range(len(keys))))
        .agg(F.ceil(F.count("*") / (fraction * threshold)).alias("_parts"))
        .filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(_MAX_HOT_KEYS)
    )
    arrow_table = hot_keys_df.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys_df.schema)
        if arrow_table.num_rows
        else None
    )


def join_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to the hot keys with null-safe equality. A left join adds `_parts`, the tasks needed per key."""
    join_condition = all_of(
        key.eqNullSafe(F.col(f"_hot_{i}")) for i, key in enumerate(columns(keys))
    )
    return df.join(F.broadcast(hot_keys_df), join_condition, how).drop(
        *hot_keys_df.columns[: len(keys)]
    )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Equi-join on shared column names without sending all rows of a hot key in `df` to one task.

    With `may_broadcast`, the lookup is broadcast if its measured size allows. Otherwise both sides are shuffled:
    the rows of each hot key are salted, and that key's lookup rows are replicated once per salt value.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the repeated lookup rows; use join_split"
        )
    if may_broadcast and fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    hot_keys_df = detect_hot_keys(df, on)
    if hot_keys_df is None:
        return df.join(lookup_df, list(on), how)
    num_salts = F.least(
        F.coalesce("_parts", F.lit(1)),
        F.lit(_SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)),
    )
    salted_df = join_hot_keys(df, hot_keys_df, on, "left").withColumn(
        "_salt", row_salt(df, num_salts)
    )
    replicated_df = join_hot_keys(lookup_df, hot_keys_df, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def row_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt in `[0, num_salts)` that, unlike a random salt, is stable across task retries.

    The row hash spreads rows from the same partition; the partition ID spreads duplicates from different ones.
    """
    hashable_cols = [
        name
        for name, data_type in df.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    return F.pmod(
        F.hash(F.lit(0), *columns(hashable_cols)).cast("bigint")
        + F.spark_partition_id(),
        num_salts,
    ).cast("int")


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in a row: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            8,
        )
    if isinstance(data_type, _FIXED_WIDTH):
        return 8
    if isinstance(data_type, ArrayType) and isinstance(
        element_bytes := _estimate_bytes(F.get(value, 0), data_type.elementType), int
    ):
        return (
            8 + F.coalesce(F.array_size(value), F.lit(0)).cast("bigint") * element_bytes
        )
    return 8 + F.coalesce(F.octet_length(value.cast("string")), F.lit(0))
