"""Exact-match joins. Pass the larger table on the left, where key skew is handled. Null keys never match."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import ColumnOrName, column, columns
from sparkprep.operators.sets import union_by_name
from sparkprep.operators.skew import (
    fits_broadcast,
    row_salt,
    get_shuffle_partitions,
    skew_safe_join,
)
from sparkprep.workspace import materialize

COLLISION_PREFIX = "right_"

Keys = ColumnOrName | Sequence[ColumnOrName]


class JoinOutputs(NamedTuple):
    """The three outputs of a join. Every input row appears in one of them."""

    left_only: DataFrame
    matched: DataFrame
    right_only: DataFrame


def join_inner(
    left: DataFrame, right: DataFrame, left_on: Keys, right_on: Keys
) -> DataFrame:
    """Inner join, keeping the columns of both sides. Join keys can be column names or expressions."""
    return _join(left, right, left_on, right_on, "inner")


def join_normalized(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    normalize: Callable[[Column], Column] = F.upper,
) -> DataFrame:
    """Inner join on normalised keys, preserving the original values in the output."""
    return join_inner(
        left, right, normalize(column(left_on)), normalize(column(right_on))
    )


def join_semi(
    left: DataFrame, right: DataFrame, left_on: Keys, right_on: Keys
) -> DataFrame:
    """Return the left rows that have at least one match."""
    keys = _distinct_keys(right, right_on)
    return _join_on_key_columns(left, keys, left_on, "left_semi")


def join_anti(
    left: DataFrame, right: DataFrame, left_on: Keys, right_on: Keys
) -> DataFrame:
    """Return the left rows that have no match, including those with a null join key."""
    keys = _distinct_keys(right, right_on)
    return _join_on_key_columns(left, keys, left_on, "left_anti")


def join_tagged(
    left: DataFrame, right: DataFrame, left_on: Keys, right_on: Keys, tag: str = "side"
) -> DataFrame:
    """Full outer join, adding a `tag` column set to `matched`, `left_only` or `right_only`."""
    left_joined = _join(
        left, right.withColumn("_found", F.lit(True)), left_on, right_on, "left"
    )
    side = F.when(F.col("_found"), "matched").otherwise("left_only")
    unmatched_right = prefix_colliding_columns(
        _right_only(left, right, left_on, right_on), left
    )
    return union_by_name(
        [
            left_joined.select(side.alias(tag), "*").drop("_found"),
            unmatched_right.withColumn(tag, F.lit("right_only")),
        ]
    )


def join_split(
    left: DataFrame, right: DataFrame, left_on: Keys, right_on: Keys
) -> JoinOutputs:
    """Return the matched pairs and each side's unmatched rows as three DataFrames."""
    return JoinOutputs(
        left_only=join_anti(left, right, left_on, right_on),
        matched=join_inner(left, right, left_on, right_on),
        right_only=_right_only(left, right, left_on, right_on),
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, left_on: Keys, right_on: Keys
) -> DataFrame:
    """Left join a lookup table with unique keys. Rows with a null or unmatched key get null lookup columns."""
    return _join(df, lookup, left_on, right_on, "left")


def join_multiple(
    dfs: Iterable[DataFrame], on: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join DataFrames on shared key columns. Aggregate each to one row per key first to avoid join fan-out."""
    return reduce(lambda left, right: left.join(right, list(on), how), dfs)


def append_fields(target: DataFrame, source: DataFrame) -> DataFrame:
    """Cross join `target` with `source`.

    A source small enough to broadcast is inlined as a constant array, so the target needs no join or shuffle.
    Otherwise, both sides are salted and replicated across a grid, where each cell joins one slice of each.
    """
    fields = prefix_colliding_columns(source, target)
    if fits_broadcast(fields):
        return target.select(
            "*", F.inline(fields.agg(F.collect_list(F.struct("*"))).scalar())
        )
    num_salts = math.isqrt(get_shuffle_partitions(target.sparkSession)) + 1

    def add_salts(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.withColumn(salt_col, row_salt(df, F.lit(num_salts))).withColumn(
            replica_col, F.explode(F.lit(list(range(num_salts))))
        )

    return (
        add_salts(target, "_row", "_col")
        .join(add_salts(fields, "_col", "_row"), ["_row", "_col"])
        .drop("_row", "_col")
    )


def find_replace(
    df: DataFrame,
    col: str,
    lookup: DataFrame,
    find: str,
    replace: str,
    flag: str | None = None,
) -> DataFrame:
    """Replace whole values of `col` using a lookup table, without chaining replacements.

    If given, `flag` names a boolean column that marks replaced rows. Values with no lookup entry or a null
    replacement are left unchanged. Duplicate lookup keys raise `ValueError`.
    """
    mapping = lookup.select(
        column(find).alias("_find"), column(replace).alias("_replace")
    ).filter("_find IS NOT NULL")
    if duplicate := mapping.groupBy("_find").count().filter("count > 1").first():
        raise ValueError(f"the lookup table lists {duplicate[0]!r} more than once")
    joined = join_lookup(df, mapping, col, "_find")
    if flag:
        joined = joined.withColumn(flag, F.col("_replace").isNotNull())
    return joined.withColumn(col, F.coalesce("_replace", column(col))).drop(
        "_find", "_replace"
    )


def prefix_colliding_columns(right: DataFrame, left: DataFrame) -> DataFrame:
    """Return `right` with `COLLISION_PREFIX` prepended to each column name that also appears in `left`."""
    left_names = {name.lower() for name in left.columns}
    all_names = left_names | {name.lower() for name in right.columns}

    def make_unique(name: str) -> str:
        return (
            make_unique(COLLISION_PREFIX + name) if name.lower() in all_names else name
        )

    return right.toDF(
        *(
            make_unique(name) if name.lower() in left_names else name
            for name in right.columns
        )
    )


def _key_columns(on: Keys) -> dict[str, Column]:
    keys = [on] if isinstance(on, (str, Column)) else on
    return {f"_key_{i}": key for i, key in enumerate(columns(keys))}


def _distinct_keys(df: DataFrame, on: Keys) -> DataFrame:
    keys = _key_columns(on)
    return df.withColumns(keys).select(*keys).distinct()


def _right_only(
    left: DataFrame, right: DataFrame, left_on: Keys, right_on: Keys
) -> DataFrame:
    # Materialize the large side's keys so that checking their size does not trigger an extra scan.
    return _join_on_key_columns(
        right, materialize(_distinct_keys(left, left_on), "keys"), right_on, "left_anti"
    )


def _join(
    left: DataFrame, right: DataFrame, left_on: Keys, right_on: Keys, how: str
) -> DataFrame:
    return _join_on_key_columns(
        left,
        prefix_colliding_columns(right.withColumns(_key_columns(right_on)), left),
        left_on,
        how,
    )


def _join_on_key_columns(
    left: DataFrame, keyed_right: DataFrame, left_on: Keys, how: str
) -> DataFrame:
    keys = _key_columns(left_on)
    return skew_safe_join(left.withColumns(keys), keyed_right, list(keys), how).drop(
        *keys
    )
