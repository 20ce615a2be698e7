"""Skew-safe window operators for calculations that depend on row order within a group.

Regular groups use a standard window, at the cost of one shuffle. Skewed groups, or the whole table when
`by` is empty, are numbered and split into blocks of bounded size; each block then receives the rows or state
it needs from other blocks. Nulls in `by` form a group. `order_by` should break all ties that matter. The input
is read once to detect hot keys and again for the result, so materialize it if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkprep.functions.columns import ColumnOrName, column, columns, named
from sparkprep.operators.ordering import POSITION, number_rows
from sparkprep.operators.skew import (
    get_hot_key_threshold,
    detect_hot_keys,
    join_hot_keys,
    get_shuffle_partitions,
    skew_safe_join,
)

BLOCK = "_block"

Order = Sequence[ColumnOrName]


def apply_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    transform_regular: Callable[[DataFrame, WindowSpec], DataFrame],
    transform_skewed: Callable[[DataFrame, int], DataFrame],
    distinct: bool = False,
) -> DataFrame:
    """Transform regular and skewed groups separately and union the results.

    Groups that fit in one task use `transform_regular(df, window)`; the rest use
    `transform_skewed(numbered_df, row_count)`.
    """

    def apply_per_group(input_df: DataFrame) -> DataFrame:
        if distinct:
            # Duplicates share a group key, so deduplication and the window can use the same shuffle.
            input_df = input_df.repartition(*columns(by)).distinct()
        return transform_regular(
            input_df, Window.partitionBy(*columns(by)).orderBy(*columns(order_by))
        )

    def apply_per_block(input_df: DataFrame) -> DataFrame:
        return transform_skewed(
            *number_rows(
                input_df.distinct() if distinct else input_df, [*by, *order_by]
            )
        ).drop(POSITION, BLOCK)

    if not by:
        return apply_per_block(df)
    hot_keys_df = detect_hot_keys(df, by)
    if hot_keys_df is None:
        return apply_per_group(df)
    regular_df, skewed_df = (
        join_hot_keys(df, hot_keys_df, by, how) for how in ("left_anti", "left_semi")
    )
    return apply_per_group(regular_df).unionByName(apply_per_block(skewed_df))


def block_index(block_size: int, offset: int = 0) -> Column:
    """Return the block index of the row `offset` positions after the current row."""
    return F.expr(f"({POSITION} + {offset}) div {block_size}")


def with_group_measures(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group to one partition, as a window would."""
    if not by:
        totals = df.agg(F.struct(*named(measures))).scalar()
        return df.withColumn("_totals", totals).select("*", "_totals.*").drop("_totals")
    # Wrap the keys in a struct to make the join null-safe.
    keyed_df = df.withColumn("_group", F.struct(*columns(by)))
    return skew_safe_join(
        keyed_df, keyed_df.groupBy("_group").agg(*named(measures)), ["_group"]
    ).drop("_group")


def multi_row_formula(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    formulas: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int,
    after: int = 0,
    distinct: bool = False,
) -> DataFrame:
    """Add the columns that `formulas(window)` computes from neighbouring rows with lags, leads or row frames.

    Formulas may look at most `before` rows back and `after` rows ahead, because that is how far blocks
    overlap. They can only reference input columns; use `fill_down` or `running_total` for formulas that depend
    on their own previous result. With `distinct`, exact duplicates are removed first.
    """
    block_size = max(get_hot_key_threshold(df.sparkSession), before, after)

    def transform_regular(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(dict(formulas(window)))

    def transform_skewed(numbered_df: DataFrame, row_count: int) -> DataFrame:
        overlapping_df = numbered_df.withColumn(
            BLOCK,
            F.explode(
                F.sequence(
                    block_index(block_size, -after), block_index(block_size, before)
                )
            ),
        )
        return transform_regular(
            _repartition_blocks(overlapping_df, row_count, block_size),
            _block_window(by),
        ).filter(F.col(BLOCK) == block_index(block_size))

    return apply_by_group_size(
        df, by, order_by, transform_regular, transform_skewed, distinct
    )


def running_total(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str],
    order_by: Order,
    name: str = "running_total",
) -> DataFrame:
    """Add the sum of `value` up to and including each row. Null counts as 0; tied rows are added one by one."""
    return _apply_cumulative_window(
        df, F.coalesce(column(value), F.lit(0)), by, order_by, name, F.sum, F.sum
    )


def fill_down(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str],
    order_by: Order,
    name: str,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Forward-fill `value` into column `name` using the group's last non-null value, with unbounded lookback."""
    return _apply_cumulative_window(
        df,
        column(value),
        by,
        order_by,
        name,
        so_far=lambda col: F.last(col, ignorenulls=True),
        per_block=lambda col: F.max_by(col, F.when(col.isNotNull(), F.col(POSITION))),
        distinct=distinct,
    )


def tile(
    df: DataFrame, n: int, by: Sequence[str], order_by: Order, name: str = "tile_no"
) -> DataFrame:
    """Assign each group's rows to tiles 1 to `n`, like `ntile`. Sizes differ by at most one, larger tiles first."""

    def transform_regular(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumn(name, F.ntile(n).over(window))

    def transform_skewed(numbered_df: DataFrame, _: int) -> DataFrame:
        with_stats_df = with_group_measures(
            numbered_df, by, {"_first": F.min(POSITION), "_rows": F.count("*")}
        )
        row_index = f"({POSITION} - _first)"
        tile_size = f"(_rows div {n})"
        remainder = f"(_rows % {n})"
        tile_expr = f"greatest({row_index} div ({tile_size} + 1), ({row_index} - {remainder}) div nullif({tile_size}, 0)) + 1"
        return with_stats_df.withColumn(name, F.expr(tile_expr).cast("int")).drop(
            "_group", "_first", "_rows"
        )

    if n < 1:
        raise ValueError("there must be at least one tile")
    return apply_by_group_size(df, by, order_by, transform_regular, transform_skewed)


def paginate(
    df: DataFrame,
    page_size: int,
    by: Sequence[str],
    order_by: Order,
    page_no_col: str = "page_no",
    page_count_col: str = "page_count",
) -> DataFrame:
    """Split each ordered group into pages of `page_size` rows, adding a 1-based page number and the page count."""

    def add_page_columns(indexed_df: DataFrame) -> DataFrame:
        page_exprs = {
            page_no_col: F.expr(f"int(_place div {page_size} + 1)"),
            page_count_col: F.expr(f"int((_rows - 1) div {page_size} + 1)"),
        }
        return indexed_df.withColumns(page_exprs).drop("_place", "_rows", "_first")

    def transform_regular(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return add_page_columns(
            input_df.withColumns(
                {
                    "_place": F.row_number().over(window) - 1,
                    "_rows": F.count("*").over(unbounded_window),
                }
            )
        )

    def transform_skewed(numbered_df: DataFrame, _: int) -> DataFrame:
        with_stats_df = with_group_measures(
            numbered_df, by, {"_first": F.min(POSITION), "_rows": F.count("*")}
        )
        return add_page_columns(
            with_stats_df.withColumn("_place", F.col(POSITION) - F.col("_first"))
        )

    if page_size < 1:
        raise ValueError("a page must hold at least one row")
    return apply_by_group_size(df, by, order_by, transform_regular, transform_skewed)


def unique(df: DataFrame, keys: Sequence[str], order_by: Order = ()) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order_by`, or an arbitrary row if no order is given.

    Each task drops its own duplicates before the shuffle.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    row_number = F.row_number().over(
        Window.partitionBy(*columns(keys)).orderBy(*columns(order_by))
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def mark_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Order, name: str = "is_duplicate"
) -> DataFrame:
    """Flag every row after the first for each key as a duplicate, including exact copies of the first row."""
    return multi_row_formula(
        df,
        keys,
        order_by,
        lambda window: {name: F.lag(F.lit(True), 1, False).over(window)},
        before=1,
    )


def get_duplicates(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the duplicate rows that `unique` drops."""
    return mark_duplicates(df, keys, order_by, "_later").filter("_later").drop("_later")


def _repartition_blocks(
    blocks_df: DataFrame, row_count: int, block_size: int
) -> DataFrame:
    """Repartition by block with an explicit partition count.

    Rows that share a key compress so well that AQE would otherwise coalesce the partitions.
    """
    num_partitions = min(
        row_count // block_size + 1, get_shuffle_partitions(blocks_df.sparkSession)
    )
    return (
        blocks_df.repartition(num_partitions, BLOCK)
        if num_partitions > 1
        else blocks_df
    )


def _block_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(BLOCK, *columns(by)).orderBy(POSITION)


def _apply_cumulative_window(
    df: DataFrame,
    value: Column,
    by: Sequence[str],
    order_by: Order,
    name: str,
    so_far: Callable[[Column], Column],
    per_block: Callable[[Column], Column],
    distinct: bool = False,
) -> DataFrame:
    """Apply the window function `so_far` cumulatively within each group. `per_block` is its aggregate equivalent."""
    block_size = max(get_hot_key_threshold(df.sparkSession), 2)
    state_col = F.col("_carried")

    def accumulate(values: Column, window: WindowSpec) -> Column:
        return so_far(values).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def transform_regular(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumn(name, accumulate(value, window))

    def compute_prefix_scan(numbered_df: DataFrame, row_count: int) -> DataFrame:
        """Accumulate within each block, seeded with the recursively computed aggregate of all preceding blocks."""
        blocks_df = numbered_df.withColumn(BLOCK, block_index(block_size))
        if row_count > block_size:
            block_aggs_df = blocks_df.groupBy(BLOCK, *columns(by)).agg(
                per_block(state_col).alias("_carried")
            )
            prefix_aggs_df = compute_prefix_scan(
                block_aggs_df.withColumnRenamed(BLOCK, POSITION),
                math.ceil(row_count / block_size),
            )
            seeds_df = prefix_aggs_df.select(
                (F.col(POSITION) + 1).alias(BLOCK), *columns(by), state_col
            )
            blocks_df = blocks_df.unionByName(seeds_df, allowMissingColumns=True)
        cumulative_df = _repartition_blocks(
            blocks_df, row_count, block_size
        ).withColumn("_carried", accumulate(state_col, _block_window(by)))
        return cumulative_df.filter(F.col(POSITION).isNotNull())

    def transform_skewed(numbered_df: DataFrame, row_count: int) -> DataFrame:
        result = state_col.cast(numbered_df.select(so_far(value)).schema[0].dataType)
        return (
            compute_prefix_scan(numbered_df.withColumn("_carried", value), row_count)
            .withColumn(name, result)
            .drop("_carried")
        )

    return apply_by_group_size(
        df, by, order_by, transform_regular, transform_skewed, distinct
    )
