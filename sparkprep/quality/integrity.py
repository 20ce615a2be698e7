"""Cross-table integrity checks. Both sides are aggregated to one row per key first, so hot keys cannot skew the join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.operators.aggregate import count_records, summarize
from sparkprep.operators.filters import drop_null_rows
from sparkprep.operators.sets import distinct_rows


def check_references(
    child: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    parent_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return orphaned child keys with their `child_rows` counts. Keys containing a null are skipped."""
    distinct_parent_keys = distinct_rows(parent, parent_keys or keys).toDF(*keys)
    return count_records(drop_null_rows(child, keys), keys, "child_rows").join(
        distinct_parent_keys, list(keys), "left_anti"
    )


def check_join_cardinality(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return a one-row summary of how an inner join would drop or duplicate rows of `df`, without running that join.

    Unmatched rows and rows with multiple matches are counted separately so that they cannot cancel out.
    """
    lookup_counts = count_records(lookup, lookup_keys or keys).toDF(*keys, "_partners")
    joined = count_records(df, keys, "_rows").join(lookup_counts, list(keys), "left")
    row_count = F.col("_rows")
    match_count = F.coalesce("_partners", F.lit(0))

    def sum_or_zero(expr: Column) -> Column:
        return F.coalesce(F.sum(expr), F.lit(0))

    measures = {
        "total_rows": sum_or_zero(row_count),
        "unmatched_rows": sum_or_zero(F.when(match_count == 0, row_count)),
        "single_rows": sum_or_zero(F.when(match_count == 1, row_count)),
        "multiple_rows": sum_or_zero(F.when(match_count > 1, row_count)),
        "joined_rows": sum_or_zero(row_count * match_count),
    }
    return summarize(joined, [], measures).withColumn(
        "passed", F.col("single_rows") == F.col("total_rows")
    )
