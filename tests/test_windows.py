"""Window operators must match Spark's native window functions, whether or not groups are split into blocks."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkprep.operators import ordering, windows
from sparkprep.operators.ordering import sort_key
from tests.support import assert_rows, get_physical_plan, collect_rows, collect_values

GROUPINGS = [[], ["key"]]


@pytest.fixture
def df(table):
    rng = random.Random(1)
    keys = ["hot"] * 31 + [None] * 14 + ["a", "a", "a", "", "b"]
    # Include a run of nulls longer than a block, since values must carry across all-null blocks too.
    values = [
        None if 5 < i < 22 or rng.random() < 0.4 else rng.randint(-9, 99)
        for i in range(len(keys))
    ]
    rows = [
        (i, key, i // 3 or None, value)
        for i, (key, value) in enumerate(zip(keys, values))
    ]
    rng.shuffle(rows)
    return table(rows, "no int, key string, day int, value int")


def window_order():
    return [sort_key("day", descending=True, nulls_last=True), "no"]


def plain(partition_cols):
    return Window.partitionBy(*partition_cols).orderBy(*window_order())


@pytest.mark.parametrize("by", GROUPINGS)
def test_multi_row_formula(df, any_size, by):
    def build_formulas(window):
        return {
            "far_back": F.lag("no", 6).over(window),
            "next": F.lead("value").over(window),
            "moving": F.sum("value").over(window.rowsBetween(-2, 1)),
        }

    result_df = windows.multi_row_formula(
        df.union(df),
        by,
        window_order(),
        build_formulas,
        before=6,
        after=1,
        distinct=True,
    )
    assert collect_rows(result_df) == collect_rows(
        df.withColumns(build_formulas(plain(by)))
    )


@pytest.mark.parametrize("by", GROUPINGS)
def test_running_total(df, any_size, by):
    expected_df = df.withColumn(
        "total", F.sum(F.coalesce("value", F.lit(0))).over(plain(by))
    )
    result_df = windows.running_total(df, "value", by, window_order(), "total")
    assert result_df.dtypes == expected_df.dtypes and collect_rows(
        result_df
    ) == collect_rows(expected_df)
    assert "SinglePartition" not in get_physical_plan(result_df)


def test_running_total_accumulates_ties_row_by_row_as_exact_decimals(table, any_size):
    amounts_df = table([("k", Decimal("0.01"))] * 9, "key string, amount decimal(5,2)")
    totals_df = windows.running_total(amounts_df, "amount", ["key"], ["amount"])
    assert dict(totals_df.dtypes)["running_total"] == "decimal(22,2)"
    assert collect_values(totals_df, "running_total") == [
        Decimal(i) / 100 for i in range(1, 10)
    ]


@pytest.mark.parametrize("by", GROUPINGS)
def test_fill_down(df, any_size, by):
    expected_df = df.withColumn(
        "known", F.last("value", ignorenulls=True).over(plain(by))
    )
    assert collect_rows(
        windows.fill_down(df, "value", by, window_order(), "known")
    ) == collect_rows(expected_df)


def test_unskewed_groups_need_one_shuffle_even_with_deduplication(df):
    filled_df = windows.fill_down(
        df.union(df), "value", ["key"], window_order(), "known", distinct=True
    )
    assert (
        get_physical_plan(filled_df).count("hashpartitioning") == 1
        and filled_df.count() == 50
    )


@pytest.mark.parametrize("by, n", [([], 7), ([], 60), (["key"], 1), (["key"], 20)])
def test_tile(df, as_if_huge, by, n):
    assert collect_rows(windows.tile(df, n, by, window_order())) == collect_rows(
        df.withColumn("tile_no", F.ntile(n).over(plain(by)))
    )


def test_union_of_unique_and_duplicates_equals_input(df, any_size):
    input_df = df.union(df)
    unique_df = windows.unique(input_df, ["key"], ["no"])
    duplicates_df = windows.get_duplicates(input_df, ["key"], ["no"])
    assert collect_values(unique_df, "no") == [0, 31, 45, 48, 49]
    assert collect_rows(unique_df.union(duplicates_df)) == collect_rows(input_df)
    assert "Partial" in get_physical_plan(unique_df)
    assert windows.unique(input_df, ["key"]).count() == 5


def test_record_ids_do_not_depend_on_partitioning(df, as_if_huge):
    expected_df = df.select((F.row_number().over(plain([])) + 99).cast("bigint"), "*")
    for partitioned_df in (df.coalesce(1), df.repartition(7, "value")):
        assert collect_rows(
            ordering.record_id(partitioned_df, window_order(), start=100)
        ) == collect_rows(expected_df)
    assert len(set(collect_values(ordering.record_id(df), "record_id"))) == 50


def test_duplicate_rows_get_consecutive_ids_across_partitions(
    spark, as_if_huge, tmp_path
):
    duplicates_df = spark.range(400, numPartitions=8).select(
        (F.col("id") * 0).alias("n")
    )
    ordering.write_sorted(duplicates_df, str(tmp_path / "out"), ["n"])
    assert len(list((tmp_path / "out").glob("*.parquet"))) > 2
    assert collect_values(
        ordering.read_sorted(spark, str(tmp_path / "out"), "place"), "place"
    ) == list(range(1, 401))


def test_write_sorted_file_names_follow_sort_order(df, as_if_huge, tmp_path):
    ordering.write_sorted(df, str(tmp_path / "out"), window_order())
    files = sorted((tmp_path / "out").glob("*.parquet"))
    row_ids = [
        row_id for path in files for row_id in pq.read_table(path)["no"].to_pylist()
    ]
    assert len(files) > 1 and row_ids == [
        row.no for row in df.orderBy(*window_order()).collect()
    ]
    assert [
        row.no for row in ordering.first_n(df, 3, window_order()).collect()
    ] == row_ids[:3]


def test_empty_input_returns_no_rows(df):
    empty_df = df.limit(0)
    assert_rows(ordering.record_id(empty_df, window_order()), [])
    assert_rows(windows.running_total(empty_df, "value", [], window_order()), [])
    assert_rows(windows.tile(empty_df, 3, [], window_order()), [])
