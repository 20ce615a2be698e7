import pytest
from pyspark.sql import functions as F

from sparkprep.operators import joins
from sparkprep.operators.skew import (
    BROADCAST_BYTES_SETTING,
    GROUP_ROWS_SETTING,
    fits_broadcast,
    skew_safe_join,
)
from tests.support import assert_rows, get_physical_plan, collect_rows, collect_values

LEFT_ROWS = [
    (i, key)
    for i, key in enumerate(["hot"] * 12 + [None] * 9 + ["a", "a", "b", "", "lost"])
]
RIGHT_ROWS = [
    ("hot", 1),
    ("hot", 2),
    ("a", 3),
    ("", 4),
    (None, 5),
    ("unused", 6),
    ("unused", 6),
]


@pytest.fixture
def left(table):
    return table(LEFT_ROWS, "no int, key string")


@pytest.fixture
def right(table):
    return table(RIGHT_ROWS, "key string, no int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_standard_join(left, right, any_size, how):
    lookup = right.withColumnRenamed("no", "value")
    assert collect_rows(skew_safe_join(left, lookup, ["key"], how)) == collect_rows(
        left.join(lookup, ["key"], how)
    )


def test_skew_safe_join_distributes_duplicate_hot_key_rows(
    spark, table, as_if_huge, configure
):
    configure({GROUP_ROWS_SETTING: "1000", "spark.sql.shuffle.partitions": "16"})
    duplicates_df = spark.range(64_000, numPartitions=32).select(
        F.when(F.col("id") >= 0, "hot").alias("key")
    )
    joined = skew_safe_join(
        duplicates_df, table([("hot", 1)], "key string, value int"), ["key"]
    )
    partition_sizes = collect_values(
        joined.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) <= 16_000


def test_skew_safe_join_distributes_hot_key_from_single_partition(
    spark, table, as_if_huge, configure
):
    configure({GROUP_ROWS_SETTING: "1000", "spark.sql.shuffle.partitions": "16"})
    skewed_df = (
        spark.range(64_000)
        .withColumn("key", F.when(F.col("id") >= 0, "hot"))
        .repartition("key")
    )
    joined = skew_safe_join(
        skewed_df, table([("hot", 1)], "key string, value int"), ["key"]
    )
    assert (
        max(collect_values(joined.groupBy(F.spark_partition_id()).count(), "count"))
        <= 16_000
    )


def test_lookup_is_broadcast_only_below_size_threshold(left, table, configure):
    configure(
        {BROADCAST_BYTES_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    small_df, large_df = (
        table([("a", ["x" * size])], "key string, texts array<string>")
        for size in (10, 1_000)
    )
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_safe_join(left, small_df, ["key"])
    )
    assert "Broadcast" not in get_physical_plan(skew_safe_join(left, large_df, ["key"]))


def test_nested_values_count_toward_broadcast_threshold(table, configure):
    configure({BROADCAST_BYTES_SETTING: "1000"})
    schema_ddl = "ring array<struct<x: double, y: double>>, about struct<text: string>"
    assert fits_broadcast(table([([(0.0, 0.0)] * 3, ("x",)), (None, None)], schema_ddl))
    assert not fits_broadcast(table([([(0.0, 0.0)] * 50, None)], schema_ddl))
    assert not fits_broadcast(table([(None, ("x" * 1_000,))], schema_ddl))


def test_skew_safe_join_rejects_outer_join_incompatible_with_salting(left, right):
    with pytest.raises(ValueError, match="join_split"):
        skew_safe_join(left, right, ["key"], "full")


def test_join_split_and_join_tagged_account_for_every_row(left, right, any_size):
    outputs = joins.join_split(left, right, "key", "key")
    pairs = [
        (*a, *b)
        for a in LEFT_ROWS
        for b in RIGHT_ROWS
        if a[1] is not None and a[1] == b[0]
    ]
    left_only = [row for row in LEFT_ROWS if row[1] in (None, "lost", "b")]
    assert outputs.matched.columns == ["no", "key", "right_key", "right_no"]
    assert_rows(outputs.matched, pairs)
    assert_rows(outputs.left_only, left_only)
    assert_rows(outputs.right_only, RIGHT_ROWS[4:])
    tagged = [("matched", *pair) for pair in pairs] + [
        ("left_only", *row, None, None) for row in left_only
    ]
    assert_rows(
        joins.join_tagged(left, right, "key", "key"),
        tagged + [("right_only", None, None, *r) for r in RIGHT_ROWS[4:]],
    )


def test_join_normalized_preserves_original_values(table):
    names = table([("joão",), ("JOAO",)], "`a.b` string")
    assert_rows(
        joins.join_normalized(names, table([("João",)], "c string"), "a.b", "c"),
        [("joão", "João")],
    )


def test_join_lookup_supports_self_join(table):
    staff = table([(1, None), (2, 1)], "id int, boss int")
    assert_rows(
        joins.join_lookup(staff, staff, "boss", "id"),
        [(1, None, None, None), (2, 1, 1, None)],
    )


def test_join_multiple_keeps_keys_from_all_inputs(table):
    inputs = [
        table([(key, 1) for key in keys], f"key string, {name} int")
        for name, keys in dict(x="ab", y="bc", z="c").items()
    ]
    assert_rows(
        joins.join_multiple(inputs, ["key"]),
        [("a", 1, None, None), ("b", 1, 1, None), ("c", None, 1, 1)],
    )


def test_append_fields_uses_join_only_for_large_source(spark, table, configure):
    target = table([(1,), (2,)], "n int")
    source = table([("a", None), ("a", None)], "s string, n int")
    appended = joins.append_fields(target, source)
    assert appended.columns == [
        "n",
        "s",
        "right_n",
    ] and "Join" not in get_physical_plan(appended)
    assert_rows(appended, [(n, "a", None) for n in (1, 1, 2, 2)])
    assert joins.append_fields(target, source.limit(0)).isEmpty()
    assert joins.append_fields(target, spark.range(20_000)).count() == 40_000
    configure({BROADCAST_BYTES_SETTING: "-1"})
    no_broadcast_df = joins.append_fields(target, source)
    assert no_broadcast_df.columns == appended.columns and collect_rows(
        no_broadcast_df
    ) == collect_rows(appended)
    assert "Cartesian" not in get_physical_plan(
        no_broadcast_df
    ) and "NestedLoop" not in get_physical_plan(no_broadcast_df)


def test_find_replace_replaces_whole_values_once(table, any_size):
    df = table([("a",), ("b",), ("c",), ("aa",), (None,)], "`the.value` string")
    lookup = table([("a", "b"), ("b", "z"), ("c", None)], "old string, new string")
    replaced = joins.find_replace(
        df, "the.value", lookup, "old", "new", flag="replaced"
    )
    assert_rows(
        replaced, [("b", True), ("z", True), ("c", False), ("aa", False), (None, False)]
    )
    with pytest.raises(ValueError, match="more than once"):
        joins.find_replace(df, "the.value", lookup.union(lookup), "old", "new")
