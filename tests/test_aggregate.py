import math
import statistics

from pyspark.sql import functions as F

from sparkprep.operators import aggregate
from sparkprep.operators.render import render_pages, render_tables
from tests.support import assert_rows, collect_rows, collect_values


def test_counts_are_zero_for_empty_table(table):
    empty_df = table([], "n int")
    assert collect_rows(aggregate.count_records(empty_df)) == [(0,)]
    assert collect_rows(aggregate.count_distinct(empty_df, ["n"])) == [(0,)]
    assert collect_rows(
        aggregate.count_where(empty_df, {"positive": F.col("n") > 0})
    ) == [(0,)]
    assert aggregate.frequency(empty_df, "n").isEmpty()


def test_frequency_and_top_groups_treat_null_as_a_value(table):
    df = table(
        [(key,) for key in ["b", "b", "b", "b", "a", None, "", "c"]], "`the.key` string"
    )
    expected = [
        ("b", 4, 0.5),
        ("a", 1, 0.125),
        ("c", 1, 0.125),
        ("", 1, 0.125),
        (None, 1, 0.125),
    ]
    assert_rows(aggregate.frequency(df, "the.key"), expected)
    top_df = aggregate.top_groups(df, ["the.key"], {"n": F.count("*")}, k=3)
    assert [tuple(row) for row in top_df.collect()] == [("b", 4), (None, 1), ("", 1)]


def test_cross_tab_and_transpose(table):
    sales_df = table(
        [(1, "Saúde", 2), (1, "Saúde", -1), (1, "Lazer", None), (None, "other", 5)],
        "shop int, `a.b` string, n int",
    )
    wide_df = aggregate.cross_tab(
        sales_df, ["shop"], "a.b", F.sum("n"), ["Saúde", "Lazer"]
    )
    assert wide_df.columns == ["shop", "saude", "lazer"]
    assert_rows(wide_df, [(1, 1, None), (None, None, None)])
    long_df = aggregate.transpose(
        wide_df.filter("shop = 1"), ["shop"], ["saude", "lazer"]
    )
    assert_rows(long_df, [(1, "saude", 1), (1, "lazer", None)])


def test_weighted_average_ignores_weights_of_null_values(table):
    rows = [
        ("a", 10, 1),
        ("a", 20, 3),
        ("a", None, 50),
        ("a", 7, None),
        ("zero", 5, 1),
        ("zero", 6, -1),
        ("none", None, 1),
    ]
    averages_df = aggregate.weighted_average(
        table(rows, "key string, v int, w int"), "v", "w", ["key"]
    )
    assert_rows(
        averages_df, [("a", 2, 4, 17.5), ("zero", 2, 0, None), ("none", 0, 0, None)]
    )


def test_products_of_large_integers_do_not_overflow(table):
    df = table([(2_000_000_000, 2_000_000_000)] * 3, "v int, w int")
    assert_rows(aggregate.weighted_average(df, "v", "w"), [(3, 6_000_000_000, 2e9)])


def test_pearson_is_null_when_undefined(table):
    groups = {
        "ordinary": [(1, 2), (2, 1), (3, 7), (None, 100), (100, None)],
        "constant": [(1_000_003, y) for y in range(49)] + [(5, None)],
        "single": [(1, 1)],
        "unrelated": [(-1, 1), (0, 0), (1, 1)],
    }
    df = table(
        [(name, *pair) for name, pairs in groups.items() for pair in pairs],
        "name string, x int, y int",
    )
    expected_corr = statistics.correlation([1, 2, 3], [2, 1, 7])
    expected = [
        ("ordinary", 3, expected_corr),
        ("constant", 49, None),
        ("single", 1, None),
        ("unrelated", 3, 0.0),
    ]
    assert_rows(aggregate.pearson(df, "x", "y", ["name"]), expected)


def test_correlation_matrix_uses_pairwise_complete_observations(table):
    df = table([(1, 2, None), (2, 4, 9), (3, 6, 8)], "b int, a int, c int")
    assert_rows(
        aggregate.correlation_matrix(df, df.columns),
        [("a", "b", 3, 1.0), ("a", "c", 2, -1.0), ("b", "c", 2, -1.0)],
    )


def test_price_index_at_two_grouping_levels(table):
    df = table(
        [("x", 1.0, 10, 2.0, 5), ("y", 4.0, 5, 4.0, 10)],
        "kind string, p0 double, q0 int, p1 double, q1 int",
    )
    overall_row = (None, 2, 40 / 30, 50 / 45, math.sqrt(40 / 30 * 50 / 45))
    assert_rows(
        aggregate.price_index(df, [["kind"], []]),
        [("x", 1, 2.0, 2.0, 2.0), ("y", 1, 1.0, 1.0, 1.0), overall_row],
    )


def test_rendered_tables_are_ordered_escaped_and_complete(table, any_size):
    rows = [("long", i, "x") for i in range(11)] + [
        (None, 1, '<b> & "\n'),
        (None, 2, None),
    ]
    df = table(rows, "key string, no int, `a<b` string")
    header = "<table><tr><th>no</th><th>a&lt;b</th></tr>"
    long_html = (
        header
        + "".join(f"<tr><td>{i}</td><td>x</td></tr>" for i in reversed(range(11)))
        + "</table>"
    )
    escaped_html = (
        header
        + '<tr><td>2</td><td></td></tr><tr><td>1</td><td>&lt;b&gt; &amp; "\n</td></tr></table>'
    )
    assert_rows(
        render_tables(df, ["key"], ["no", "a<b"], [-F.col("no")]),
        [("long", 1, 11, long_html), (None, 1, 2, escaped_html)],
    )


def test_splits_only_oversized_tables_into_parts(spark):
    df = spark.range(2_505).withColumn("key", F.col("id") < 2_500)
    parts_df = render_tables(df, ["key"], ["id"], ["id"], max_bytes=30_000).select(
        "key", "part_no", "rows"
    )
    assert_rows(parts_df, [(True, 1, 2_000), (True, 2, 500), (False, 1, 5)])


def test_pagination_fills_pages_in_order_and_keeps_all_rows(table, any_size):
    df = table([("busy", i // 2) for i in range(7)] + [(None, 9)], "key string, no int")

    def to_html(*values):
        return (
            "<table><tr><th>no</th></tr>"
            + "".join(f"<tr><td>{value}</td></tr>" for value in values)
            + "</table>"
        )

    expected = [
        ("busy", 1, 3, 3, to_html(0, 0, 1)),
        ("busy", 2, 3, 3, to_html(1, 2, 2)),
        ("busy", 3, 3, 1, to_html(3)),
    ]
    assert_rows(
        render_pages(df, ["key"], ["no"], ["no"], 3),
        [*expected, (None, 1, 1, 1, to_html(9))],
    )


def test_hot_key_pages_are_rendered_by_multiple_tasks(spark, as_if_huge):
    pages_df = render_pages(
        spark.range(200).withColumn("key", F.col("id") < 200),
        ["key"],
        ["id"],
        ["id"],
        5,
    )
    assert (
        len(
            set(
                collect_values(
                    pages_df.withColumn("task", F.spark_partition_id()), "task"
                )
            )
        )
        == 4
    )
