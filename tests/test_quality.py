from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkprep.plans.baseline import compare_with_baseline, validate_against_baseline
from sparkprep.quality import integrity, reconcile, rules
from sparkprep.quality.profile import profile, profile_approximate
from sparkprep.sinks.tables import write_table
from tests.samples import write_files, make_workbook
from tests.support import assert_rows, collect_rows

ORDERS_SCHEMA = "id bigint, `unit.price` decimal(8,2), weight double, note string"
ORDER_ROWS = [
    (1, Decimal("1.50"), 0.25, "a"),
    (2, Decimal("2.50"), 0.5, None),
    (3, None, 0.75, ""),
]


@pytest.fixture
def orders(table):
    return table(ORDER_ROWS, ORDERS_SCHEMA)


def get_failed_checks(results):
    return {
        row.check_name: row.difference for row in results.collect() if not row.passed
    }


def test_reconcile_ignores_column_order(orders):
    results, findings = reconcile.reconcile(
        orders, orders.select("note", "weight", "`unit.price`", "id"), ["id"]
    )
    assert (
        results.count() == 7 and not get_failed_checks(results) and findings.isEmpty()
    )


MISMATCH_CASES = {
    "doubled": (
        lambda df: df.union(df),
        {"row_count": 3, "null_counts": 2, "numeric_aggregations": 3},
    ),
    "renamed": (lambda df: df.withColumnRenamed("note", "Note"), {"schema": 2}),
    "retyped": (
        lambda df: df.withColumn("id", F.col("id").cast("int")),
        {"data_types": 1},
    ),
    "blank lost": (lambda df: df.replace("", None), {"null_counts": 1}),
    "shifted": (
        lambda df: df.withColumn("weight", F.col("weight") + 1e-5),
        {"numeric_aggregations": 1},
    ),
    "within tolerance": (
        lambda df: df.withColumn("weight", F.col("weight") + 1e-7),
        {},
    ),
    "rekeyed": (
        lambda df: df.replace(2, 4, ["id"]),
        {"numeric_aggregations": 1, "row_diff": 2},
    ),
    "emptied": (
        lambda df: df.limit(0),
        {"row_count": -3, "null_counts": 2, "numeric_aggregations": 3, "row_diff": 3},
    ),
}


@pytest.mark.parametrize("fault", MISMATCH_CASES)
def test_injected_fault_fails_only_expected_checks(orders, fault):
    inject_fault, expected = MISMATCH_CASES[fault]
    results, findings = reconcile.reconcile(orders, inject_fault(orders), ["id"])
    assert get_failed_checks(results) == (
        expected and expected | {"overall": len(expected)}
    )
    assert {row.check_name for row in findings.collect()} == set(expected)


def test_reconcile_reports_columns_and_values_and_skips_row_diff_without_key(orders):
    results, findings = reconcile.reconcile(
        orders, orders.drop("id").fillna("x"), ["id"]
    )
    assert "row_diff" not in {row.check_name for row in results.collect()}
    assert_rows(
        findings,
        [
            ("schema", "id", "bigint", None, 1),
            ("null_counts", "note", "nulls=1", "nulls=0", 1),
        ],
    )


def test_large_sums_are_compared_exactly(table):
    old, new = (
        table([(2**63 - 1,), (2**63 - 1,), (2**63 - n,), (None,)], "n bigint")
        for n in (2, 3)
    )
    results = reconcile.compare_numeric(old, new).select("statistic", "passed")
    assert_rows(
        results, [("sum", False), ("avg", False), ("min", False), ("max", True)]
    )


def test_null_statistics_match_only_null(table):
    null_df, zero_df, large_value_df = (
        table([(value,)], "n double") for value in (None, 0.0, 1e300)
    )
    for other_df, passed in ((null_df, True), (zero_df, False)):
        assert {
            row.passed for row in reconcile.compare_numeric(null_df, other_df).collect()
        } == {passed}
    assert {
        row.passed
        for row in reconcile.compare_numeric(large_value_df, large_value_df).collect()
    } == {True}
    assert reconcile.compare_numeric(null_df, table([], "n string")).isEmpty()


def test_compare_keys_never_matches_nulls_and_ignores_duplicate_matches(table):
    old, new = (
        table([(key,) for key in keys], "id int")
        for keys in ([1, 1, 2, 2, None, None], [1, 3, None])
    )
    expected = [
        ("only_expected", 2, 2),
        ("only_expected", None, 2),
        ("only_actual", 3, 1),
        ("only_actual", None, 1),
    ]
    assert_rows(reconcile.compare_keys(old, new, ["id"]), expected)


def test_compare_values_detects_drift_missed_by_aggregates(table):
    old = table(
        [
            (1, "é", 7),
            (1, "é", 7),
            (2, None, 1),
            (3, "x", 2),
            (3, None, 2),
            (4, "gone", 0),
        ],
        "id int, s string, n int",
    )
    new = table(
        [(1, "e", 7), (2, "", 2), (3, "x", 1), (None, "keyless", 0)],
        "id int, s string, n bigint",
    )
    only_expected = [
        (1, "s", "é", 2),
        (2, "s", None, 1),
        (2, "n", "1", 1),
        (3, "n", "2", 2),
        (3, "s", None, 1),
    ]
    only_actual = [
        (1, "s", "e", 1),
        (2, "s", "", 1),
        (2, "n", "2", 1),
        (3, "n", "1", 1),
    ]
    diff_df = reconcile.compare_values(old, new, ["id"])
    assert_rows(diff_df.filter("side = 'only_expected'").drop("side"), only_expected)
    assert_rows(diff_df.filter("side = 'only_actual'").drop("side"), only_actual)


def test_compare_values_detects_changes_between_min_and_max_for_duplicate_key(table):
    old, new = (
        table([(1, value) for value in values], "id int, s string")
        for values in ("abz", "acz")
    )
    expected = [(1, "s", "b", "only_expected", 1), (1, "s", "c", "only_actual", 1)]
    assert_rows(reconcile.compare_values(old, new, ["id"]), expected)


def test_baseline_supports_workbook_csv_and_table_sources(orders, schema, tmp_path):
    rows = [
        ["Key", "unit.price", "weight", "note"],
        [1, 1.5, 0.25, "a"],
        [2, 2.5, 0.5, None],
        [3, None, 0.75, None],
    ]
    text = "".join(",".join(str(value or "") for value in row) + "\r\n" for row in rows)
    write_files(
        tmp_path,
        {
            "old.XLSX": make_workbook({"Out": rows}),
            "old.csv": text,
            "cut.csv": text + "4,1\r\n",
        },
    )
    write_table(orders, f"{schema}.old")
    for baseline in (f"{tmp_path}/old.XLSX", f"{tmp_path}/old.csv", f"{schema}.old"):
        results, _ = compare_with_baseline(
            orders, baseline, ["id"], sheet="Out", rename={"Key": "id"}
        )
        assert results.count() == 7 and not get_failed_checks(results)
    with pytest.raises(ValueError, match="cannot be read in full"):
        compare_with_baseline(orders, f"{tmp_path}/cut.csv")
    with pytest.raises(rules.QualityError, match="row_count"):
        validate_against_baseline(orders.limit(1), f"{schema}.old")


def test_all_rules_are_evaluated_and_only_blocking_failures_raise(table, caplog):
    df = table(
        [(1, "a/b", "A/B"), (1, None, None), (None, "c", None), (9, "d", "D")],
        "id int, `a.b` string, loud string",
    )
    results = rules.check_rules(
        df,
        [
            rules.check_not_null("at_threshold", "id", max_share=0.25),
            rules.check_not_null("beyond_threshold", "id", max_share=0.24),
            rules.check_range("range", "id", 0, 1, blocking=False),
            rules.check_format("format", "a.b", "-"),
            rules.check_derived("derived", "loud", F.upper("`a.b`")),
            rules.check_unique("unique", ["id"]),
            rules.check_condition("has_rows", F.count("*") > 0),
        ],
    )
    violations = dict(results.select("check_name", "violations").collect())
    assert violations == dict(
        at_threshold=1,
        beyond_threshold=1,
        range=1,
        format=0,
        derived=1,
        unique=2,
        has_rows=0,
    )
    with pytest.raises(rules.QualityError) as exc_info:
        rules.enforce(results)
    assert (
        exc_info.value.failed == ["beyond_threshold", "derived", "unique"]
        and "'range'" in caplog.text
    )
    rules.enforce(results, stop=False)


def test_orphans_are_counted_per_key(table):
    child = table([(key,) for key in ["a", "A", "A", "", None]], "`the.key` string")
    parent = table([("a",), ("a",), (None,)], "id string")
    assert_rows(
        integrity.check_references(child, parent, ["the.key"], ["id"]),
        [("A", 2), ("", 1)],
    )


def test_join_cardinality_fails_when_dropped_and_duplicated_rows_cancel_out(table):
    df, lookup = (
        table([(key,) for key in keys], "key string")
        for keys in (["one", "two", None], ["one", "two", "two", None])
    )
    assert collect_rows(integrity.check_join_cardinality(df, lookup, ["key"])) == [
        (3, 1, 1, 1, 3, False)
    ]
    assert collect_rows(
        integrity.check_join_cardinality(df.limit(0), lookup, ["key"])
    ) == [(0, 0, 0, 0, 0, True)]


def test_profile_computes_min_and_max_in_native_column_type(table):
    timestamp = datetime(2024, 3, 1, 1, 2, 3, 900_000)
    df = table(
        [(9, "", timestamp, None), (10, "b", None, None), (10, "B", timestamp, None)],
        "n int, `a.b` string, at timestamp_ntz, x int",
    )
    expected = [
        ("n", 3, 0, 0, 2, "9", "10"),
        ("a.b", 3, 0, 1, 3, "", "b"),
        ("at", 3, 1, 0, 1, "2024-03-01 01:02:03", "2024-03-01 01:02:03"),
        ("x", 3, 3, 0, 0, None, None),
    ]
    assert_rows(profile(df), expected)


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "string(id) AS many", "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN 'x' END AS few"
    )
    original, duplicated = (
        profile_approximate(input_df, [], {"many": "many", "few": "few"}).first()
        for input_df in (df, df.union(df))
    )
    assert (
        original.row_count == 300_000
        and original.few == 2
        and abs(original.many - 300_000) < 9_000
    )
    assert duplicated[1:] == original[1:]
