from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sparkprep.operators import filters, prepare, sets
from sparkprep.operators.impute import (
    apply_fill_values,
    exact_median,
    impute,
    fit_fill_values,
)
from sparkprep.sources.inline import generate_rows, collect_small_table
from tests.support import assert_rows, collect_rows, collect_values


def test_select_fields_passes_unlisted_columns_through(table):
    df = table(
        [("1", "a", "b", "c")],
        "`Chave cons.` string, x string, `Gestor(a)` string, y string",
    )
    selected = prepare.select_fields(
        df, ["y"], ["x"], {"Chave cons.": "key"}, {"Chave cons.": "int"}
    )
    assert selected.columns == ["y", "key", "Gestor(a)"] and collect_rows(selected) == [
        ("c", 1, "b")
    ]
    assert prepare.select_fields(df, ["y", "x"], keep_others=False).columns == [
        "y",
        "x",
    ]
    with pytest.raises(ValueError, match="no such columns"):
        prepare.select_fields(df, drop=["z"])
    with pytest.raises(ValueError, match="several columns"):
        prepare.select_fields(df, rename={"x": "Y"})


def test_snake_case_columns_rejects_name_collisions(table):
    renamed = prepare.snake_case_columns(
        table([], "`Data de Admissão` date, `a.b` int")
    )
    assert renamed.columns == ["data_de_admissao", "a_b"]
    with pytest.raises(ValueError, match="e_mail"):
        prepare.snake_case_columns(table([], "`E-mail` string, `e mail` string"))


def test_formulas_are_applied_sequentially(table):
    steps = [("n", "n + 1"), ("twice", F.col("n") * 2), ("n", "twice + n")]
    assert_rows(
        prepare.formula(table([(1,), (None,)], "n int"), steps), [(6, 4), (None, None)]
    )


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_column_resolution_is_case_insensitive_and_preserves_case(
    table, configure, case_sensitive
):
    configure({"spark.sql.caseSensitive": case_sensitive})
    df = table([(" a ", "7", None)], "Cargo string, `Admissão` string, Day date")
    cleansed = prepare.cleanse(df, ["CARGO", "day"], case="upper")
    selected = prepare.select_fields(
        cleansed, ["DAY"], rename={"ADMISSÃO": "hired"}, cast={"admissão": "int"}
    )
    assert selected.columns == ["Day", "Cargo", "hired"] and collect_rows(selected) == [
        (None, "A", 7)
    ]
    with pytest.raises(ValueError, match="Admissao"):
        prepare.cleanse(df, ["Admissao"])
    with pytest.raises(ValueError, match="'Cargo' fits several"):
        prepare.cleanse(df.toDF("Cargo", "CARGO", "Day"), ["Cargo"])


def test_blank_to_null_and_cleanse(table):
    df = table(
        [(" a\t", " ", None), ("", "\u00a0", 3)], "`a.b` string, c string, n int"
    )
    assert_rows(prepare.blank_to_null(df), [(" a\t", " ", None), (None, "\u00a0", 3)])
    assert_rows(
        prepare.blank_to_null(df, trim=True), [("a", None, None), (None, "\u00a0", 3)]
    )
    assert_rows(
        prepare.cleanse(df, ["a.b", "n"], case="upper"),
        [("A", " ", 0), ("", "\u00a0", 3)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_enforce_schema_raises_where_safe_cast_returns_null(table, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = table([(" 0101", "1.005"), ("#0101", None)], "code string, price string")
    types = {"code": "int", "price": "decimal(6,2)"}
    assert_rows(
        prepare.safe_cast(df, types, failures="lost"),
        [(101, Decimal("1.01"), 0), (None, None, 1)],
    )
    assert_rows(prepare.enforce_schema(df.limit(1), types), [(101, Decimal("1.01"))])
    with pytest.raises(
        SparkRuntimeException, match="column code cannot hold the value #0101"
    ):
        prepare.enforce_schema(df, types).collect()


def test_filter_outputs_cover_all_input_rows(table):
    matched_df, unmatched_df = filters.filter_rows(
        table([(1,), (2,), (None,)], "n int"), "n != 1"
    )
    assert collect_values(matched_df, "n") == [2] and collect_values(
        unmatched_df, "n"
    ) == [None, 1]


def test_date_filters_cover_whole_days(table):
    timestamps = [
        datetime(2024, 2, 28, 23, 59),
        datetime(2024, 2, 29),
        datetime(2024, 3, 1, 23, 59),
        datetime(2024, 4, 1),
    ]
    df = table(
        enumerate([*timestamps, datetime(2023, 3, 1), None]), "id int, at timestamp_ntz"
    )
    reference_date = date(2024, 3, 1)
    assert collect_values(
        filters.filter_date_range(df, "at", end=reference_date), "id"
    ) == [1, 2]
    assert collect_values(filters.filter_recent(df, "at", 1, reference_date), "id") == [
        1,
        2,
        3,
    ]
    assert collect_values(
        filters.filter_current_month(df, "at", reference_date), "id"
    ) == [2]


def test_filters_distinguish_null_from_empty_string(table):
    df = table(
        [(1, "", "x"), (2, None, "x"), (3, None, None), (4, " ", "x")],
        "id int, `a.b` string, c string",
    )
    assert collect_values(filters.filter_empty(df, ["a.b"]), "id") == [1, 2, 3]
    assert collect_values(filters.drop_null_rows(df, ["a.b", "c"], "any"), "id") == [
        1,
        4,
    ]
    assert collect_values(filters.drop_null_rows(df, ["a.b", "c"], "all"), "id") == [
        1,
        2,
        4,
    ]


def test_sampling_by_key_keeps_whole_groups_regardless_of_partitioning(spark):
    df = generate_rows(
        spark, 6_000, {"key": F.nullif(F.col("row_no") % 2_000, F.lit(0))}
    )
    sampled = filters.sample_rows(df, 0.25, seed=7, key="key")
    assert collect_rows(sampled) == collect_rows(
        filters.sample_rows(df.repartition(7), 0.25, seed=7, key="key")
    )
    assert collect_values(
        sampled.groupBy("key").count().select("count").distinct(), "count"
    ) == [3]
    assert 1_300 < sampled.count() < 1_700
    assert filters.sample_rows(df, 1, seed=7, key="key").count() == 5_997


def test_unions(table):
    narrow = table([(1, "a"), (1, "a")], "n int, s string")
    wide = table([("", 2**40, 1.5)], "s string, n bigint, x double")
    assert_rows(
        sets.union_by_name([narrow, wide], distinct=True),
        [(1, "a", None), (2**40, "", 1.5)],
    )
    unioned = sets.union_by_position(
        {"old": narrow.limit(1), "new": table([(2, "b")], "other int, names string")}
    )
    assert unioned.columns == ["source", "n", "s"]
    assert_rows(unioned, [("old", 1, "a"), ("new", 2, "b")])
    with pytest.raises(ValueError, match="layouts disagree"):
        sets.union_by_position({"narrow": narrow, "swapped": narrow.select("s", "n")})


def test_empty_marker_is_added_only_for_empty_input(table):
    assert_rows(
        sets.with_empty_marker(table([(1,), (2,)], "n int"), "note", "none"),
        [(1, None), (2, None)],
    )
    assert_rows(
        sets.with_empty_marker(table([], "n int"), "note", "none"), [(None, "none")]
    )


def test_collect_small_table_enforces_max_rows(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_small_table(spark.range(4), max_rows=3)


@pytest.mark.parametrize(
    "values, median",
    [
        ([3, 1, 2], 2.0),
        ([1, 2, 2, 9, None], 2.0),
        ([-1, -1, 4, 8], 1.5),
        (range(30), 14.5),
        ([None], None),
    ],
)
def test_exact_median(table, as_if_huge, values, median):
    assert_rows(
        exact_median(table([(value,) for value in values], "`a.b` bigint"), "a.b"),
        [(median,)],
    )


def test_impute_preserves_non_null_values_and_uses_lowest_mode(table):
    rows = [(1, "b", None, None), (2, "a", None, 5), (None, None, None, None)]
    df = table(rows, "mean int, mode string, hopeless int, fixed int")
    imputed = impute(
        df, {"mean": "mean", "mode": "mode", "hopeless": "mode"}, {"fixed": 0}
    )
    assert_rows(
        imputed, [(1.0, "b", None, 0), (2.0, "a", None, 5), (1.5, "a", None, 0)]
    )
    with pytest.raises(ValueError, match="unknown strategies"):
        impute(df, {"mean": "guess"})


def test_approximate_median_is_an_input_value_within_rank_tolerance(spark, table):
    squares = generate_rows(spark, 100_000, {"n": F.col("row_no") * F.col("row_no")})
    fill_values = fit_fill_values(squares, {"n": "approximate_median"})
    original, imputed = collect_values(
        apply_fill_values(table([(None,), (-1,)], "n bigint"), fill_values), "n"
    )
    assert original == -1 and imputed in {rank * rank for rank in range(49_980, 50_020)}
