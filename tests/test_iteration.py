import random

import pytest
from pyspark.sql import functions as F

from sparkprep.audit.roster import resolve_management_chains
from sparkprep.operators.graphs import find_roots, connected_components
from sparkprep.operators.macros import ConvergenceError, batch_macro, iterate
from tests import brute_force
from tests.support import assert_rows, collect_values


def halve(df):
    return df.selectExpr("id div 2 AS id")


def unchanged(previous, current):
    return current.exceptAll(previous).isEmpty()


def test_iterate_stops_on_convergence(spark):
    assert collect_values(
        iterate(spark.range(4), halve, unchanged, max_passes=3), "id"
    ) == [0, 0, 0, 0]


def test_iterate_raises_if_not_converged_within_max_passes(spark):
    with pytest.raises(ConvergenceError):
        iterate(spark.range(4), halve, unchanged, max_passes=2)


def test_batch_macro_handles_more_runs_than_per_plan_limit(spark, monkeypatch):
    monkeypatch.setattr("sparkprep.operators.macros._RUNS_PER_PLAN", 3)
    runs = batch_macro(
        spark.range(10),
        spark.range(7).toDF("label"),
        lambda df, run: df.filter(df.id == run.label),
    )
    assert_rows(runs, [(i, i) for i in range(7)])


def test_batch_macro_tags_each_run(spark, table):
    control = table([("low", 1), ("high", 3), ("none", 0)], "label string, below int")
    runs = batch_macro(
        spark.range(5), control, lambda df, run: df.filter(F.col("id") < run.below)
    )
    assert_rows(runs, [("low", 0), ("high", 0), ("high", 1), ("high", 2)])
    with pytest.raises(ValueError, match="no rows"):
        batch_macro(spark.range(5), control.limit(0), lambda df, _: df)


def test_find_roots_resolves_long_chain_in_few_passes_and_flags_cycles(table):
    chain_edges = [(node, node - 1 if node else None) for node in range(200)]
    cyclic_edges = [
        (1_000, 1_001),
        (1_001, 1_002),
        (1_002, 1_000),
        (1_003, 1_002),
        (1_004, 1_003),
    ]
    roots = find_roots(
        table(chain_edges + cyclic_edges, "id int, boss int"),
        "id",
        "boss",
        max_passes=9,
    )
    assert_rows(
        roots,
        [(node, 0, node, False) for node, _ in chain_edges]
        + [(node, None, None, True) for node, _ in cyclic_edges],
    )


def test_management_chains_ignore_self_references_and_unknown_managers(table, any_size):
    rows = [
        ("Top", "top"),
        ("a", "TOP"),
        ("A", "0 unknown"),
        ("b", "top"),
        ("b", "a"),
        ("lone", ""),
        ("", "a"),
        (None, "a"),
    ]
    rows += [(f"c{i}", "b") for i in range(9)]
    expected = [
        ("top", "top", 0),
        ("a", "top", 1),
        ("b", "top", 2),
        ("lone", "lone", 0),
    ]
    expected += [(f"c{i}", "top", 3) for i in range(9)]
    assert_rows(
        resolve_management_chains(table(rows, "email string, manager_email string")),
        [(*row, False) for row in expected],
    )


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(300)] + [(1_000, 1_000 + i) for i in range(50)]
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(110)
    ]
    expected = brute_force.groups_of({node for edge in edges for node in edge}, edges)
    components = connected_components(
        table([*edges, (None, 5_000)], "a int, b int"), "a", "b", max_passes=15
    )
    members = (
        components.groupBy("group").agg(F.collect_list("node").alias("nodes")).collect()
    )
    assert sorted(sorted(row.nodes) for row in members) == sorted(
        map(sorted, set(expected.values()))
    )
