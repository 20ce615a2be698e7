"""Compare each built-in query with its reference SQL, or a brute-force implementation if SQL cannot express it."""

import importlib
import math
import pkgutil
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparkprep import queries
from sparkprep.audit import names
from sparkprep.operators.filters import filter_rows
from sparkprep.operators.learned_matching import generate_candidate_pairs
from sparkprep.queries import matching, parsing, preparation, validation
from sparkprep.queries.tables import WITH_AUDIT_LAYERS, load
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    get_physical_plan,
    collect_rows,
    run_sql,
    table_rows,
)

MODULES = [
    importlib.import_module(f"{queries.__name__}.{info.name}")
    for info in pkgutil.iter_modules(queries.__path__)
]
SQL_PARITY_CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.fixture
def folder():
    return data_dir("sf0.01")


def looked_up(folder):
    return Counter(
        row["subject_name"].upper()
        for row in table_rows(folder, "access_log")
        if row["subject_name"]
    )


def senior_names(folder):
    senior_rows = (
        row
        for row in table_rows(folder, "roster")
        if (row["title"] or "").upper().startswith(("DIR", "MEMBRO", "PRES"))
    )
    return {row["full_name"].upper() for row in senior_rows if row["full_name"]}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", SQL_PARITY_CASES)
def test_query_matches_reference_sql(spark, query, sql, tables):
    folder = data_dir(tables)
    result = query(spark, folder)
    assert_matches_sql(result, sql, folder)
    plan = get_physical_plan(result)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


def test_fuzzy_match(spark, folder):
    lookup_counts = looked_up(folder)
    pairs = brute_force.pairs_within_distance(lookup_counts, senior_names(folder), 2)
    assert_rows(
        matching.fuzzy_match(spark, folder),
        [(*pair, lookup_counts[pair[0]]) for pair in pairs],
    )


def test_phonetic_match(spark, folder):
    senior_keys = {name: brute_force.sound_key(name) for name in senior_names(folder)}
    phonetic_lookups = (
        (name, brute_force.sound_key(name), count)
        for name, count in looked_up(folder).items()
    )
    expected = [
        (name, senior, key, count)
        for name, key, count in phonetic_lookups
        for senior in senior_keys
        if key and key == senior_keys[senior]
    ]
    assert_rows(matching.phonetic_match(spark, folder), expected)


def test_learned_name_match_finds_misspelled_names(spark, folder):
    matches = {
        (row.subject_name, row.full_name)
        for row in matching.learned_name_match(spark, folder).collect()
    }
    typos = {
        (name, senior)
        for name, senior, _ in brute_force.pairs_within_distance(
            looked_up(folder), senior_names(folder), 2
        )
    }
    assert len(matches & typos) >= 0.95 * len(typos) and len(matches) <= 1.2 * len(
        typos
    )


def test_saved_name_model_rejects_similar_non_matches_on_holdout_set(spark, schema):
    log, roster = (
        load(spark, data_dir("sf0.1"), name) for name in ("name_searches", "roster")
    )
    train_df, holdout_df = filter_rows(roster, F.crc32(F.upper("full_name")) % 2 == 0)
    names.match_names_by_model(log, train_df, f"{schema}.model")
    matches = set(
        collect_rows(
            names.match_names_by_model(
                log.drop("subject_id"), holdout_df, f"{schema}.model"
            ).select(*names.NAME_PAIR_COLUMNS)
        )
    )

    candidates = generate_candidate_pairs(
        names.count_lookups_by_name(log),
        names.get_senior_names(holdout_df),
        *names.NAME_PAIR_COLUMNS,
    )
    confusion_matrix = Counter(
        (row.same, row[:2] in matches)
        for row in names.label_candidate_pairs(candidates, log, holdout_df).collect()
    )
    assert confusion_matrix[False, False] > max(500, 9 * confusion_matrix[False, True])
    assert confusion_matrix[True, True] > 19 * max(
        confusion_matrix[True, False], confusion_matrix[False, True]
    )


def test_iterate_match_groups(spark):
    lookup_counts = looked_up(data_dir("sf0.001"))
    groups = brute_force.groups_of(
        lookup_counts,
        brute_force.pairs_within_distance(lookup_counts, lookup_counts, 1),
    )
    expected = [
        (name, min(group), len(group), lookup_counts[name])
        for name, group in groups.items()
    ]
    assert_rows(matching.iterate_match_groups(spark, data_dir("sf0.001")), expected)


def test_xml_parse(spark, folder):
    expected = [
        (
            row["session_id"],
            position,
            grant.text,
            int(grant.get("level")) if grant.get("level") else None,
        )
        for row in table_rows(folder, "terminal_sessions")
        if (root := brute_force.xml_root(row["grants_xml"])) is not None
        for position, grant in enumerate(root.findall("grant"), 1)
    ]
    assert_rows(parsing.xml_parse(spark, folder), expected)


def test_profile_approximate(spark, folder):
    counts = "count(*), count(DISTINCT actor), count(DISTINCT subject_id), count(DISTINCT lookup_key)"
    month = "date_trunc('month', lookup_date)::DATE"
    _, exact_rows = run_sql(
        f"{WITH_AUDIT_LAYERS} SELECT {month}, {counts} FROM silver GROUP BY 1 ORDER BY 1",
        folder,
    )
    for estimated, exact in zip(
        collect_rows(validation.profile_approximate(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2] and estimated[2:] == pytest.approx(
            exact[2:], rel=0.03
        )


def test_sample_rows(spark, folder):
    sampled = collect_rows(preparation.sample_rows(spark, folder))
    assert sampled == collect_rows(preparation.sample_rows(spark, folder))
    sampled_per_month = Counter(started_at.month for *_, started_at in sampled)
    for month, session_count in Counter(
        row["started_at"].month for row in table_rows(folder, "terminal_sessions")
    ).items():
        assert (
            abs(sampled_per_month[month] - session_count / 10)
            <= 1.5 * math.sqrt(session_count) + 1
        )


def test_impute_fit_apply(spark, folder):
    sessions = table_rows(folder, "terminal_sessions")
    cutoff = datetime(2024, 3, 1)
    imputed = {
        row.session_id: row
        for row in preparation.impute_fit_apply(spark, folder).collect()
    }
    holdout = [row for row in sessions if row["started_at"] >= cutoff]
    assert set(imputed) == {row["session_id"] for row in holdout}
    for column, flag in (
        ("duration_s", "duration_missing"),
        ("bytes_sent", "bytes_missing"),
    ):
        train_values = sorted(
            row[column]
            for row in sessions
            if row["started_at"] < cutoff and row[column] is not None
        )
        (fill_value,) = {row[column] for row in imputed.values() if row[flag]}
        assert (
            fill_value
            in train_values[len(train_values) // 2 - 2 : len(train_values) // 2 + 2]
        )
        assert all(
            imputed[row["session_id"]][column]
            == (fill_value if row[column] is None else row[column])
            for row in holdout
        )
