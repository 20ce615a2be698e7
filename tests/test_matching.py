"""Tests for fuzzy, phonetic and model-based name matching. All names are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from sparkprep.audit.names import match_names_by_model
from sparkprep.operators import matching
from sparkprep.operators.learned_matching import fit_name_model
from tests import brute_force
from tests.samples import make_access_log, make_roster
from tests.support import assert_rows


def with_typos(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "A", "Z", "É", " "])
            + text[pos + rng.randrange(2) :]
        )
    return text


def make_names_table(table, names, col="name"):
    return table([(name,) for name in names], f"`{col}` string")


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_fuzzy_match_finds_all_pairs_within_edit_distance(table, limit):
    rng = random.Random(limit)
    right = ["", "A", "AB", "😀B", "ANA LIMA", "ANA LIMA", "JOÃO REIS", "X" * 300]
    left = [
        "B",
        "ABC",
        "😁B",
        *right,
        *(with_typos(rng, name, count) for name in right for count in (1, 2, 3, 4)),
    ]
    matches = matching.fuzzy_match(
        make_names_table(table, [*left, None], "a.b"),
        make_names_table(table, [*right, None], "a.b"),
        "a.b",
        "a.b",
        limit,
    )
    assert matches.columns == ["a.b", "right_a.b", "distance"]
    assert_rows(matches, brute_force.pairs_within_distance(left, right, limit))


def test_fuzzy_match_splits_oversized_buckets_without_losing_pairs(
    table, monkeypatch, any_size
):
    monkeypatch.setattr(matching, "BUCKET_TEXTS", 6)
    rng = random.Random(5)
    right = [
        "MARIA " + "".join(letters) for letters in itertools.product("AB", repeat=5)
    ]
    left = sorted(
        {with_typos(rng, rng.choice(right), rng.randrange(4)) for _ in range(120)}
    )
    matches = matching.fuzzy_match(
        make_names_table(table, left), make_names_table(table, right), "name", "name", 2
    )
    assert_rows(matches, brute_force.pairs_within_distance(left, right, 2))


def test_fuzzy_match_requires_equal_blocking_keys(table):
    left = table(
        [("ANA", "north"), ("ANA", "south"), ("ANA", None)], "name string, area string"
    )
    right = table([("ANNA", "north"), ("ANA", None)], "other string, area string")
    assert_rows(
        matching.fuzzy_match(left, right, "name", "other", 1, ["area"]),
        [("ANA", "north", "ANNA", "north", 1)],
    )


def test_cluster_similar_texts_groups_transitive_matches(table, monkeypatch):
    monkeypatch.setattr(matching, "BUCKET_TEXTS", 10)
    rng = random.Random(2)
    chain = ["B" * i + "A" * (24 - i) for i in range(25)]
    variants = {
        with_typos(rng, name, rng.randrange(4))
        for name in ("ANA LIMA", "GIL ROCHA")
        for _ in range(60)
    }
    names = sorted({*chain, *variants, "X", "Y", "ALONE"})
    clusters = brute_force.groups_of(
        names, brute_force.pairs_within_distance(names, names, 1)
    )
    assert len(clusters[chain[0]]) == 25
    expected = [
        (name, min(cluster), len(cluster)) for name, cluster in clusters.items()
    ]
    assert_rows(
        matching.cluster_similar_texts(make_names_table(table, names), "name"), expected
    )


def test_phonetic_match_requires_same_soundex_sequence(table, any_size):
    left = make_names_table(table, ["Erika Sousa", "SOUZA ERICA", "Erica", "123", None])
    right = make_names_table(table, ["Érica Souza", "456", None])
    assert_rows(
        matching.phonetic_match(left, right, "name", "name"),
        [("E620 S200", "Erika Sousa", "Érica Souza")],
    )


def test_trained_model_matches_held_out_variants(spark, schema):
    rng = random.Random(3)

    def random_word():
        return "".join(
            rng.choice("BCDFGLMNPRSTV") + rng.choice("AEIOU") for _ in range(3)
        )

    first_names = [random_word() for _ in range(5)]
    people = [
        (rng.choice(first_names), random_word(), random_word()) for _ in range(120)
    ]

    def make_variants(first, middle, last):
        misspelled = with_typos(rng, f"{first} {middle} {last}", 3)
        return [
            f"{first} {last}",
            f"{last}, {first} {middle}",
            f"{first} {middle[0]}. DE {last} (2)",
            misspelled,
        ]

    def make_negatives(first, middle, last):
        return [
            f"{first} {middle} {random_word()}",
            f"{random_word()} {random_word()} {last}",
        ]

    lookups, true_pairs = [], set()
    for person_id, person in enumerate(people, 1):
        # Omit tax IDs from lookups of the second half of the people to hold them out of training.
        is_labelled = person_id <= 60
        for name in make_variants(*person):
            lookups.append((name, str(person_id) if is_labelled else None))
            true_pairs |= set() if is_labelled else {(name, " ".join(person))}
        lookups += [
            (name, str(1_000 + person_id) if is_labelled else None)
            for name in make_negatives(*person)
        ]
    # Add label noise: one person's tax ID entered by mistake for many unrelated names.
    lookups += [
        (f"{random_word()} {random_word()} {random_word()}", "1") for _ in range(400)
    ]
    log = make_access_log(
        spark,
        [
            (seq, "u", name, "01/03/2024", tax_id)
            for seq, (name, tax_id) in enumerate(lookups)
        ],
    )
    roster = make_roster(
        spark,
        [
            (" ".join(person), "DIRETOR", "ATIVO", str(person_id))
            for person_id, person in enumerate(people, 1)
        ],
    )

    held_out = [" ".join(person) for person in people[60:]]
    matches = (
        match_names_by_model(log, roster, f"{schema}.model")
        .filter(F.col("full_name").isin(held_out))
        .collect()
    )
    predicted_pairs = {(match.subject_name, match.full_name) for match in matches}
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs)
    assert sum(match.beyond_rules for match in matches) >= 0.7 * len(true_pairs)


def test_fit_name_model_requires_positive_and_negative_examples(table):
    with pytest.raises(ValueError, match="same and of different"):
        fit_name_model(
            table([("ANA", "ANNA", True)], "a string, b string, same boolean"),
            "a",
            "b",
            "same",
        )
