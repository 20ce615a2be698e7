import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkprep.llm import linking
from sparkprep.llm.components import find_connected_components
from sparkprep.llm.near_dedup import MinHash, drop_near_duplicates, near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    make_corpus,
    replace_random_words,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def test_finds_connected_components_of_path_star_and_random_graphs(table):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(100, 299)),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] * 2
    roots = brute_force.component_min_ids(range(501), edges)
    components_df = find_connected_components(
        table([*edges, (1, None)], "a bigint, b bigint")
    )
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_minhash_estimates_jaccard_similarity():
    rng = random.Random(2)
    text = random_text(rng, 400)
    texts = [
        replace_random_words(rng, text, num_edits) for num_edits in (0, 5, 15, 40, 200)
    ]
    _, signatures = MinHash(bands=400).sign(pa.array(texts))
    original_signature, *edited_signatures = (
        np.frombuffer(signature, np.uint16) for signature in signatures.to_pylist()
    )
    for edited_text, edited_signature in zip(texts[1:], edited_signatures):
        a = brute_force.shingles(text)
        b = brute_force.shingles(edited_text)
        assert (edited_signature == original_signature).mean() == pytest.approx(
            len(a & b) / len(a | b), abs=0.04
        )


def test_similarity_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_numbered_text(prefix, start, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(start, start + num_shingles + 4))

    texts = [
        make_numbered_text("a", 0, 100),
        make_numbered_text("A", 0, 75),
        make_numbered_text("b", 0, 100),
        make_numbered_text("b", 0, 74),
    ]
    texts += [make_numbered_text("c", start, 100) for start in (30, 0, 20, 10)]
    result_df = near_duplicates(make_corpus(spark, enumerate(texts)))
    assert_rows(
        result_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 4, 4, 4])
    )


def test_matches_brute_force_on_skewed_buckets_and_large_clusters(spark, as_if_huge):
    rng = random.Random(3)
    text = random_text(rng, 100)
    passage = random_text(rng, 60)
    texts = [
        replace_random_words(rng, text, rng.choice([1, 1, 1, 2, 3])) for _ in range(90)
    ] + [text] * 80
    overlapping_texts = [
        f"{passage} {random_text(rng, rng.randint(11, 30))}" for _ in range(60)
    ]
    texts += overlapping_texts + [
        f"{base_text} more" for base_text in overlapping_texts[:15]
    ]
    rng.shuffle(texts)
    result_df = near_duplicates(
        make_corpus(spark, enumerate(texts)), MinHash(tile_values=3_000)
    )
    assert_rows(result_df, brute_force.near_duplicates(dict(enumerate(texts))))


def test_documents_sharing_only_a_passage_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(4)
    assignment_counts = []
    solve_tiles = linking._solve_tiles

    def solve_tiles_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return solve_tiles(assignments_df, *args)

    monkeypatch.setattr(linking, "_solve_tiles", solve_tiles_spy)
    passage = random_text(rng, 72)
    docs_df = make_corpus(
        spark,
        [(doc_id, f"{passage} {random_text(rng, 28)}") for doc_id in range(1_500)],
    )
    assert (
        near_duplicates(docs_df, MinHash(tile_values=4_000))
        .filter("NOT kept")
        .isEmpty()
    )
    assert sum(assignment_counts) < docs_df.count()


def test_large_cluster_produces_about_one_edge_per_node(spark):
    nodes_df = spark.range(3_000).toDF("node")
    members_df = nodes_df.withColumns(
        {"group": F.lit(1).cast("bigint"), "weight": F.lit(1)}
    )

    def build_match_all_predicate(payloads):
        assert len(payloads) < 200
        return lambda _, candidates: np.ones(len(candidates), bool)

    edges_df = linking.link_similar_nodes(
        members_df,
        nodes_df.withColumn("payload", F.lit(0)),
        build_match_all_predicate,
        100,
    )
    assert edges_df.count() < 3_300
    assert_rows(
        find_connected_components(edges_df).groupBy("root").count(), [(0, 2_999)]
    )


def test_handles_edge_case_texts(spark):
    texts = [*edge_case_texts(), *edge_case_texts(), edge_case_texts()[-1] + " end"]
    texts += ["A\tB ", "a b", "a b c", "É", "é", "la " * 5, "la " * 4]
    result_df = near_duplicates(
        with_conflicting_columns(make_corpus(spark, enumerate(texts)))
    )
    assert_rows(result_df, brute_force.near_duplicates(dict(enumerate(texts))))


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b "),
        (None, "b"),
        (None, "c"),
        (3, None),
        (4, None),
        (5, "d"),
        (5, "D"),
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, "a"), (1, "b"), (None, "c"), (3, None), (4, None), (5, "d")]
    assert_rows(deduplicated_df.select("doc_id", F.lower("text")), expected)


def test_handles_empty_input(spark):
    assert near_duplicates(make_corpus(spark, [])).isEmpty()
