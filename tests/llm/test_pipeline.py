import random

import pytest

import corpus_pipeline
from sparkprep.workspace import materialize
from tests.llm.samples import (
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_values

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture
def folder(table, tmp_path):
    rng = random.Random(1)
    exact_duplicate_text = random_text(rng, 80).replace("é", "e").replace("ñ", "n")
    near_duplicate_text = random_text(rng, 200)
    benchmark_item = random_text(rng, 20)
    texts = {
        1: None,
        2: "",
        3: "12 34",
        4: exact_duplicate_text,
        5: exact_duplicate_text.upper(),
        6: near_duplicate_text,
        7: replace_random_words(rng, near_duplicate_text, 2),
    }
    texts |= {
        8: f"{random_text(rng, 90)} {benchmark_item}",
        9: random_text(rng, 2_000),
        None: random_text(rng, 50),
    }
    rows = [
        (doc_id, text, "xx" if doc_id != 6 else None) for doc_id, text in texts.items()
    ]
    with_conflicting_columns(table(rows + rows[-2:], DOCUMENTS_SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table([(1, benchmark_item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_filter_drops_expected_rows_and_preserves_schema(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected = [
        [None, None, 4, 5, 6, 7, 8, 9, 9],
        [None, 5, 6, 7, 8, 9],
        [None, 5, 6, 8, 9],
        [None, 5, 6, 9],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected):
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and collect_values(filtered_df, "doc_id") == expected_ids
        )
        docs_df = filtered_df


def test_run_packs_retained_documents_and_cleans_up_intermediate_data(
    spark, folder, leftovers
):
    packed_df = corpus_pipeline.run(spark, folder)
    assert collect_values(packed_df.filter("piece = 0"), "doc_id") == [None, 5, 6, 9]
    assert len(leftovers()) == 1


def test_benchmark_change_reruns_only_dependent_stages(spark, table, folder, leftovers):
    initial_paths = corpus_pipeline.run_resumable(spark, folder, f"{folder}/work")
    assert collect_values(
        spark.read.parquet(initial_paths["packing"]).filter("piece = 0"), "doc_id"
    ) == [None, 5, 6, 9]

    table([], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet", "overwrite"
    )
    rerun_paths = corpus_pipeline.run_resumable(spark, folder, f"{folder}/work")
    assert [
        name for name in initial_paths if initial_paths[name] != rerun_paths[name]
    ] == ["decontamination", "packing"]
    assert collect_values(
        spark.read.parquet(rerun_paths["packing"]).filter("piece = 0"), "doc_id"
    ) == [None, 5, 6, 8, 9]
    assert not leftovers()


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, table
):
    docs_df = table(
        [
            (1, "plain words", None),
            (2, "слова", None),
            (3, "12 34", None),
            (4, None, None),
        ],
        DOCUMENTS_SCHEMA,
    )
    assert collect_values(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id"
    ) == [1, 2]


def test_every_stage_handles_empty_input(spark, table, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table([], DOCUMENTS_SCHEMA), folder).isEmpty()
