import random
from collections import defaultdict

from sparkprep.llm import exact_dedup
from sparkprep.llm.documents import with_document_key
from sparkprep.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.samples import make_corpus, edge_case_texts, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_dedup_results(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    ]


def test_groups_documents_by_exact_text_ignoring_ascii_case(spark, any_size):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aAb\0", [4, 4, 1, 1], k=rng.randrange(14)))
        for _ in range(600)
    ]
    texts += ["abababab"] * 300 + ["é", "É", None]
    result_df = exact_duplicates(make_corpus(spark, enumerate(texts)), block_bytes=2)
    assert_rows(result_df.select(*RESULT_COLUMNS), expected_dedup_results(texts))


def test_detects_duplicate_blocks_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = list("aaaabbcdddddddef")
    assert_rows(
        exact_duplicates(make_corpus(spark, enumerate(texts))).select(*RESULT_COLUMNS),
        expected_dedup_results(texts),
    )


def test_duplicate_blocks_across_partitions_get_same_id_without_join(spark, as_if_huge):
    texts = ["a", *["b"] * 60, "c", *["d"] * 60, "e"]
    blocks_df = exact_dedup._split_into_blocks(
        with_document_key(make_corpus(spark, enumerate(texts))), True, 8
    )
    block_ids_df = exact_dedup._assign_value_ids(blocks_df, level=3)
    pairs = {(texts[row.doc.doc_id], row.name) for row in block_ids_df.collect()}
    assert len(pairs) == len({value_id for _, value_id in pairs}) == 5
    assert "Join" not in get_physical_plan(block_ids_df)


def test_handles_edge_case_texts_and_last_byte_difference(spark):
    texts = [*edge_case_texts(), *edge_case_texts(), edge_case_texts()[-1] + "."]
    result_df = exact_duplicates(
        with_conflicting_columns(make_corpus(spark, enumerate(texts))),
        block_bytes=1 << 18,
    )
    assert_rows(result_df.select(*RESULT_COLUMNS), expected_dedup_results(texts))


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "B"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (3, "d"),
        (3, "D"),
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, rows))
    expected = [
        (1, 1, 1, True),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (None, None, 1, True),
    ]
    assert_rows(
        exact_duplicates(docs_df).select(*RESULT_COLUMNS),
        [*expected, (3, 3, 2, True), (3, 3, 2, False)],
    )
    deduplicated_df = drop_exact_duplicates(docs_df, fold_case=False)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a"), (1, "b"), (2, "B"), (None, "c"), (3, "d"), (3, "D")],
    )


def test_handles_empty_input(spark):
    assert exact_duplicates(make_corpus(spark, [])).isEmpty()
