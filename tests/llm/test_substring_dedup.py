import random

import numpy as np
import pytest

from sparkprep.llm import substring_dedup, suffix_index
from sparkprep.llm.substring_dedup import SubstringDedupConfig, remove_repeats
from sparkprep.llm.suffix_index import (
    Fragments,
    Spans,
    find_repeated_spans,
    build_suffix_array,
)
from sparkprep.workspace import materialize
from tests.llm import brute_force
from tests.llm.samples import (
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def whole(doc_id, data):
    return Fragments(
        Spans(*(np.array([value]) for value in (doc_id, 0, 0, len(data)))),
        np.frombuffer(data, np.uint8),
    )


@pytest.mark.parametrize(
    "window, size", [(16, 16), (16, 200), (50, 3_000), (50, 70_000)]
)
def test_suffix_array_is_sorted_bytewise(window, size):
    data = bytes(random.Random(size).choices(b"\0a\xff", [20, 1, 1], k=size))
    starts = build_suffix_array(whole(1, data), window).tolist()
    assert sorted(starts) == list(range(size - window + 1))
    assert starts == sorted(starts, key=lambda start: data[start : start + window])


def test_matches_unordered_batches_and_merges_levels_in_binary_counter_order(
    monkeypatch,
):
    rng = random.Random(1)
    merges = []
    original_merge = suffix_index._merged

    def merge_spy(first, second, window):
        merges.append((first.batches, second.batches))
        return original_merge(first, second, window)

    monkeypatch.setattr(suffix_index, "_merged", merge_spy)
    texts = {
        doc_id: "".join(rng.choices("ab", k=900)) for doc_id in rng.sample(range(7), 7)
    }
    results = find_repeated_spans(
        (whole(doc_id, text.encode()) for doc_id, text in texts.items()), 17
    )
    actual = {
        (doc_id, pos)
        for spans in results
        for doc_id, _, start, end in zip(*spans)
        for pos in range(start, end)
    }
    expected = brute_force.repeats(texts, 17)
    assert actual == {
        (doc_id, pos)
        for doc_id, _, spans, _ in expected
        for span in spans
        for pos in range(*span)
    }
    assert merges == [
        (1, 1),
        (2, 1),
        (1, 1),
        (2, 2),
        (4, 1),
        (1, 1),
        (4, 2),
        (2, 1),
        (4, 1),
    ]


def test_merged_suffixes_are_sorted_beyond_cached_prefixes():
    texts = [
        bytes(random.Random(size).choices(b"\0a\xff", [20, 1, 1], k=size))
        for size in (900, 500)
    ]
    levels = [
        suffix_index._build_first_level(fragments, 50)
        for fragments in map(whole, (1, 2), texts)
    ]
    data = b"".join(texts)
    merged = suffix_index._merged(*levels, 50)
    starts = sorted(
        [*range(851), *range(900, 1_351)], key=lambda pos: data[pos : pos + 50]
    )
    assert merged.suffixes.tolist() == starts
    assert merged.heads.tobytes() == b"".join(data[pos : pos + 16] for pos in starts)


def test_shards_emit_few_rows_regardless_of_duplicate_count(spark, monkeypatch):
    rng, materialized_dfs = random.Random(4), []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(substring_dedup, "materialize", materialize_spy)
    passage = random_text(rng, 20)
    texts = {doc_id: f"{random_text(rng, 3)}{passage}" for doc_id in range(300)}
    assert_rows(
        remove_repeats(
            make_corpus(spark, texts.items()), SubstringDedupConfig(fan_out=8)
        ),
        brute_force.repeats(texts),
    )
    assert [df.count() for df in materialized_dfs] == [8, 8]


def test_repeat_requires_fifty_byte_match_in_lower_doc_id(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [(5, f"<{passage}>"), (3, f"{passage}-{passage}"), (7, f"({passage[:49]})")]
    rows += [(8, passage[:25]), (9, passage[25:])]
    result_df = remove_repeats(
        make_corpus(spark, [*rows, (10, passage * 2)]).coalesce(1)
    )
    unchanged_rows = [
        (doc_id, len(text), [], text.encode()) for doc_id, text in rows[1:]
    ]
    assert_rows(
        result_df,
        [(5, 52, [(1, 51)], b"<>"), (10, 100, [(0, 100)], b""), *unchanged_rows],
    )


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(23, 1_500, batch_bytes=500, waves=3, fan_out=3),
    ],
)
def test_shards_waves_and_frequent_passages_do_not_change_result(spark, search):
    rng = random.Random(2)
    source = random_text(rng, 600)
    line = random_text(rng, 12)
    substrings = (
        source[start : start + rng.randrange(200)]
        for start in rng.choices(range(len(source)), k=300)
    )
    texts = [
        f"{random_text(rng, 9)}{text}{line * (i % 3)}{random_text(rng, i % 5)}"
        for i, text in enumerate(substrings)
    ]
    rows = dict(
        zip(rng.sample(range(-(2**62), 2**62 - 1), 400), texts + texts[:1] * 100)
    )
    assert_rows(
        remove_repeats(make_corpus(spark, rows.items()), search),
        brute_force.repeats(rows, search.window),
    )


def test_reshards_when_common_phrase_causes_skew(spark, monkeypatch):
    rng, gram_sizes = random.Random(3), []
    monkeypatch.setattr(
        substring_dedup,
        "_frequent_grams",
        lambda _, gram, __: gram_sizes.append(gram) or np.zeros(1, bool),
    )
    phrase = random_text(rng, 9)[:26]
    texts = {
        doc_id: f"{random_text(rng, 5)}{phrase}{random_text(rng, 5)}"
        for doc_id in range(2_000)
    }
    texts |= {doc_id + 2_000: texts[doc_id][3:] for doc_id in range(0, 2_000, 7)}
    result_df = remove_repeats(
        make_corpus(spark, texts.items()), SubstringDedupConfig(shard_bytes=2_000)
    )
    assert_rows(result_df, brute_force.repeats(texts))
    assert gram_sizes == [12, 32]


def test_handles_edge_case_texts(spark):
    texts = dict(
        enumerate(
            [
                *edge_case_texts(100_000),
                *edge_case_texts(100_000),
                "é" + "y" * 50,
                "©" + "y" * 50,
            ]
        )
    )
    assert_rows(
        remove_repeats(with_conflicting_columns(make_corpus(spark, texts.items()))),
        brute_force.repeats(texts),
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    a, b = "a" * 50, "b" * 50
    result_df = remove_repeats(
        make_corpus(spark, [(1, a), (1, a), (2, a + b), (2, b + "!"), (None, "?" + b)])
    )
    expected = [(1, a), (2, b), (2, b + "!"), (None, "?")]
    assert_rows(
        result_df.select("doc_id", "kept"),
        [(doc_id, text.encode()) for doc_id, text in expected],
    )


def test_handles_empty_table(spark):
    assert remove_repeats(make_corpus(spark, [])).isEmpty()
