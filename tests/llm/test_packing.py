import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkprep.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_sequences,
)
from sparkprep.llm.tokenizing import build_encoder, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.samples import (
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def expand_packing_plan(lengths, capacity):
    return [
        pattern
        for pattern, count in plan_sequences(Counter(lengths), capacity)
        for _ in range(count)
    ]


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_plan([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12), max_size=8))
def test_histogram_plan_matches_brute_force_packing(histogram):
    lengths = list(Counter(histogram).elements())
    assert expand_packing_plan(lengths, 40) == brute_force.best_two_fit(lengths, 40)


def test_plan_for_trillions_of_pieces_is_compact_with_little_padding():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 513)}
    plan = plan_sequences(histogram, 512)
    assert len(plan) < 2_000
    assert sum(count for _, count in plan) * 512 <= 1.0001 * sum(
        length * n for length, n in histogram.items()
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    fragments = [*" \t\n\x0b\x1c\x85\xa0 ́\x01'Σİ1.😀", "'s", "it", "It", "J", ",", "É"]
    fragments += ["<|endoftext|>", "<|Endoftext|>", "<|ENDOFTEXT|>"]
    encode = build_encoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=size % 30)) for size in range(300)
        ] + [random_text(rng, 2_000)]
        ids, offsets = encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_edge_case_rows_round_trip_through_packing(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [
        *enumerate(edge_case_texts(3_000)),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    rows += [(51, "a " * 63), (52, "a " * 64)]
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]

    packed_df = pack_pieces(
        tokenize_and_split(
            with_conflicting_columns(make_corpus(spark, rows)), path, 1, 64
        ),
        64,
    )
    assert_rows(packed_df.select("doc_id", "piece", "start", "ids"), expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in packed_df.collect()
    )
    assert pack_pieces(tokenize_and_split(make_corpus(spark, []), path, 1)).isEmpty()


def test_packing_matches_brute_force_regardless_of_partitioning(table, any_size):
    rng = random.Random(2)
    rows = [
        (doc_id, 0, 7 if doc_id % 3 == 0 else rng.randint(1, 50))
        for doc_id in range(150)
    ]
    packed_df = pack_pieces(
        table(rows, PIECES_SCHEMA).selectExpr(
            "*", "'old' AS offset", "'own' AS row_no"
        ),
        50,
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "row_no",
        "sequence_id",
        "offset",
    ]
    assert brute_force.sequence_piece_lengths(
        packed_df.collect()
    ) == brute_force.best_two_fit([row[2] for row in rows], 50)
    assert collect_rows(
        pack_pieces(table(rows[::-1], PIECES_SCHEMA).repartition(3), 50)
    ) == collect_rows(packed_df.drop("row_no"))


def test_rejects_pieces_with_invalid_lengths(table):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table([(1, 0, 0), (2, 0, None), (3, 0, 9), (4, 0, 8)], PIECES_SCHEMA), 8
        )
