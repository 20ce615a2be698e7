import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkprep.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from sparkprep.llm.tokenizing import resolve_tokenizer_path
from tests.llm.brute_force import reference_token_counts
from tests.llm.samples import (
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

TIE_PRONE_SCORES = st.sampled_from([-1.0, -2.0, -3.0, -0.1, -0.2])


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), TIE_PRONE_SCORES, min_size=1
    ),
    st.booleans(),
    st.lists(st.text("aaabb é▁?\n", max_size=14), min_size=1, max_size=8),
)
def test_counts_match_reference_tokenizer_on_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    (counts,) = PieceCounter(vocabulary).count_texts(pa.array(texts))
    assert counts.tolist() == reference_token_counts(vocabulary, texts)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cde": -1.0, "abcd": -2.0, "e": -1.0}
    assert PieceCounter(UnigramVocabulary(scores)).count_word("abcde") == 3


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )


def test_handles_edge_case_rows_with_public_vocabulary(spark, vocabulary):
    texts = [
        *edge_case_texts(),
        "  two  spaces ",
        *[random_text(random.Random(1), 50)] * 2,
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [(None, text) for text in texts])
    )
    counts_df = count_tokens(docs, vocabulary)
    assert_rows(
        counts_df.select("text", "n_tokens"),
        zip(texts, reference_token_counts(vocabulary, texts)),
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(docs.limit(0), vocabulary).isEmpty()
