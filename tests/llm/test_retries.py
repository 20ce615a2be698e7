"""Retrying tasks that fail partway through a partition must not change an operator's result."""

import random

import pytest

from sparkprep.llm.exact_dedup import exact_duplicates
from sparkprep.llm.near_dedup import near_duplicates
from sparkprep.llm.packing import tokenize_and_split, pack_pieces
from sparkprep.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from sparkprep.llm.substring_dedup import remove_repeats
from sparkprep.llm.tokenizing import resolve_tokenizer_path
from sparkprep.workspace import materialize
from tests.llm.samples import make_corpus, replace_random_words, random_text
from tests.test_retries import fail_first_attempt


def packed(docs):
    return pack_pieces(
        tokenize_and_split(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
        )
    )


@pytest.mark.parametrize(
    "operator", [exact_duplicates, near_duplicates, remove_repeats, packed]
)
def test_task_retries_do_not_change_result(spark, configure, operator):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(1)
    texts = [random_text(rng, 200) for _ in range(12)]
    texts += texts[:4] + [replace_random_words(rng, text, 2) for text in texts[2:8]]
    docs = materialize(make_corpus(spark, enumerate(texts)).repartition(2))
    expected = sorted(operator(docs).collect())
    assert len(expected) == len(texts)
    assert sorted(operator(fail_first_attempt(docs)).collect()) == expected
