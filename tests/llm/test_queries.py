"""Check the corpus queries on full sample tables against SQL, brute-force references or held-out labels."""

import hashlib
import math
import statistics
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from sparkprep.llm import queries
from sparkprep.llm.token_counts import UnigramVocabulary
from sparkprep.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute_force
from tests.support import assert_matches_sql, assert_rows, data_dir, table_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] for row in table_rows(folder, "documents")}


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_language_id(spark, folder):
    langs = {row["doc_id"]: row["lang"] for row in table_rows(folder, "documents")}
    rows = queries.language_id(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in langs
    }
    assert (
        statistics.mean(
            row.lang_pred == langs[row.doc_id] for row in rows if row.held_out
        )
        >= 0.99
    )


def test_likelihood_scores(spark, folder, texts):
    rows = queries.likelihood_scores(spark, folder).collect()
    assert {row.doc_id: row.n_words for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    symbol_spam_scores = [
        row.mean_log_prob for row in rows if texts[row.doc_id].count("$$$") > 5
    ]
    assert (
        statistics.median(symbol_spam_scores)
        < statistics.quantiles([row.mean_log_prob for row in rows], n=10)[0]
    )


def test_benchmark_contamination(spark, folder, texts):
    items = {row["item_id"]: row["text"] for row in table_rows(folder, "benchmark")}
    expected = brute_force.find_contained_items(texts, items)
    assert any(expected.values())
    assert_rows(
        queries.benchmark_contamination(spark, folder).select("doc_id", "item_ids"),
        expected.items(),
    )


def test_token_counts(spark, folder, texts):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    assert_rows(
        queries.token_counts(spark, folder),
        zip(texts, brute_force.reference_token_counts(vocabulary, texts.values())),
    )


def test_sequence_packing(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), 4096):
            piece = token_ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, start // 4096, start, len(piece), checksum))
    packed_df = queries.sequence_packing(spark, folder)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = list(
        map(sum, brute_force.sequence_piece_lengths(packed_df.collect()))
    )
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
    )


def test_exact_dedup(spark, folder):
    assert_matches_sql(
        queries.exact_dedup(spark, folder), queries.EXACT_DEDUP_SQL, folder
    )


def test_near_dedup(spark, folder, texts):
    assert_rows(queries.near_dedup(spark, folder), brute_force.near_duplicates(texts))


def test_substring_dedup(spark, folder, texts):
    repeats = brute_force.repeats(texts)
    expected = [
        (doc_id, size, size - len(deduped), len(spans), digest(deduped))
        for doc_id, size, spans, deduped in repeats
    ]
    assert_rows(queries.substring_dedup(spark, folder), expected)


def test_quality_scores(spark):
    labels = {row["doc_id"]: row for row in table_rows(data_dir("sf0.1"), "labels")}
    rows = queries.quality_scores(spark, data_dir("sf0.1")).filter("held_out").collect()
    for name in ("quality", "toxic"):
        correct = [
            (row[f"{name}_score"] >= 0.5) == labels[row.doc_id][name]
            for row in rows
            if row.doc_id in labels
        ]
        assert statistics.mean(correct) >= 0.97


def test_secret_scan(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = brute_force.pattern_spans(text)
        spans_str = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        expected.append(
            (
                doc_id,
                *map(spans_str.count, ("assign", "access", "hex")),
                digest(spans_str.encode()),
                spans_str,
            )
        )
    assert_rows(queries.secret_scan(spark, folder), expected)
