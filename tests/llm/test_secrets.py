"""All keys and passwords in these tests are synthetic."""

import random

from pyspark.sql import functions as F

from sparkprep.llm.randomness import (
    ENCODINGS,
    filter_random_tokens,
    with_randomness_tests,
)
from sparkprep.llm.secrets import find_secrets
from tests.llm import brute_force
from tests.llm.samples import make_corpus, edge_case_texts, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan

NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/editor",
    "the-quick-brown-fox-jumps-over-2024",
    "MAXIMUM_CONNECTION_POOL_SIZE_LIMIT",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "100000000000000000000000",
    "a1Za1Za1Za1Za1Za1Za1Za1Z",
    "Donaudampfschifffahrtsgesellschaft",
    "-" * 60,
]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "secret",
        *"=:=: \"'\n😀é.",
    ]
    fragments += ["AKIA", "Q7" * 3, "0f" * 8, "abc"]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
    texts += [
        "token=secret = abcdefghij",
        "token=1234567",
        "token=12345678",
        "a" * 31,
        "a" * 32,
        "AKIA" + "7" * 11,
    ]
    expected = [
        (doc_id, brute_force.pattern_spans(text)) for doc_id, text in enumerate(texts)
    ]
    assert {kind for _, spans in expected for *_, kind in spans} == {
        "assign",
        "access",
        "hex",
    }
    result_df = find_secrets(make_corpus(spark, enumerate(texts)))
    assert_rows(
        result_df.withColumn(
            "spans", F.filter("spans", lambda span: span.kind != "random")
        ),
        expected,
    )


def test_random_tokens_have_roughly_uniform_p_values_in_every_encoding(table):
    rng = random.Random(2)
    rows = [
        (name, "".join(rng.choices(alphabet, k=200)))
        for name, alphabet in ENCODINGS.items()
        for _ in range(150)
    ]
    p_values_df = with_randomness_tests(table(rows, "made_as string, token string"))
    assert "Python" not in get_physical_plan(p_values_df)
    rates = [
        F.avg(F.expr(cond).cast("int"))
        for cond in ("encoding = made_as", "p_value < 0.01", "p_value > 0.5")
    ]
    for _, encoding_accuracy, low_p_rate, high_p_rate in (
        p_values_df.groupBy("made_as").agg(*rates).collect()
    ):
        assert (
            encoding_accuracy > 0.97 and low_p_rate < 0.05 and 0.35 < high_p_rate < 0.8
        )


def test_detects_unprefixed_keys_and_ignores_non_secrets(spark):
    rng = random.Random(3)
    alphabets = [
        ENCODINGS[name]
        for name in ("upper_hex", "base32", "base62", "base64", "base64url")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (32, 44, 64) * 10
    ]
    tokens = keys + NON_SECRET_STRINGS * 20
    spans_by_doc = dict(
        find_secrets(
            make_corpus(spark, enumerate(f"é😀 {token}, then" for token in tokens))
        ).collect()
    )
    assert sum(
        spans_by_doc[i] == [(3, 3 + len(key), "random")] for i, key in enumerate(keys)
    ) >= 0.95 * len(keys)
    assert not any(spans_by_doc[i] for i in range(len(keys), len(tokens)))


def test_p_value_threshold_depends_on_other_tokens_of_same_length(table):
    key_p_values = [(i + 0.5) / 50 for i in range(50)]
    non_secret_p_values = [0.004] * 300
    rows = [(20, p) for p in key_p_values + non_secret_p_values] + [
        (64, p) for p in [*key_p_values, 0.004]
    ]
    rows = [(length, p, i) for i, (length, p) in enumerate(rows)]
    p_values_df = table(
        rows + rows[-1:] * 300, "length int, p_value double, digest bigint"
    )
    min_p_df = (
        filter_random_tokens(p_values_df.withColumn("encoding", F.lit("hex")), 0.05)
        .groupBy("length")
        .agg(F.min("p_value"))
    )
    assert_rows(min_p_df, [(20, 0.01), (64, 0.004)])


def test_handles_edge_case_rows_and_text_with_many_secrets(spark):
    secret = "password: 'made-up-0'"
    rows = [
        *enumerate(edge_case_texts()),
        (20, f"é {secret}" * 30_000),
        (21, secret),
        (21, f" {secret}"),
        (None, secret),
    ]
    rows.append((22, "Ab0" * 100_000))
    result_df = find_secrets(
        with_conflicting_columns(make_corpus(spark, rows + rows[-3:]))
    )
    assert_rows(
        result_df, [(doc_id, brute_force.pattern_spans(text)) for doc_id, text in rows]
    )
    assert find_secrets(make_corpus(spark, [])).isEmpty()
