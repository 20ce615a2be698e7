"""Likelihood tests using a synthetic grammar: the previous word determines each noun, and the next word each verb."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from sparkprep.llm import likelihood
from sparkprep.llm.likelihood import score_likelihood, train_masked_model
from sparkprep.llm.window_network import NetworkConfig, WindowNetwork
from sparkprep.workspace import materialize
from tests.llm.samples import (
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def random_sentences(rng, num_sentences):
    pairs = ((rng.randrange(6), rng.randrange(6)) for _ in range(num_sentences))
    return " ".join(
        f"article{noun} noun{noun} verb{verb} particle{verb}" for noun, verb in pairs
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(doc_id, random_sentences(rng, 100)) for doc_id in range(600)] + [
        (None, None),
        (1, random_text(rng, 3_000)),
    ]
    return train_masked_model(
        with_conflicting_columns(make_corpus(spark, rows)), epochs=3
    )


def log_probabilities(model, text):
    """Compute each word's log probability with a forward pass over manually built context windows."""
    words = pa.array(text.split(), pa.string())
    context_radius = model.shape.reach
    encoded_words = words.dictionary_encode()
    ranks, classes = (
        values[encoded_words.indices]
        for values in model.vocabulary.classify(encoded_words.dictionary)
    )
    num_word_embeddings = min(model.shape.own_embeddings, len(model.vocabulary.words))
    padding = [model.shape.boundary] * context_radius
    ids = [
        *padding,
        *(
            r if r < num_word_embeddings else model.shape.own_embeddings + c
            for r, c in zip(ranks, classes)
        ),
        *padding,
    ]
    windows = [
        ids[i : i + context_radius]
        + ids[i + context_radius + 1 : i + 2 * context_radius + 1]
        for i in range(len(words))
    ]
    class_log_probs = WindowNetwork(model.shape, model.weights).log_probabilities(
        np.array(windows), classes
    )
    return class_log_probs + model.vocabulary.log_shares(words, ranks, classes)


def test_gradient_matches_finite_differences():
    config = NetworkConfig(2, 3, 4, 5, 6)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, sum(map(math.prod, config.layers)))
    windows = rng.integers(config.boundary + 1, size=(7, 4))
    classes = rng.integers(6, size=7)

    def compute_loss(delta):
        return (
            -WindowNetwork(config, weights + delta)
            .log_probabilities(windows, classes)
            .astype(float)
            .mean()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-3
        for step in np.eye(len(weights)) * 1e-3
    ]
    assert WindowNetwork(config, weights).gradient(windows, classes) == pytest.approx(
        numerical_gradient, abs=2e-3
    )


def test_predicts_words_from_left_and_right_context(model):
    grammatical_log_probs = log_probabilities(model, "article1 noun1 verb2 particle2")
    assert grammatical_log_probs[1] > math.log(0.8) and grammatical_log_probs[
        2
    ] > math.log(0.8)
    assert log_probabilities(model, "article3 noun1 verb2 particle2")[1] < math.log(0.1)
    assert log_probabilities(model, "article1 noun1 verb2 particle3")[2] < math.log(0.1)


def test_held_out_text_scores_higher_than_shuffled_text(spark, model):
    rng = random.Random(2)
    text = random_sentences(rng, 50)
    rows = enumerate([text, " ".join(rng.sample(text.split(), 200)), "qqq# xx$ " * 100])
    fluent, shuffled, gibberish = sorted(
        score_likelihood(make_corpus(spark, rows), model).collect()
    )
    assert (
        fluent.mean_log_prob > -0.5
        and fluent.mean_log_prob - 3 > shuffled.mean_log_prob > gibberish.mean_log_prob
    )


def test_score_sums_word_log_probs_independently_of_adjacent_documents(spark, model):
    rng = random.Random(3)
    texts = [random_sentences(rng, 700), "noun1", random_text(rng, 30), "noun1"]
    for row in score_likelihood(
        make_corpus(spark, enumerate(texts)).coalesce(1), model
    ).collect():
        assert row.n_words == len(row.text.split())
        assert row.pseudo_log_likelihood == pytest.approx(
            log_probabilities(model, row.text).sum(), rel=1e-4
        )


def test_counts_cover_corpus_and_probabilities_sum_to_one_per_class(model):
    vocabulary = model.vocabulary
    assert vocabulary.class_counts.sum() == pytest.approx(
        600 * 400 + 3_000 + len(vocabulary.endings) + 1
    )
    ranks, classes = vocabulary.classify(vocabulary.words)
    in_vocabulary_mass = np.bincount(
        classes,
        np.exp(vocabulary.log_shares(vocabulary.words, ranks, classes)),
        model.shape.classes,
    )
    total_mass = (
        in_vocabulary_mass + vocabulary.unlisted_counts / vocabulary.class_counts
    )
    assert in_vocabulary_mass[: vocabulary.own_classes] == pytest.approx(1)
    assert total_mass[vocabulary.own_classes :][
        : len(vocabulary.endings) + 1
    ] == pytest.approx(1)


def test_scores_are_independent_of_in_memory_vocabulary_size(spark, any_size):
    rng = random.Random(4)
    config = NetworkConfig(own_embeddings=64)
    texts = [random_text(rng, 200) for _ in range(30)]
    rows = [
        (None, text)
        for text in [*texts, texts[0], *edge_case_texts(100), edge_case_texts(0)[7]]
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, rows)).coalesce(1)
    small_vocab_model, full_vocab_model = (
        train_masked_model(docs_df, config, vocabulary_size=size)
        for size in (100, 100_000)
    )
    assert (
        len(small_vocab_model.vocabulary.words)
        == 100
        < len(full_vocab_model.vocabulary.words)
    )

    result_df = score_likelihood(docs_df, small_vocab_model)
    expected_df = score_likelihood(docs_df, full_vocab_model)
    assert result_df.dtypes == expected_df.dtypes
    sorted_results = (
        sorted(scored_df.collect(), key=lambda row: repr(row.text))
        for scored_df in (result_df, expected_df)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[:-2] == expected_row[:-2]
        assert row[-2:] == (
            pytest.approx(expected_row[-2:], rel=1e-7)
            if expected_row.n_words
            else (0, None)
        )


def test_scores_rare_and_long_words_by_individual_frequency(spark):
    counts = {"twice-ka": 2, "thrice-ka": 3, "long" * 30 + "ka": 40}
    common_text = " ".join(f"w{i}" for i in range(100))
    docs_df = make_corpus(
        spark,
        enumerate(
            [common_text] * 5 + [f"{word} " * count for word, count in counts.items()]
        ),
    )
    model = train_masked_model(
        docs_df, NetworkConfig(own_embeddings=64), vocabulary_size=64
    )
    scored_rows = score_likelihood(
        make_corpus(spark, enumerate(counts)), model
    ).collect()
    normalized_scores = [
        row.pseudo_log_likelihood - math.log(counts[row.text]) for row in scored_rows
    ]
    assert normalized_scores == pytest.approx([normalized_scores[0]] * 3)


def test_rare_words_use_shuffle_join_with_file_cleanup_enabled(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans, cleanup_settings = {}, {}

    def materialize_spy(df, label):
        plans[label] = get_physical_plan(df)
        cleanup_settings[label] = spark.conf.get(
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        )
        return materialize(df, label)

    monkeypatch.setattr(likelihood, "materialize", materialize_spy)
    docs_df = make_corpus(spark, enumerate([" ".join(f"w{i}" for i in range(100))] * 2))
    model = train_masked_model(
        docs_df, NetworkConfig(own_embeddings=64), vocabulary_size=64
    )
    assert [row.n_words for row in score_likelihood(docs_df, model).collect()] == [
        100,
        100,
    ]
    assert "Join" in plans["scores"] and "Broadcast" not in plans["scores"]
    assert cleanup_settings == {"rare_words": "true", "scores": "true"}


def test_handles_edge_case_texts_and_empty_corpus(spark, model):
    docs_df = with_conflicting_columns(
        make_corpus(spark, [(None, text) for text in edge_case_texts()])
    )
    for scoring_model in (model, train_masked_model(docs_df.limit(0))):
        scored_rows = score_likelihood(docs_df, scoring_model).collect()
        assert len(scored_rows) == len(edge_case_texts())
        for row in scored_rows:
            assert row.n_words == len((row.text or "").encode().split())
            if row.n_words:
                assert -math.inf < row.mean_log_prob < 0
            else:
                assert (row.pseudo_log_likelihood, row.mean_log_prob) == (0, None)
    assert score_likelihood(docs_df.limit(0), model).isEmpty()
