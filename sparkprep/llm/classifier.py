"""Logistic regression text classifier using style features and class-discriminative marker words."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import column
from sparkprep.llm.arrays import (
    to_list_array,
    from_binary_array,
    from_list_array,
    parent_indices,
    run_offsets,
    segment_sums,
)
from sparkprep.llm.texts import TokenizedTexts, plain, split_words, with_text_metrics
from sparkprep.sources.inline import collect_small_table

# Byte classes whose relative frequencies are used as style features. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"|\t",
    b"#$%&*+<=>@^_~",
)
_NUM_STYLE_FEATURES = len(_BYTE_CLASSES) + 6
_L2_PENALTY = 0.3
_MAX_NEWTON_STEPS = 50


class TextClassifier(NamedTuple):
    """A trained model. `weights` covers the style features, then `markers`. `base_rate` is the positive class prior."""

    markers: pa.StringArray
    weights: np.ndarray
    bias: float
    base_rate: float

    def log_odds(self, style_features: np.ndarray, words: TokenizedTexts) -> pa.Array:
        """Return each text's positive-class log-odds from `extract_features` output, or null if it has no words."""
        marker_indices = (
            pc.index_in(words.vocabulary, self.markers)
            .fill_null(len(self.markers))
            .to_numpy()
        )
        marker_scores = segment_sums(
            np.append(self.weights[_NUM_STYLE_FEATURES:], 0)[marker_indices][words.ids],
            words.bounds,
        )
        return pa.array(
            style_features @ self.weights[:_NUM_STYLE_FEATURES]
            + marker_scores
            + self.bias,
            mask=np.diff(words.bounds) == 0,
        )


def train_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_examples: int = 8_000,
    max_markers: int = 500,
) -> dict[str, TextClassifier]:
    """Train one classifier per 0/1 or boolean column in `label_cols`, joining `labels` to `docs` on `doc_id`.

    Up to `max_examples` documents are sampled by id hash, and each label is trained in its own task. Up to
    `max_markers` words significantly associated with each label are selected as features. Null labels and texts
    without words are skipped. Conflicting labels for an id are resolved by majority vote, with ties counted as
    positive. A label with no training examples gets a classifier that predicts a probability of 0.5.
    """
    majority_labels = F.array(
        *(F.avg(column(name).cast("int")) >= 0.5 for name in label_cols)
    ).alias("verdicts")
    matched_labels_df = (
        labels.groupBy("doc_id")
        .agg(majority_labels)
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels_df = collect_small_table(
        matched_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_examples),
        max_examples,
    )
    examples_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = examples_df.groupBy("doc_id", "verdicts").agg(
        F.max("text").alias("text")
    )

    def build_feature_columns(texts: pa.StringArray) -> tuple[pa.Array, pa.Array]:
        style_features, words = extract_features(texts)
        style_offsets = np.arange(len(texts) + 1) * _NUM_STYLE_FEATURES
        return to_list_array(style_features.ravel(), style_offsets), to_list_array(
            words.vocabulary.take(words.ids), words.bounds
        )

    features_df = with_text_metrics(
        examples_df,
        "style array<double>, words array<string>",
        lambda: build_feature_columns,
    )
    labelled_df = features_df.select(
        "doc_id", "style", "words", F.posexplode("verdicts").alias("label", "positive")
    )
    by_label = labelled_df.filter("size(words) > 0 AND positive IS NOT NULL").groupBy(
        "label"
    )
    schema = "label int, markers array<string>, weights array<double>, bias double, base_rate double"
    classifiers = dict.fromkeys(
        label_cols,
        TextClassifier(
            pa.array([], pa.string()), np.zeros(_NUM_STYLE_FEATURES), 0.0, 0.5
        ),
    )
    for label_index, markers, weights, *rest in by_label.applyInArrow(
        lambda group: _train_classifier(group, max_markers), schema
    ).collect():
        classifiers[label_cols[label_index]] = TextClassifier(
            pa.array(markers, pa.string()), np.array(weights), *rest
        )
    return classifiers


def extract_features(texts: pa.StringArray) -> tuple[np.ndarray, TokenizedTexts]:
    """Return the style features and distinct lowercase words of each text."""
    data, offsets = from_binary_array(texts)
    byte_to_class = np.zeros(256, np.int32)
    num_classes = len(_BYTE_CLASSES) + 1
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(class_bytes)] = class_id
    counts = np.bincount(
        parent_indices(offsets) * num_classes + byte_to_class[data],
        minlength=len(texts) * num_classes,
    )
    class_frequencies = (
        counts.reshape(-1, num_classes) / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = split_words(plain(texts))
    row_word_keys = np.sort(
        parent_indices(words.bounds).astype(np.int64) << 32 | words.ids
    )
    key_offsets = run_offsets(row_word_keys)
    distinct_keys = row_word_keys[key_offsets[:-1]]
    term_counts = np.diff(key_offsets)
    distinct_offsets = np.searchsorted(distinct_keys >> 32, np.arange(len(texts) + 1))
    num_words = np.maximum(np.diff(words.bounds), 1)
    num_distinct = np.maximum(np.diff(distinct_offsets), 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    word_features = [
        np.log(num_words),
        np.log(num_distinct / num_words),
        np.sqrt(segment_sums(term_counts * (term_counts - 1), distinct_offsets))
        / num_words,
        np.log1p(segment_sums(word_lengths, words.bounds) / num_words),
        segment_sums(word_lengths <= 3, words.bounds) / num_words,
    ]
    return np.column_stack(
        [np.sqrt(class_frequencies), *word_features]
    ), TokenizedTexts(words.vocabulary, distinct_keys & 0xFFFFFFFF, distinct_offsets)


def _train_classifier(examples: pa.Table, max_markers: int) -> pa.Table:
    examples = examples.sort_by("doc_id")
    is_positive = examples["positive"].to_numpy()
    style_features = from_list_array(examples["style"])[0].reshape(
        -1, _NUM_STYLE_FEATURES
    )
    markers, marker_features = _select_marker_words(
        examples["words"].combine_chunks(), is_positive, max_markers
    )
    base_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
    weights, bias = _fit_logistic_regression(
        style_features, marker_features, is_positive, base_rate
    )
    model_params = {
        "markers": to_list_array(markers, np.array([0, len(markers)])),
        "weights": [weights],
        "bias": [bias],
    }
    return pa.table(
        {"label": examples["label"][:1], **model_params, "base_rate": [base_rate]}
    )


def _select_marker_words(
    words: pa.ListArray, is_positive: np.ndarray, max_markers: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Select words by G-test, correcting for multiple comparisons, and return them with a per-text indicator matrix."""
    encoded = words.flatten().dictionary_encode()
    row_indices = pc.list_parent_indices(words).to_numpy()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    class_totals = np.array([[is_positive.sum()], [(~is_positive).sum()]])
    doc_frequencies = np.stack(
        [
            np.bincount(word_ids[class_mask], minlength=vocab_size)
            for class_mask in (is_positive[row_indices], ~is_positive[row_indices])
        ]
    )
    observed = np.stack([doc_frequencies, class_totals - doc_frequencies])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_totals / max(len(is_positive), 1)
    )
    g_scores = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))

    selected_ids = np.argsort(-g_scores, kind="stable")[:max_markers]
    selected_ids = selected_ids[
        g_scores[selected_ids]
        > 2 * math.log1p(np.count_nonzero(doc_frequencies.sum(axis=0) > 2))
    ]
    word_to_column = np.full(vocab_size, len(selected_ids))
    word_to_column[selected_ids] = np.arange(len(selected_ids))
    marker_features = np.zeros((len(is_positive), len(selected_ids) + 1))
    marker_features[row_indices, word_to_column[word_ids]] = 1
    return (
        encoded.dictionary.take(selected_ids).cast(pa.string()),
        marker_features[:, :-1],
    )


def _fit_logistic_regression(
    style_features: np.ndarray,
    marker_features: np.ndarray,
    is_positive: np.ndarray,
    base_rate: float,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression with damped Newton steps, shrinking the bias toward the prior log-odds."""
    prior_log_odds = math.log(base_rate / (1 - base_rate))
    mean = style_features.mean(axis=0)
    scale = np.maximum(style_features.std(axis=0), 0.02)
    design_matrix = np.column_stack(
        [(style_features - mean) / scale, marker_features, np.ones(len(style_features))]
    )

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights + prior_log_odds
        return (
            np.logaddexp(0, np.where(is_positive, -logits, logits)).sum()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = (
            1 + np.tanh((design_matrix @ weights + prior_log_odds) / 2)
        ) / 2
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (probabilities - is_positive) + _L2_PENALTY * weights,
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    weights[:_NUM_STYLE_FEATURES] /= scale
    return weights[:-1], float(
        weights[-1] + prior_log_odds - weights[:_NUM_STYLE_FEATURES] @ mean
    )
