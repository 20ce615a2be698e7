"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM trained on only
two closely related languages can devote all its weights to the features that distinguish them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from itertools import combinations
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from sparkprep.llm.texts import plain, iter_row_chunks, with_text_metrics
from sparkprep.session import set_default_arrow_batch_size
from sparkprep.sources.inline import literal_table, collect_small_table

UNDETERMINED = "und"

# ISO 639-1 codes by language family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}
MAX_MODEL_BYTES = 256 << 20

_UNLISTED_FAMILY = "unlisted"
_LETTER = r"\p{L}"
_FEATURE_HASH_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS
_MAX_EPOCHS = 30
# Sigmoid slope that maps the training target margin of 1 to a probability of 0.98.
_MARGIN_SLOPE = 4.0


class _SparseVectors(NamedTuple):
    """Sparse feature vectors in CSR layout, one row per text."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> _SparseVectors:
        sizes = np.diff(self.bounds)[row_indices]
        positions = concat_ranges(self.bounds[row_indices], sizes)
        return _SparseVectors(
            self.features[positions], self.values[positions], sizes_to_offsets(sizes)
        )


class OneVsOneClassifier(NamedTuple):
    """One SVM per pair of `names`, in `combinations` order. A positive margin favours the pair's first class."""

    names: list[str]
    machines: list[np.ndarray]

    def decide(self, vectors: _SparseVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class index (largest minimum margin) and its probability from pairwise coupling."""
        shape = (len(self.names), len(vectors.bounds) - 1)
        min_margins = np.full(shape, np.inf)
        odds_against = np.zeros(shape)
        for (first, second), weights in zip(
            combinations(range(len(self.names)), 2), self.machines, strict=True
        ):
            margin = segment_sums(
                weights[vectors.features] * vectors.values, vectors.bounds
            )
            for class_id, class_margin in ((first, margin), (second, -margin)):
                min_margins[class_id] = np.minimum(min_margins[class_id], class_margin)
                odds_against[class_id] += np.exp(-_MARGIN_SLOPE * class_margin)
        predictions = min_margins.argmax(axis=0)
        return predictions, 1 / (1 + odds_against[predictions, np.arange(shape[1])])


class LanguageModel(NamedTuple):
    """A language family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def predict(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, score and family of each text."""
        lang = np.full(len(texts), UNDETERMINED, object)
        family = np.full(len(texts), None, object)
        score = np.zeros(len(texts))
        if not self.languages:
            return lang, score, family
        vectors = _vectorize(texts)
        has_letter = _has_letter(texts)
        family_ids, family_scores = self.families.decide(vectors)
        for family_id, (name, classifier) in enumerate(
            zip(self.families.names, self.languages)
        ):
            rows = np.flatnonzero(has_letter & (family_ids == family_id))
            lang_ids, lang_scores = classifier.decide(vectors.take(rows))
            lang[rows], family[rows] = (
                np.array(classifier.names, object)[lang_ids],
                name,
            )
            score[rows] = family_scores[rows] * lang_scores
        return lang, score, family


def train_language_model(
    docs: DataFrame,
    max_examples: int = 6_000,
    families: Mapping[str, Collection[str]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a language identifier on `text` and `lang`, skipping rows with no letters or no label.

    Uses at most `max_examples` distinct, untruncated texts, with an equal quota of at least one per language. Sampling
    is hash-based, so duplicates and partitioning do not affect the model. Each SVM is trained in its own task, with
    `cost` as the error penalty (C). Labels missing from `families` are grouped into one additional family.
    """
    spark = docs.sparkSession
    set_default_arrow_batch_size(spark)
    labelled = docs.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    )
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    lang_counts = collect_small_table(
        labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    langs_by_family = _group_by_family(
        sorted(row.lang for row in lang_counts.collect()), families
    )

    class_maps = [
        langs_by_family,
        *({lang: [lang] for lang in langs} for langs in langs_by_family.values()),
    ]
    class_pairs = [
        pair for classes in class_maps for pair in combinations(classes.values(), 2)
    ]
    if len(class_pairs) * _NUM_FEATURES * 4 > MAX_MODEL_BYTES:
        raise ValueError(
            f"{len(class_pairs)} machines are too many to broadcast; spread the labels over more families"
        )
    pair_labels = literal_table(
        spark,
        [
            (pair_id, lang, sign)
            for pair_id, pair in enumerate(class_pairs)
            for sign, langs in zip((1, -1), pair)
            for lang in langs
        ],
        "contest int, lang string, sign int",
    )

    def train_pair(examples: pa.Table) -> pa.Table:
        weights = _train_svm(examples, cost)
        return pa.table(
            {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
        )

    sample = _sample_per_language(
        labelled,
        lang_counts,
        max(1, max_examples // max(1, sum(map(len, langs_by_family.values())))),
    )
    trained = (
        sample.join(F.broadcast(pair_labels), "lang")
        .select("contest", "sign", "draw", "text")
        .groupBy("contest")
        .applyInArrow(train_pair, "contest int, weights binary")
    )
    svms = (np.frombuffer(row.weights, np.float32) for row in sorted(trained.collect()))
    family_clf, *lang_clfs = (
        OneVsOneClassifier(
            list(classes), [next(svms) for _ in combinations(classes, 2)]
        )
        for classes in class_maps
    )
    return LanguageModel(family_clf, lang_clfs)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `family` columns, predicted from the full `text` only.

    A text that is null or has no letters gets `und`, score 0 and a null family, as does every text if the model had
    no training data. Ties are broken alphabetically. Duplicate rows are preserved, existing columns with the output
    names are replaced, and an empty input returns an empty DataFrame.
    """
    return with_text_metrics(
        docs, "lang_pred string, score double, family string", lambda: model.predict
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the rows, unchanged, predicted as one of `languages` (any if None) with a score of at least `min_score`.

    A model with no training data gives no basis for rejecting a text. In that case, if `languages` is None, every
    text that contains a letter is kept.
    """
    if languages is None and not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    predictions = identify_language(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_allowed = (
        F.col("family").isNotNull()
        if languages is None
        else F.col("lang_pred").isin(*languages)
    )
    return predictions.filter(is_allowed & (F.col("score") >= min_score)).select(
        "row.*"
    )


def _group_by_family(
    langs: list[str], families: Mapping[str, Collection[str]]
) -> dict[str, list[str]]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    langs_by_family = defaultdict(list)
    for lang in langs:
        code = re.split("[-_]", lang.lower())[0]
        langs_by_family[
            family_by_code.get(lang, family_by_code.get(code, _UNLISTED_FAMILY))
        ].append(lang)
    return dict(sorted(langs_by_family.items()))


def _sample_per_language(
    labelled: DataFrame, lang_counts: DataFrame, quota: int
) -> DataFrame:
    """Sample the `quota` lowest-hash texts per language. A prefilter limits the shuffle to about twice that many."""
    hash_fraction = F.col("draw") / 2.0**64 + 0.5
    candidates = labelled.join(F.broadcast(lang_counts), "lang").filter(
        hash_fraction * F.col("texts") <= 2 * quota + 50
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.dropDuplicates(["lang", "draw"])
        .withColumn("rank", rank)
        .filter(F.col("rank") <= quota)
    )


def _has_letter(texts: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _vectorize(texts: pa.StringArray) -> _SparseVectors:
    """Return square-root relative frequencies of hashed 2- to 4-byte n-grams within words, including word boundaries."""
    data, offsets = from_binary_array(
        pc.binary_join_element_wise(" ", plain(texts), "    ", "")
    )
    num_positions = len(data) - 3
    shifted = [data[shift : shift + num_positions] for shift in range(4)]
    non_space = [byte != ord(" ") for byte in shifted]
    ngram_masks = [
        non_space[0] | non_space[1],
        non_space[1],
        non_space[1] & non_space[2],
    ]

    row_prefix = (
        parent_indices(offsets)[:num_positions].astype(np.uint32) << _FEATURE_HASH_BITS
    )
    ngram = shifted[0].astype(np.uint32)
    keys = []
    for byte, within_word in zip(shifted[1:], ngram_masks):
        ngram = ngram << 8 | byte
        keys.append(
            (row_prefix | ngram * np.uint32(0x9E3779B1) >> (32 - _FEATURE_HASH_BITS))[
                within_word
            ]
        )
    keys = np.sort(np.concatenate(keys))

    runs = run_offsets(keys)
    unique_keys = keys[runs[:-1]]
    counts = np.diff(runs)
    row_indices = unique_keys >> _FEATURE_HASH_BITS
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    values = np.sqrt(
        counts / segment_sums(counts, offsets)[row_indices], dtype=np.float32
    )
    return _SparseVectors(
        (unique_keys % _NUM_FEATURES).astype(np.int32), values, offsets
    )


def _iter_examples(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield the hash, label (+1 or -1), feature indices and feature values of each text."""
    for rows, texts in iter_row_chunks([batch]):
        features, values, offsets = _vectorize(texts)
        vectors = (
            np.split(flat, offsets[1:-1])
            for flat in (features.astype(np.uint16), values)
        )
        yield from zip(rows["draw"].to_pylist(), rows["sign"].to_pylist(), *vectors)


def _train_svm(examples: pa.Table, cost: float) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rows = sorted(
        (row for batch in examples.to_batches() for row in _iter_examples(batch)),
        key=itemgetter(0, 1),
    )
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(rows)
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(rows)).tolist():
            _, sign, features, values = rows[row]
            gradient = (
                sign * float(weights.take(features) @ values) - 1 + ridge * duals[row]
            )
            step = max(-duals[row], -gradient / (1 + ridge))
            if step:
                duals[row] += step
                weights[features] += step * sign * values
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    return weights
