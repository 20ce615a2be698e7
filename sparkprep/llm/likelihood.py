"""Document scoring by masked pseudo-log-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. As in class-based language models (Goodman,
2001), its probability is the class probability from a window network times its relative frequency within the class,
from exact corpus counts. The most frequent words get their own class, and the rest are grouped by suffix. Words seen
fewer than twice back off to a byte-bigram spelling model, so every possible word has a probability.

Tasks hold the counts of the most frequent words in memory. All other repeated words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrays import (
    to_list_array,
    from_binary_array,
    parent_indices,
    find_indices,
    segment_sums,
)
from sparkprep.llm.texts import (
    MetricFunction,
    TokenizedTexts,
    map_batches,
    iter_row_chunks,
    split_words,
    with_text_metrics,
)
from sparkprep.llm.window_network import NetworkConfig, WindowNetwork
from sparkprep.operators.skew import skew_safe_join
from sparkprep.session import shuffles_removed
from sparkprep.workspace import materialize, staged

_SUFFIX_LENGTH = 2
_MAX_VOCABULARY_WORD_BYTES = 64
_WORDS_PER_STEP = 2048
_COUNTING_CHUNK_BYTES = 8 << 20
# Keep the first phases of an epoch short so that averaging aligns the hidden units across tasks early.
_PHASE_BOUNDS = (0, 1, 4, 16)
_SCORES_SCHEMA = "n_words bigint, pseudo_log_likelihood double, mean_log_prob double"
_SPELLING_SCORES_SCHEMA = (
    "n_words bigint, total double, words array<string>, times array<bigint>"
)


class Vocabulary(NamedTuple):
    """The most frequent `words` in descending order of frequency, with per-class counts over the whole corpus.

    The first `own_classes` words each have their own class, followed by one class per suffix in `endings` and a
    catch-all class. `unlisted_counts` is the part of each class count reserved for words seen fewer than twice.
    """

    words: pa.StringArray
    own_classes: int
    endings: pa.StringArray
    word_counts: np.ndarray
    unlisted_counts: np.ndarray
    class_counts: np.ndarray
    byte_log_shares: np.ndarray

    def classify(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's rank and class. The rank of an out-of-vocabulary word is the vocabulary size."""
        rank = find_indices(words, self.words)
        return rank, np.where(rank < self.own_classes, rank, self.ending_classes(words))

    def ending_classes(self, words: pa.StringArray) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH)
        return (
            self.own_classes
            + pc.index_in(suffixes, self.endings)
            .fill_null(len(self.endings))
            .to_numpy()
        )

    def log_shares(
        self, words: pa.StringArray, rank: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return each word's log-probability within its class, using the spelling model if it is out of vocabulary."""
        bigrams, offsets = _byte_bigrams(words)
        spelling_log_probs = segment_sums(self.byte_log_shares[bigrams], offsets)
        log_counts = np.log(self.unlisted_counts[classes]) + spelling_log_probs
        in_vocabulary = rank < len(self.words)
        log_counts[in_vocabulary] = np.log(self.word_counts[rank[in_vocabulary]])
        return log_counts - np.log(self.class_counts[classes])


class MaskedWords(NamedTuple):
    """The context embedding ids, class and within-class log-probability of each word in a batch of texts."""

    windows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    words: TokenizedTexts
    spelled: np.ndarray

    def spelled_counts(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's distinct out-of-vocabulary (OOV) words and their counts."""
        vocabulary, ids, offsets = self.words
        row_indices = parent_indices(offsets)[self.spelled].astype(np.int64)
        keys, counts = np.unique(
            row_indices << 32 | ids[self.spelled], return_counts=True
        )
        oov_offsets = np.searchsorted(keys >> 32, np.arange(len(offsets)))
        return to_list_array(
            vocabulary.take(keys & 0xFFFFFFFF), oov_offsets
        ), to_list_array(counts, oov_offsets)


class MaskedModel(NamedTuple):
    """A masked language model. `rare_words` holds each repeated out-of-vocabulary `word`, or is None if there are none.

    A word's `gain` is its count-based log-probability minus its spelling-based log-probability.
    """

    vocabulary: Vocabulary
    shape: NetworkConfig
    weights: np.ndarray
    rare_words: DataFrame | None = None

    def mask(self, texts: pa.StringArray) -> MaskedWords:
        words = split_words(texts)
        radius = self.shape.reach
        rank, classes = self.vocabulary.classify(words.vocabulary)
        num_word_embeddings = min(self.shape.own_embeddings, len(self.vocabulary.words))
        embedding_ids = np.where(
            rank < num_word_embeddings, rank, self.shape.own_embeddings + classes
        )

        positions = np.arange(len(words.ids)) + radius * (
            parent_indices(words.bounds) + 1
        )
        padded = np.full(
            len(positions) + radius * len(words.bounds), self.shape.boundary, np.int32
        )
        padded[positions] = embedding_ids[words.ids]
        windows = np.stack(
            [
                padded[positions + shift]
                for shift in range(-radius, radius + 1)
                if shift
            ],
            axis=1,
        )
        log_probs = self.vocabulary.log_shares(words.vocabulary, rank, classes)
        is_oov = rank == len(self.vocabulary.words)
        return MaskedWords(
            windows, classes[words.ids], log_probs[words.ids], words, is_oov[words.ids]
        )

    def new_scorer(self, list_spelled: bool = False) -> MetricFunction:
        """Build a scorer that returns each text's word count and total log-probability before rare-word gains.

        It also returns the mean log-probability or, if `list_spelled` is set, the OOV words and their counts.
        """
        network = WindowNetwork(self.shape, self.weights)

        def score_texts(texts: pa.StringArray) -> tuple[np.ndarray | pa.Array, ...]:
            masked = self.mask(texts)
            windows, classes, scores, words, _ = masked
            for start in range(0, len(classes), _WORDS_PER_STEP):
                minibatch = slice(start, start + _WORDS_PER_STEP)
                scores[minibatch] += network.log_probabilities(
                    windows[minibatch], classes[minibatch]
                )
            lengths = np.diff(words.bounds)
            totals = segment_sums(scores, words.bounds)
            if list_spelled:
                return lengths, totals, *masked.spelled_counts()
            return (
                lengths,
                totals,
                pa.array(totals / np.maximum(lengths, 1), mask=lengths == 0),
            )

        return score_texts


def train_masked_model(
    docs: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    vocabulary_size: int = 100_000,
    epochs: int = 1,
    learning_rate: float = 0.005,
    seed: int = 0,
) -> MaskedModel:
    """Count the words in the corpus, then train the network on every word for `epochs` passes.

    Words are split on ASCII whitespace and keep their case and punctuation. Each phase of an epoch uses a disjoint
    subset of the texts. Every task trains a replica of the network on its partition, and Spark averages the replicas,
    weighted by word count (McMahan et al., 2017). The weights therefore depend slightly on the partitioning. Null and
    empty texts are ignored, and a corpus with no words yields only the spelling model.

    Tasks hold `vocabulary_size` words, or as many as the network distinguishes if that is more; the size does not
    affect the scores. Other repeated words are materialized, so the model is only valid within the enclosing `scratch`
    block.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    size = max(vocabulary_size, config.own_embeddings, config.classes // 2)
    with shuffles_removed(docs.sparkSession):
        vocabulary, rare_words = _build_vocabulary(texts, size, config.classes)
    class_priors = vocabulary.class_counts / vocabulary.class_counts.sum()
    model = MaskedModel(
        vocabulary, config, WindowNetwork.untrained(config, class_priors, seed).weights
    )
    for epoch in range(epochs):
        bucket = F.pmod(
            F.xxhash64(F.lit(seed + epoch), "text"), F.lit(_PHASE_BOUNDS[-1])
        )
        for low, high in pairwise(_PHASE_BOUNDS):
            model = _train_phase(
                texts.filter(bucket.between(low, high - 1)), model, learning_rate, seed
            )
    return model._replace(rare_words=rare_words)


def score_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add `n_words`, `pseudo_log_likelihood` (summed over all words in the text) and `mean_log_prob` columns.

    Scores use natural logarithms. The mean is comparable across text lengths and is higher for more typical text. A
    null or wordless text has 0 words, a sum of 0 and a null mean. Duplicate rows are preserved, existing columns with
    the output names are replaced, and an empty input returns an empty DataFrame. If the model has `rare_words`, the
    texts are scored eagerly and read again to join the scores back.
    """
    if model.rare_words is None:
        return with_text_metrics(docs, _SCORES_SCHEMA, model.new_scorer)

    digest = F.unhex(
        F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    ).alias("digest")
    scorer_factory = partial(
        model._replace(rare_words=None).new_scorer, list_spelled=True
    )
    base_scores = with_text_metrics(
        docs.select("text", digest), _SPELLING_SCORES_SCHEMA, scorer_factory
    ).drop("text")
    scores_with_id = base_scores.withColumn("doc", F.monotonically_increasing_id())
    with shuffles_removed(docs.sparkSession), staged(scores_with_id) as scored:
        oov_words = scored.select("doc", F.inline(F.arrays_zip("words", "times"))).toDF(
            "doc", "word", "times"
        )
        # Disable broadcasting: the rare-word table grows with the corpus and should not be collected in one process.
        matched_words = skew_safe_join(
            oov_words, model.rare_words, ["word"], may_broadcast=False
        )
        gains = matched_words.groupBy("doc").agg(
            F.sum(F.col("times") * F.col("gain")).alias("gain")
        )
        total = F.max(F.expr("total + coalesce(gain, 0)")).alias("total")
        scores_by_text = (
            scored.join(gains, "doc", "left").groupBy("digest", "n_words").agg(total)
        )
        totals = materialize(scores_by_text, "scores")
    rows = docs.drop("n_words", "pseudo_log_likelihood", "mean_log_prob").select(
        digest, F.struct("*").alias("row")
    )
    return skew_safe_join(rows, totals, ["digest"], "left").selectExpr(
        "row.*",
        "n_words",
        "total AS pseudo_log_likelihood",
        "try_divide(total, n_words) AS mean_log_prob",
    )


def _build_vocabulary(
    texts: DataFrame, size: int, num_classes: int
) -> tuple[Vocabulary, DataFrame | None]:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in iter_row_chunks(batches, _COUNTING_CHUNK_BYTES):
            words = split_words(chunk)
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.ids)}
            )

    def collect_most_frequent(
        counts: DataFrame, limit: int
    ) -> tuple[pa.StringArray, np.ndarray]:
        top = counts.orderBy(F.desc("n"), "word").limit(limit).toArrow()
        return top["word"].combine_chunks().cast(pa.string()), top["n"].to_numpy()

    total = F.sum("n").alias("n")
    with staged(
        map_batches(texts, count_words, "word string, n bigint")
        .groupBy("word")
        .agg(total)
    ) as counts:
        # A singleton would be predicted from its own occurrence. Long words are joined to keep the vocabulary small.
        is_repeated = F.col("n") > 1
        is_eligible = is_repeated & (
            F.octet_length("word") <= _MAX_VOCABULARY_WORD_BYTES
        )
        histogram = (
            counts.groupBy(F.floor(F.log2("n")).alias("octave"))
            .agg(F.count_if(is_eligible), total)
            .collect()
        )
        # Take a cutoff from the log2 frequency histogram so that only likely candidates are sorted, at any corpus size.
        cumulative_counts = {
            cutoff: sum(words for bucket, words, _ in histogram if bucket >= cutoff)
            for cutoff, _, _ in histogram
        }
        min_bucket = max(
            (bucket for bucket, words in cumulative_counts.items() if words >= size),
            default=0,
        )
        words, word_counts = collect_most_frequent(
            counts.filter(is_eligible & (F.log2("n") >= min_bucket)), size
        )
        num_word_classes = min(num_classes // 2, len(words))
        remaining_words = counts.filter(
            ~F.col("word").isin(words[:num_word_classes].to_pylist())
        )
        by_suffix = remaining_words.groupBy(
            F.right("word", F.lit(_SUFFIX_LENGTH)).alias("word")
        ).agg(total)
        suffixes, suffix_counts = collect_most_frequent(
            by_suffix, num_classes - num_word_classes - 1
        )

        # Apply add-one smoothing to the suffix classes and the catch-all class to allow for unseen words.
        known_counts = [*word_counts[:num_word_classes], *(suffix_counts + 1)]
        class_counts = np.full(num_classes, 1e-9)
        class_counts[: len(known_counts) + 1] = [
            *known_counts,
            sum(bucket.n for bucket in histogram)
            + len(suffixes)
            - sum(known_counts)
            + 1,
        ]
        bigram_log_probs = _byte_bigram_log_probs(counts.filter(is_repeated))
        vocabulary = Vocabulary(
            words,
            num_word_classes,
            suffixes,
            word_counts,
            class_counts,
            class_counts,
            bigram_log_probs,
        )

        last_word, last_count = (
            (words[-1].as_py(), int(word_counts[-1])) if len(words) else ("", 0)
        )
        ranks_lower = (F.col("n") < last_count) | (
            (F.col("n") == last_count) & (F.col("word") > last_word)
        )
        rare_words = counts.filter(is_repeated & (ranks_lower | ~is_eligible))
        rare_counts = _count_rare_words_by_class(rare_words, vocabulary)
        in_vocab_counts = np.bincount(
            vocabulary.classify(words)[1], word_counts, num_classes
        )
        vocabulary = vocabulary._replace(
            unlisted_counts=np.maximum(class_counts - in_vocab_counts - rare_counts, 1)
        )
        return vocabulary, (
            materialize(_compute_rare_word_gains(rare_words, vocabulary), "rare_words")
            if rare_counts.any()
            else None
        )


def _byte_bigram_log_probs(words: DataFrame) -> np.ndarray:
    """Estimate the log-probability of each byte given the previous byte from the `word` column."""

    def count_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            _byte_bigrams(batch["word"].cast(pa.string()))[0], minlength=1 << 16
        )

    bigram_counts = (
        _sum_batch_counts(words.select("word"), count_bigrams, 1 << 16).reshape(
            256, 256
        )
        + 0.1
    )
    return np.log(bigram_counts / bigram_counts.sum(axis=1, keepdims=True)).ravel()


def _count_rare_words_by_class(
    rare_words: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Count rare-word occurrences per class."""
    num_classes = len(vocabulary.class_counts)

    def count_by_class(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            vocabulary.ending_classes(batch["word"]), batch["n"].to_numpy(), num_classes
        )

    return _sum_batch_counts(rare_words, count_by_class, num_classes)


def _sum_batch_counts(
    rows: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply `count_fn` to each batch and sum the resulting vectors of length `size` element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(count_fn, batches), np.zeros(size))
        yield pa.record_batch({"place": np.flatnonzero(sums), "n": sums[sums != 0]})

    totals = (
        map_batches(rows, sum_partition, "place bigint, n double")
        .groupBy("place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["place"].to_numpy(), totals["n"].to_numpy(), size)


def _compute_rare_word_gains(
    rare_words: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute each rare word's count-based log-probability minus its spelling-based log-probability."""

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].cast(pa.string())
            classes = vocabulary.ending_classes(words)
            count_log_probs = np.log(
                batch["n"].to_numpy() / vocabulary.class_counts[classes]
            )
            spelling_log_probs = vocabulary.log_shares(
                words, np.full(len(words), len(vocabulary.words)), classes
            )
            yield pa.record_batch(
                {"word": batch["word"], "gain": count_log_probs - spelling_log_probs}
            )

    return map_batches(rare_words, compute_gains, "word string, gain double")


def _byte_bigrams(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' byte bigrams and per-word offsets. A space marks each word boundary."""
    data, offsets = from_binary_array(pc.binary_join_element_wise(words, " ", ""))
    return np.roll(data, 1).astype(np.intp) << 8 | data, offsets


def _train_phase(
    texts: DataFrame, model: MaskedModel, learning_rate: float, seed: int
) -> MaskedModel:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(model.shape, model.weights)
        rng = np.random.default_rng(seed)
        words_seen = 0
        for _, chunk in iter_row_chunks(batches):
            windows, classes, *_ = model.mask(chunk)
            order = rng.permutation(len(classes))
            for start in range(0, len(order), _WORDS_PER_STEP):
                minibatch = order[start : start + _WORDS_PER_STEP]
                # Decay the learning rate as the task sees more words, so a noisy step cannot dominate its final weights.
                network.learn(
                    windows.take(minibatch, axis=0),
                    classes[minibatch],
                    learning_rate / (1 + (words_seen + start) / 1e6),
                )
            words_seen += len(order)
        if words_seen:
            indices = np.arange(len(network.weights))
            scaled_weights = network.weights.astype(np.float64) * words_seen
            yield pa.record_batch(
                {
                    "place": indices,
                    "sum": scaled_weights,
                    "seen": np.full(len(indices), words_seen),
                }
            )

    replicas = map_batches(
        texts, train_partition, "place bigint, sum double, seen bigint"
    )
    averaged = (
        replicas.groupBy("place")
        .agg((F.sum("sum") / F.sum("seen")).alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        model._replace(weights=averaged["weight"].to_numpy().astype(np.float32))
        if len(averaged)
        else model
    )
