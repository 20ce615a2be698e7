"""Detect benchmark contamination with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Each document is scanned with item-length sliding windows, and each window gets a 64-bit fingerprint of its word
bigrams. Fingerprints are split into four blocks. Two fingerprints within Hamming distance `radius` differ by at most
`radius // 4` bits in at least one block, so per-block lookup tables find every item fingerprint within the radius.
Each candidate is then verified against the actual words.

No radius below 64 bits guarantees full recall, and a text shorter than a window has no fingerprint.
An exact lookup of each item's rarest shingles therefore supplies all remaining candidates.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_weight,
)
from sparkprep.llm.texts import (
    MetricFunction,
    ngram_hashes,
    plain,
    split_words,
    with_text_metrics,
)
from sparkprep.operators.aggregate import summarize
from sparkprep.operators.sets import union_by_name
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_WINDOW_BATCH_SIZE = 1 << 13
_WORD_BATCH_SIZE = 1 << 17
_PAIR_BATCH_SIZE = 1 << 20
_FILTER_BITS = 22
_ITEM_OVERHEAD_BYTES = 64
_CONTAMINATION_SCHEMA = (
    "contaminated boolean, item_ids array<bigint>, similarity double"
)

# (text index, item index, start, end) of each word span to verify. A span may extend beyond the bounds of its text.
_CandidateSpans = Iterator[tuple[int, int, int, int]]


@dataclass(frozen=True)
class WindowSearchConfig:
    """Match criteria and search settings for finding benchmark items in documents.

    A document matches if an item-length window, padded by an eighth on each side to allow for inserted words, contains
    at least `min_similarity` of the item's total shingle weight. Shingles are `shingle_words` words long and have IDF
    weight `log(1 + items / items containing the shingle)`, which down-weights templates shared by many items. Windows
    are clipped to the text, so a text may be shorter than the item. Every text that meets this rule is found.

    Each distinct window size costs a pass over the words. Sizes are therefore rounded down to `size_bits` significant
    bits, by default by less than an eighth, and an item is indexed by its first and last window of that size.
    Matches with no window within Hamming distance `radius` are found by the shingle lookup.

    About `block_bytes` of items are broadcast at a time. `size_bits`, `radius` and `block_bytes` do not affect results.
    """

    min_similarity: float = 0.75
    shingle_words: int = 5
    radius: int = 11
    size_bits: int = 4
    block_bytes: int = 2 << 20

    def window_size(self, num_words: int) -> int:
        dropped_bits = max(num_words.bit_length() - self.size_bits, 0)
        return num_words >> dropped_bits << dropped_bits

    def shingles(self, words: Sequence[str]) -> set[str]:
        return set(_shingles(words, min(self.shingle_words, len(words))))

    def anchors(self, weights: Mapping[str, float]) -> set[str]:
        """Return enough of an item's highest-weight shingles that every matching window contains at least one."""
        sorted_shingles = sorted(weights, key=weights.get)
        # The tolerance accounts for rounding in similarity scores.
        min_weight = (self.min_similarity - 1e-9) * math.fsum(weights.values())
        return {
            shingle
            for shingle, cumulative_weight in zip(
                sorted_shingles, accumulate(map(weights.get, sorted_shingles))
            )
            if cumulative_weight >= min_weight
        }


class HammingIndex:
    """Index for finding all 64-bit fingerprints within Hamming distance `radius` of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        block_values = np.arange(_BLOCK_VALUES)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // _BLOCKS]
        neighbour_keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self.radius = radius
        self.counts = np.bincount(
            neighbour_keys, minlength=_BLOCKS * _BLOCK_VALUES
        ).astype(np.int32)
        self.filled, self.starts = self.counts > 0, sizes_to_offsets(
            self.counts
        ).astype(np.int32)
        self.entries = (
            np.argsort(neighbour_keys) // (len(flip_masks) * _BLOCKS)
        ).astype(np.int32)
        self.fingerprints = fingerprints

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (query indices, entry indices). The same pair may appear once per block."""
        for batch_start in range(0, len(queries), _WINDOW_BATCH_SIZE):
            batch = queries[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            keys = _block_keys(batch)
            hits = np.flatnonzero(self.filled.take(keys))
            starts = self.starts.take(keys[hits])
            counts = self.counts.take(keys[hits])
            for chunk in slice_by_weight(counts, _PAIR_BATCH_SIZE):
                query_indices = np.repeat(hits[chunk] // _BLOCKS, counts[chunk])
                entry_indices = self.entries.take(
                    concat_ranges(starts[chunk], counts[chunk])
                )
                within_radius = (
                    np.bitwise_count(
                        batch[query_indices] ^ self.fingerprints.take(entry_indices)
                    )
                    <= self.radius
                )
                if within_radius.any():
                    yield batch_start + query_indices[within_radius], entry_indices[
                        within_radius
                    ]


class ShingleIndex:
    """Index for exact-match lookup of 64-bit hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.entries = np.argsort(hashes)
        self.hashes = hashes[self.entries]
        self.filled = np.zeros(1 << _FILTER_BITS, bool)
        self.filled[hashes >> 64 - _FILTER_BITS] = True

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (query indices, entry indices), in ascending order of query index."""
        hits = np.flatnonzero(
            self.filled.take((queries >> 64 - _FILTER_BITS).view(np.int64))
        )
        starts = np.searchsorted(self.hashes, queries[hits])
        counts = np.searchsorted(self.hashes, queries[hits], "right") - starts
        for chunk in slice_by_weight(counts, _PAIR_BATCH_SIZE):
            yield np.repeat(hits[chunk], counts[chunk]), self.entries.take(
                concat_ranges(starts[chunk], counts[chunk])
            )


class BenchmarkIndex:
    """Tokenized items, searched with one `HammingIndex` per window size and one `ShingleIndex` per shingle size.

    `doc_frequencies` maps each shared shingle to how many of the full benchmark's `item_count` items contain it.
    """

    def __init__(
        self,
        items: pa.Table,
        doc_frequencies: Mapping[str, int],
        item_count: int,
        config: WindowSearchConfig,
    ) -> None:
        words = split_words(plain(items["text"].combine_chunks()))
        hashes = words.hashes()
        self.method = config
        self.item_ids = items["item_id"].to_pylist()
        self.items = [
            words.spelled(start, end) for start, end in pairwise(words.bounds)
        ]
        self.holders = doc_frequencies
        self.item_count = item_count
        self.reaches = np.diff(words.bounds) + np.diff(words.bounds) // 8 * 2

        windows = defaultdict(list)
        anchors = defaultdict(list)
        for item_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            if size := config.window_size(end - start):
                ((_, fingerprints),) = window_fingerprints(hashes[start:end], [size])
                windows[size] += [
                    (fingerprints[offset], (item_index, offset))
                    for offset in {0, end - start - size}
                ]
                shingle_size, anchor_shingles = min(
                    config.shingle_words, end - start
                ), config.anchors(self._weights(item_index))
                shingle_hashes = dict(
                    zip(
                        _shingles(self.items[item_index], shingle_size),
                        ngram_hashes(hashes[start:end], shingle_size),
                    )
                )
                anchors[shingle_size] += [
                    (shingle_hashes[shingle], item_index) for shingle in anchor_shingles
                ]
        self.fingerprints = {
            size: np.array([fingerprint for fingerprint, _ in entries])
            for size, entries in windows.items()
        }
        self.origins = {
            size: np.array([origin for _, origin in entries])
            for size, entries in windows.items()
        }
        self.anchors = {
            size: np.array([anchor_hash for anchor_hash, _ in entries])
            for size, entries in anchors.items()
        }
        self.anchored = {
            size: np.array([item_index for _, item_index in entries])
            for size, entries in anchors.items()
        }

    def new_search(self) -> MetricFunction:
        """Return a function that checks text batches for contamination. Lookup tables are built on the executor."""
        hamming_indexes = {
            size: HammingIndex(fingerprints, self.method.radius)
            for size, fingerprints in self.fingerprints.items()
        }
        shingle_indexes = {
            size: ShingleIndex(anchor_hashes)
            for size, anchor_hashes in self.anchors.items()
        }

        def search(texts: pa.StringArray) -> tuple[list, list, list]:
            words = split_words(plain(texts))
            hashes = words.hashes()
            word_to_row = parent_indices(words.bounds)
            best_scores = [{} for _ in range(len(texts))]
            candidates = chain(
                self._close_windows(hashes, word_to_row, hamming_indexes),
                self._around_anchors(hashes, word_to_row, shingle_indexes),
            )
            for row_index, item_index, start, end in candidates:
                if best_scores[row_index].get(item_index) != 1:
                    span_words = words.spelled(
                        max(start, words.bounds[row_index]),
                        min(end, words.bounds[row_index + 1]),
                    )
                    similarity = self._similarity(item_index, span_words)
                    if similarity >= max(
                        self.method.min_similarity,
                        best_scores[row_index].get(item_index, 0),
                    ):
                        best_scores[row_index][item_index] = similarity
            item_ids = [
                list(
                    dict.fromkeys(
                        self.item_ids[item_index] for item_index in sorted(matches)
                    )
                )
                for matches in best_scores
            ]
            return (
                [bool(matches) for matches in best_scores],
                item_ids,
                [max(matches.values(), default=0.0) for matches in best_scores],
            )

        return search

    def _close_windows(
        self,
        hashes: np.ndarray,
        word_to_row: np.ndarray,
        hamming_indexes: dict[int, HammingIndex],
    ) -> _CandidateSpans:
        """Yield a padded, item-aligned candidate span for each window within the Hamming radius of an item."""
        for batch_start in range(
            0, len(hashes) if hamming_indexes else 0, _WORD_BATCH_SIZE
        ):
            candidates = set()
            batch_hashes = hashes[
                batch_start : batch_start + _WORD_BATCH_SIZE + max(hamming_indexes) - 1
            ]
            for size, fingerprints in window_fingerprints(
                batch_hashes, list(hamming_indexes)
            ):
                for window_indices, entry_indices in hamming_indexes[size].search(
                    fingerprints[:_WORD_BATCH_SIZE]
                ):
                    in_same_text = (
                        word_to_row[batch_start + window_indices]
                        == word_to_row[batch_start + window_indices + size - 1]
                    )
                    start, (item_index, offset) = (
                        batch_start + window_indices[in_same_text],
                        self.origins[size][entry_indices[in_same_text]].T,
                    )
                    candidates.update(
                        zip(
                            word_to_row[start].tolist(),
                            item_index.tolist(),
                            (start - offset).tolist(),
                        )
                    )
            for row_index, item_index, start in candidates:
                padded_start = start - len(self.items[item_index]) // 8
                yield row_index, item_index, padded_start, padded_start + self.reaches[
                    item_index
                ]

    def _around_anchors(
        self,
        hashes: np.ndarray,
        word_to_row: np.ndarray,
        shingle_indexes: dict[int, ShingleIndex],
    ) -> _CandidateSpans:
        """Yield spans covering every window that contains an item's anchor shingle, merging spans of nearby anchors."""
        for size, shingle_index in shingle_indexes.items():
            for positions, entry_indices in shingle_index.search(
                ngram_hashes(hashes, size)
            ):
                in_same_text = (
                    word_to_row[positions] == word_to_row[positions + size - 1]
                )
                positions = positions[in_same_text]
                item_indices = self.anchored[size][entry_indices[in_same_text]]
                order = np.argsort(item_indices, kind="stable")
                positions = positions[order]
                item_indices = item_indices[order]
                row_indices = word_to_row[positions]
                padded_sizes = self.reaches[item_indices]
                cluster_ids = np.cumsum(np.diff(positions, prepend=0) > padded_sizes)
                starts = positions + size - padded_sizes
                ends = positions + padded_sizes
                for run_start, run_end in pairwise(
                    run_offsets(item_indices, row_indices, cluster_ids).tolist()
                ):
                    yield row_indices[run_start], item_indices[run_start], starts[
                        run_start
                    ], ends[run_end - 1]

    def _weights(self, item_index: int) -> dict[str, float]:
        item_shingles = _shingles(
            self.items[item_index],
            min(self.method.shingle_words, len(self.items[item_index])),
        )
        return {
            shingle: math.log1p(self.item_count / self.holders.get(shingle, 1))
            for shingle in item_shingles
        }

    def _similarity(self, item_index: int, span_words: list[str]) -> float:
        """Return the maximum fraction of the item's shingle weight contained in any padded window of the span."""
        shingle_size = min(self.method.shingle_words, len(self.items[item_index]))
        weights = self._weights(item_index)
        shingles = _shingles(span_words, shingle_size)
        shingles_per_window = int(self.reaches[item_index]) - shingle_size + 1
        # Use fixed-point integers so the running sum stays exact regardless of span length.
        scaled_weights = {
            shingle: int(math.ldexp(weight, 64)) for shingle, weight in weights.items()
        }
        window_counts = Counter()
        window_weight = 0
        max_weight = 0
        for incoming, outgoing in zip(
            shingles, chain([None] * shingles_per_window, shingles)
        ):
            if outgoing in scaled_weights:
                window_counts[outgoing] -= 1
                window_weight -= (
                    0 if window_counts[outgoing] else scaled_weights[outgoing]
                )
            if incoming in scaled_weights:
                window_weight += (
                    0 if window_counts[incoming] else scaled_weights[incoming]
                )
                window_counts[incoming] += 1
                max_weight = max(max_weight, window_weight)
        return round(max_weight / sum(scaled_weights.values()), 12)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WindowSearchConfig = WindowSearchConfig(),
) -> DataFrame:
    """Add a `contaminated` flag, the sorted matching `item_ids`, and their highest `similarity` to every row.

    `benchmark` must have `item_id` and `text` columns. If its measured size fits in one block, the documents are not
    shuffled; otherwise they are scanned once per block and the matches are joined back. Matching ignores case and
    punctuation. Documents and items whose text is null, empty or has no words never match. Uncontaminated rows get
    empty `item_ids` and similarity 0. Null item ids are retained and sorted last. Duplicate items count once, while
    duplicate rows are preserved. Existing columns with the output names are replaced. Empty input gives empty output.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    ).toDF("item_id", "text")
    items_df = items_df.filter("text IS NOT NULL").distinct()
    item_count, total_bytes = items_df.agg(
        F.count("*"), F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()
    num_blocks = (total_bytes or 0) // config.block_bytes + 1
    indexes = _build_indexes(items_df, item_count, num_blocks, config)
    if num_blocks == 1:
        return with_text_metrics(docs, _CONTAMINATION_SCHEMA, next(indexes).new_search)

    digest = F.sha2(F.col("text").cast("string"), 256).alias("digest")
    texts_df = docs.select("text")
    block_matches = (
        with_text_metrics(texts_df, _CONTAMINATION_SCHEMA, index.new_search).filter(
            "contaminated"
        )
        for index in indexes
    )
    matches_df = union_by_name(
        materialize(block_df.select(digest, "item_ids", "similarity"), "hits")
        for block_df in block_matches
    )
    item_ids = F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    merged_df = summarize(
        matches_df,
        ["digest"],
        {"item_ids": item_ids, "similarity": F.max("similarity")},
    )
    keyed_df = docs.drop("contaminated", "item_ids", "similarity").select(
        digest, F.struct("*").alias("row")
    )
    return skew_safe_join(
        keyed_df, materialize(merged_df, "hits"), ["digest"], "left"
    ).selectExpr(
        "row.*",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(similarity, 0) AS similarity",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WindowSearchConfig = WindowSearchConfig(),
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    flagged_df = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, config
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def window_fingerprints(
    word_hashes: np.ndarray, window_sizes: Sequence[int]
) -> list[tuple[int, np.ndarray]]:
    """Compute the SimHash (bitwise majority of the bigram hashes) of every sliding window of each size.

    A single-word window uses that word's hash. Prefix sums for several bit positions are packed into one machine word.
    The counters overflow into each other, but their differences over a window are exact.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes))
    bigram_hashes = ngram_hashes(word_hashes, 2)
    fingerprints_by_size = {
        size: np.empty(max(len(word_hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
        if size > 1
    }
    for batch_start in range(0, len(bigram_hashes), _WINDOW_BATCH_SIZE):
        batch_hashes = bigram_hashes[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + max(window_sizes)
        ]
        bits = (
            np.unpackbits(batch_hashes.view(np.uint8))
            .reshape(-1, 64)
            .astype(counter_dtype, copy=False)
            .view(np.uint64)
        )
        prefix_sums = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=prefix_sums[1:])
        for size, fingerprints in fingerprints_by_size.items():
            majority = (prefix_sums[size - 1 :] - prefix_sums[: 1 - size]).view(
                counter_dtype
            ) > (size - 1) // 2
            fingerprints[batch_start : batch_start + len(majority)] = np.packbits(
                majority
            ).view(np.uint64)
    return [
        (size, fingerprints_by_size.get(size, word_hashes)) for size in window_sizes
    ]


def _build_indexes(
    items_df: DataFrame, item_count: int, num_blocks: int, config: WindowSearchConfig
) -> Iterator[BenchmarkIndex]:
    """Yield one index per block of items, with shingle weights computed over the full benchmark."""

    def extract_shingles(texts: pa.StringArray) -> list[list[list[str]]]:
        words = split_words(plain(texts))
        return [
            [
                list(config.shingles(words.spelled(start, end)))
                for start, end in pairwise(words.bounds)
            ]
        ]

    bucketed_df = items_df.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    )
    bucketed_df = materialize(
        with_text_metrics(
            bucketed_df, "shingles array<string>", lambda: extract_shingles
        ),
        "items",
    )
    shingles_df = bucketed_df.select("block", F.explode("shingles").alias("shingle"))
    frequencies_df = shingles_df.groupBy("shingle").agg(
        F.count("*").alias("items"), F.collect_set("block").alias("blocks")
    )
    frequencies_df = materialize(frequencies_df.filter("items > 1"), "holders")
    for block_id in range(num_blocks):
        block_items = (
            bucketed_df.filter(F.col("block") == block_id)
            .select("item_id", "text")
            .toArrow()
            .sort_by("item_id")
        )
        block_frequencies_df = frequencies_df.filter(
            F.array_contains("blocks", block_id)
        ).select("shingle", "items")
        yield BenchmarkIndex(
            block_items, dict(block_frequencies_df.collect()), item_count, config
        )


def _shingles(words: Sequence[str], size: int) -> list[str]:
    return list(map(" ".join, zip(*(words[offset:] for offset in range(size)))))


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Encode the index and value of each fingerprint block as a single integer lookup key."""
    keys = np.tile(np.arange(_BLOCKS) * _BLOCK_VALUES, len(fingerprints))
    keys += np.ascontiguousarray(fingerprints).view(np.uint16)
    return keys
