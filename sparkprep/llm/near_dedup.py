"""Near-duplicate detection with MinHash (Broder, 1997).

1. Compute a MinHash signature for each distinct text, using universal hash functions over its word shingles.
2. Bucket texts by band (locality-sensitive hashing, LSH) and compare the full signatures within each bucket.
3. Cluster the candidate pairs with the large-star/small-star connected components algorithm.
4. Verify pairs within each cluster by exact Jaccard similarity. The verified edges give the final components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from sparkprep.llm.components import find_connected_components
from sparkprep.llm.documents import with_document_key, exclude_documents
from sparkprep.llm.linking import link_similar_nodes
from sparkprep.llm.storing import Materializer, make_compact_materializer
from sparkprep.llm.texts import (
    ngram_hashes,
    map_batches,
    iter_row_chunks,
    split_words,
    with_text_metrics,
)
from sparkprep.operators.aggregate import summarize
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize, scratch

# Maximum false negative rate of the signature comparison for a pair at the similarity threshold.
_SIGNATURE_MISS_RATE = 1e-6


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `percent` / 100.
    LSH misses a pair of similarity s with probability `(1 - s ** rows) ** bands`: by default 1 in 50,000 at 0.75
    and 1 in 8 million at 0.8. A task compares about `tile_values` MinHash values or shingles at a time, or up to
    twice as many.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    rows: int = 5
    seed: int = 0
    tile_values: int = 400_000

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def shingle_hashes(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles and the per-text offsets into them."""
        words = split_words(pc.ascii_lower(texts))
        padded, starts, offsets = self._shingles(words.hashes(), words.bounds)
        return ngram_hashes(padded, self.shingle_words)[starts], offsets

    def sign(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.Array]:
        """Return each text's distinct shingle count and signature (the low 16 bits of each MinHash value)."""
        hashes, offsets = self.shingle_hashes(texts)
        shingle_counts = [
            len(run_offsets(np.sort(hashes[start:end]))) - 1
            for start, end in pairwise(offsets.tolist())
        ]

        # Multiply-add-shift hashing is strongly universal on 32-bit keys (Dietzfelbinger, 1996).
        hash_params = np.random.default_rng(self.seed).integers(
            1 << 64, size=(self.minima, 2), dtype=np.uint64
        )
        keys = hashes >> 32
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(hash_params), len(texts)), np.uint64)
        hashed = np.empty_like(keys)
        starts = offsets[non_empty]
        for i, (multiplier, increment) in enumerate(hash_params):
            np.add(np.multiply(keys, multiplier, out=hashed), increment, out=hashed)
            min_hashes[i, non_empty] = np.minimum.reduceat(hashed, starts)
        signatures = (min_hashes.T >> 32).astype(np.uint16)
        return np.array(shingle_counts), to_binary_array(
            signatures, np.arange(len(texts) + 1) * 2 * len(hash_params)
        )

    def least_agreement(self) -> int:
        """Return the number of equal MinHash values a candidate pair needs, given `_SIGNATURE_MISS_RATE`."""
        n, p = self.minima, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= _SIGNATURE_MISS_RATE for cdf in accumulate(binomial_pmf))

    def compare_sets(
        self, texts: pa.StringArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build an exact Jaccard similarity predicate for `texts`. Shingles are compared word by word, not by hash."""
        words = split_words(pc.ascii_lower(texts))
        padded, starts, offsets = self._shingles(words.ids + 1, words.bounds)
        shingle_word_ids = padded[starts[:, None] + np.arange(self.shingle_words)]
        encoded = to_binary_array(
            shingle_word_ids, np.arange(len(starts) + 1) * shingle_word_ids.strides[0]
        ).dictionary_encode()
        vocab_size = len(encoded.dictionary)
        entries = np.sort(
            parent_indices(offsets) * np.int64(vocab_size) + encoded.indices.to_numpy()
        )
        text_indices, shingle_ids = np.divmod(
            entries[run_offsets(entries)[:-1]], vocab_size
        )
        set_sizes = np.bincount(text_indices, minlength=len(texts))

        # Only shingles that occur in more than one text can contribute to an intersection.
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        shingle_ids, shared_counts = shingle_ids[is_shared], np.bincount(
            text_indices[is_shared], minlength=len(texts)
        )
        shared_offsets = sizes_to_offsets(shared_counts)

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            min_overlap = -(
                -self.percent
                * (set_sizes[row] + set_sizes[candidates])
                // (100 + self.percent)
            )
            probe_counts = np.where(
                np.minimum(shared_counts[row], shared_counts[candidates])
                >= min_overlap,
                shared_counts[candidates],
                0,
            )
            in_row = np.zeros(vocab_size, bool)
            in_row[shingle_ids[shared_offsets[row] : shared_offsets[row + 1]]] = True
            return (
                segment_sums(
                    in_row[
                        shingle_ids[
                            concat_ranges(shared_offsets[candidates], probe_counts)
                        ]
                    ],
                    sizes_to_offsets(probe_counts),
                    np.int32,
                )
                >= min_overlap
            )

        return is_similar

    def _shingles(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad short texts and return the padded words, shingle start indices and per-text shingle offsets."""
        word_counts = np.diff(offsets)
        padding = np.where(
            word_counts > 0, np.maximum(self.shingle_words - word_counts, 0), 0
        )
        shingle_counts = np.maximum(word_counts + padding - self.shingle_words + 1, 0)
        padded = np.insert(words, np.repeat(offsets[1:], padding), 0)
        return (
            padded,
            concat_ranges(sizes_to_offsets(word_counts + padding)[:-1], shingle_counts),
            sizes_to_offsets(shingle_counts),
        )


def near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Group near-duplicate documents into connected components and flag the one to keep in each.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept`.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than a shingle counts as one
    shingle. A null text, or one without words, has no shingles and matches nothing. The document with the smallest
    id in each component is kept; null ids sort last, and a hash of the text breaks ties between equal ids. Rows with
    the same id and text count as one document. Other columns are ignored, and empty input gives an empty result.
    """
    return _flag_duplicates(with_document_key(docs), method).select(
        "doc.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the input rows that `near_duplicates` flags as `kept`, unchanged."""
    corpus = with_document_key(docs)
    return exclude_documents(
        corpus, _flag_duplicates(corpus, method).filter("NOT kept")
    )


def _flag_duplicates(corpus: DataFrame, method: MinHash) -> DataFrame:
    with scratch() as persist_result:
        signatures = _compute_signatures(corpus, method)
        materializer = make_compact_materializer(signatures.count() * method.bands)
        signatures = _with_canonical_nodes(signatures, materializer)
        canonical_nodes = signatures.filter("node = original AND n_shingles > 0")
        with scratch() as persist_clusters:
            clusters = persist_clusters(
                find_connected_components(
                    _find_candidate_edges(
                        corpus, canonical_nodes, method, materializer
                    ),
                    materializer,
                )
            )
        components = find_connected_components(
            _find_verified_edges(
                corpus, canonical_nodes, clusters, method, materializer
            ),
            materializer,
        )

        doc_roots = skew_safe_join(
            signatures,
            components.withColumnRenamed("node", "original"),
            ["original"],
            "left",
        )
        doc_roots = doc_roots.select(
            "doc", "n_shingles", F.coalesce("root", "original").alias("root")
        )
        representative = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc"))["doc"]
        representatives = (
            doc_roots.groupBy("root")
            .agg(representative.alias("first"), F.count("*").alias("size"))
            .filter("size > 1")
        )
        joined = skew_safe_join(
            doc_roots, materializer(representatives, "firsts"), ["root"], "left"
        )
        representative = F.coalesce("first", "doc")
        is_kept = representative == F.col("doc")
        return persist_result(
            joined.select(
                "doc",
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def _compute_signatures(corpus: DataFrame, method: MinHash) -> DataFrame:
    """Compute a `node` id, MinHash `signature` and text `digest` for each document."""
    signatures = with_text_metrics(
        corpus.select("doc", "text"),
        "n_shingles bigint, signature binary",
        lambda: method.sign,
    )
    digest = F.unhex(F.sha2("text", 256))
    # Node ids are only stable once materialized.
    nodes = signatures.withColumns(
        {"digest": digest, "node": F.monotonically_increasing_id()}
    )
    return materialize(nodes.drop("text"), "signatures")


def _with_canonical_nodes(
    signatures: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add `original`, the canonical node among documents with identical text."""
    digest_groups = summarize(
        signatures.filter("n_shingles > 0"),
        ["digest"],
        {"original": F.min("node"), "n": F.count("*")},
    )
    group_members = skew_safe_join(
        signatures.select("digest", "node"),
        materializer(digest_groups.filter("n > 1"), "texts"),
        ["digest"],
    )
    duplicates = materializer(
        group_members.filter("node != original").select("node", "original"), "copies"
    )
    return skew_safe_join(signatures, duplicates, ["node"], "left").withColumn(
        "original", F.coalesce("original", "node")
    )


def _find_candidate_edges(
    corpus: DataFrame,
    canonical_nodes: DataFrame,
    method: MinHash,
    materializer: Materializer,
) -> DataFrame:
    band_bytes = 2 * method.rows
    min_matches = method.least_agreement()
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(method.bands)
    ]
    members = canonical_nodes.withColumns(
        {"group": F.explode(F.array(*band_hashes)), "weight": F.lit(method.minima)}
    )

    def compare_signatures(
        signatures: pa.Array,
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        min_hashes = (
            from_binary_array(signatures)[0]
            .view(np.uint16)
            .reshape(len(signatures), -1)
        )
        return (
            lambda row, candidates: (min_hashes[candidates] == min_hashes[row]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_matches
        )

    def find_isolated(nodes: DataFrame) -> DataFrame:
        return _find_isolated_nodes(
            _join_texts(nodes, corpus, canonical_nodes, materializer), method
        )

    signatures = canonical_nodes.select("node", F.col("signature").alias("payload"))
    return link_similar_nodes(
        members,
        signatures,
        compare_signatures,
        method.tile_values,
        find_isolated,
        materializer,
    )


def _find_verified_edges(
    corpus: DataFrame,
    canonical_nodes: DataFrame,
    clusters: DataFrame,
    method: MinHash,
    materializer: Materializer,
) -> DataFrame:
    cluster_nodes = clusters.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("node")
    )
    texts = _join_texts(cluster_nodes.distinct(), corpus, canonical_nodes, materializer)
    # Weight each text by at least the signature length to bound the number of members per tile.
    members = texts.withColumn("weight", F.greatest("n_shingles", F.lit(method.minima)))

    def find_isolated(nodes: DataFrame) -> DataFrame:
        return _find_isolated_nodes(
            skew_safe_join(texts, materializer(nodes, "crowd"), ["node"], "left_semi"),
            method,
        )

    payloads = texts.select("node", F.col("text").alias("payload"))
    return link_similar_nodes(
        members,
        payloads,
        method.compare_sets,
        method.tile_values,
        find_isolated,
        materializer,
    )


def _join_texts(
    nodes: DataFrame,
    corpus: DataFrame,
    canonical_nodes: DataFrame,
    materializer: Materializer,
) -> DataFrame:
    """Add `n_shingles` and `text` to distinct nodes."""
    node_docs = materializer(
        nodes.join(canonical_nodes.select("node", "doc", "n_shingles"), "node"), "nodes"
    )
    return materialize(
        skew_safe_join(corpus.select("doc", "text"), node_docs, ["doc"]).drop("doc"),
        "candidates",
    )


def _find_isolated_nodes(texts: DataFrame, method: MinHash) -> DataFrame:
    """Return the nodes with too many unshared shingles to match any of the other texts.

    This prunes texts that only share a long passage from an oversized group, in linear time.
    """

    def min_max_nodes_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_row_chunks(batches):
            hashes, offsets = method.shingle_hashes(chunk)
            order = np.argsort(hashes)
            nodes = rows["node"].to_numpy()[parent_indices(offsets)[order]]
            run_starts = run_offsets(hashes[order])[:-1]
            min_nodes = np.minimum.reduceat(nodes, run_starts)
            max_nodes = np.maximum.reduceat(nodes, run_starts)
            yield pa.record_batch(
                {
                    "shingle": hashes[order[run_starts]].view(np.int64),
                    "node": min_nodes,
                    "last": max_nodes,
                }
            )

    shingle_nodes = map_batches(
        texts.select("node", "text"),
        min_max_nodes_by_shingle,
        "shingle bigint, node bigint, last bigint",
    )
    unshared_shingles = summarize(
        shingle_nodes, ["shingle"], {"node": F.min("node"), "last": F.max("last")}
    ).filter("node = last")
    unshared_counts = (
        unshared_shingles.groupBy("node")
        .count()
        .join(texts.select("node", "n_shingles"), "node")
    )
    return unshared_counts.filter(
        100 * F.col("count") > (100 - method.percent) * F.col("n_shingles")
    ).select("node")
