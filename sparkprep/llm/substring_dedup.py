"""Exact substring deduplication: use suffix arrays to remove passages that appear in an earlier document.

Each window of the corpus is assigned to a shard by its minimizer, the short n-gram in it with the lowest hash
(Roberts et al., 2004). Identical windows therefore land in the same shard, and adjacent windows are usually shuffled
together as one fragment. Each shard indexes its fragments batch by batch in a logarithmic number of suffix arrays,
and the duplicates it finds are joined back to their documents as byte ranges. An oversized shard is not indexed;
its fragments are resharded using longer minimizers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm import parcels
from sparkprep.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    batch_by_weight,
    from_binary_array,
    mixed,
    parent_indices,
    concat_ranges,
    tune_malloc_threshold,
    run_offsets,
)
from sparkprep.llm.documents import with_document_key
from sparkprep.llm.suffix_index import Fragments, Spans, find_repeated_spans
from sparkprep.llm.texts import map_batches, iter_row_chunks
from sparkprep.operators.filters import filter_rows
from sparkprep.operators.sets import union_by_name
from sparkprep.operators.skew import get_shuffle_partitions
from sparkprep.session import shuffles_removed
from sparkprep.workspace import materialize

_MAX_DOC_ID = 2**63 - 1
_INITIAL_GRAM_BYTES = 12
_CHUNK_BYTES = 1 << 17
_SCANS_PER_BATCH = 32
_BUFFER_BYTES = 16 << 20
_MAX_SHARDS_PER_TASK = 64
# Reshard when a shard's compressed fragments reach this multiple of `shard_bytes`. The typical ratio is 2.
_OVERFLOW_FACTOR = 6
_MAX_FREQUENT_GRAMS = 1 << 20
# Minimum number of occurrences in the sample for an n-gram to count as frequent.
_SAMPLE_OCCURRENCES = 4

# Each row holds either the `Spans` to remove for one document bucket (`lane`), as int64s, or a fragment to reshard.
_RESULT_SCHEMA = "lane bigint, repeats binary, rank bigint, variant bigint, start bigint, text binary"
# The byte ranges to remove from a document, flattened as [start, end, start, end, ...].
_RANGES_SCHEMA = "rank bigint, variant bigint, edges array<int>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Deduplication settings. Only `window`, the minimum duplicate length in bytes, affects the result.

    There is roughly one shard per `shard_bytes` of text, and its fragments are indexed in batches of `batch_bytes`.
    Fragments overlap and are three to four times the size of the text before compression, so shards are processed
    in several `waves`, each of which frees its shuffle files before the next starts. Each task writes to at most
    `fan_out` destinations.
    """

    window: int = 50
    shard_bytes: int = 1 << 20
    batch_bytes: int = 1 << 20
    waves: int = 2
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if self.window < 16:
            raise ValueError("a window has at least 16 bytes")

    @property
    def gram_sizes(self) -> list[int]:
        """The minimizer length in bytes for each sharding round, aligned to 32-bit words."""
        return sorted(
            {
                max(self.window * thirds // 12 * 4, _INITIAL_GRAM_BYTES)
                for thirds in (0, 2, 3)
            }
        )


class _ShardingPlan(NamedTuple):
    """Plan for sharding `size` bytes of text by n-grams of `gram` bytes, with `frequent` n-grams ranked last."""

    size: int
    gram: int
    frequent: np.ndarray


def remove_repeats(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every byte covered by a window of UTF-8 bytes that also occurs in a document with a smaller id.

    Returns `doc_id`, the original `n_bytes`, the maximal `removed` ranges (`start` and exclusive `end`), and the
    `kept` bytes, which may begin or end mid-character. Windows are compared on the original input and never span
    documents. Duplicates within a document, or between documents with the same id, are retained. Null text is treated
    as empty, and a null id as the largest id. Rows with the same id and text are deduplicated. Other columns are
    ignored, and empty input produces empty output.
    """
    rank = F.coalesce("doc.doc_id", F.lit(_MAX_DOC_ID)).alias("rank")
    corpus = with_document_key(docs).select("doc.doc_id", rank, "doc.variant", "text")
    repeat_dfs, pending = [], corpus.select(
        "rank", "variant", F.lit(0).cast("bigint").alias("start"), "text"
    )
    for gram in search.gram_sizes:
        pending_bytes = pending.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        if repeat_dfs and not pending_bytes:
            break
        plan = _ShardingPlan(
            pending_bytes, gram, _frequent_grams(pending, gram, search)
        )
        with shuffles_removed(docs.sparkSession):
            wave_dfs = [
                materialize(_find_repeats(pending, plan, search, wave), "repeats")
                for wave in range(search.waves)
            ]
        resolved, pending = filter_rows(union_by_name(wave_dfs), "repeats IS NOT NULL")
        repeat_dfs.append(resolved.select("lane", "repeats"))

    buckets = union_by_name(repeat_dfs).repartition("lane").sortWithinPartitions("lane")
    # The collected list is bounded because a document has fewer ranges than bytes.
    ranges_by_doc = (
        map_batches(buckets, _group_ranges_by_document, _RANGES_SCHEMA)
        .repartition("rank", "variant")
        .groupBy("rank", "variant")
    )
    joined = corpus.join(
        ranges_by_doc.agg(F.flatten(F.collect_list("edges")).alias("edges")),
        ["rank", "variant"],
        "left",
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(joined.select("doc_id", "text", "edges"), _remove_ranges, schema)


def _gram_hashes(data: np.ndarray, gram: int, step: int = 1) -> np.ndarray:
    """Return a 31-bit hash of the `gram` bytes at every `step`-th position."""
    hashes = np.zeros(len(range(0, len(data) - gram + 1, step)), np.uint32)
    for offset in range(0, gram, 4) if len(hashes) else ():
        hashes += np.ndarray(len(hashes), "<u4", data, offset, (step,))
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
    return hashes >> 1


def _frequent_grams(
    corpus: DataFrame, gram: int, search: SubstringDedupConfig
) -> np.ndarray:
    """Return a mask, indexed by low hash bits, of the n-grams that could fill an eighth of a shard as minimizers.

    These n-grams are ranked last to reduce skew: windows around a common phrase are sharded by their rarer n-grams.
    """
    step = max(1, search.shard_bytes // (8 * search.window * _SAMPLE_OCCURRENCES)) | 1

    def sample_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_row_chunks(batches):
            hashes = _gram_hashes(from_binary_array(texts)[0], gram, step)
            yield pa.record_batch({"gram": hashes.astype(np.int32)})

    counts = (
        map_batches(corpus.select("text"), sample_grams, "gram int")
        .groupBy("gram")
        .count()
    )
    top_grams = (
        counts.filter(F.col("count") >= _SAMPLE_OCCURRENCES)
        .orderBy(F.desc("count"))
        .limit(_MAX_FREQUENT_GRAMS)
    )
    hashes = top_grams.toArrow()["gram"].to_numpy()
    is_frequent = np.zeros(16 << len(hashes).bit_length(), bool)
    is_frequent[hashes % len(is_frequent)] = True
    return is_frequent


def _find_repeats(
    texts: DataFrame, plan: _ShardingPlan, search: SubstringDedupConfig, wave: int
) -> DataFrame:
    """Search the shards of one wave for duplicates and return rows matching `_RESULT_SCHEMA`."""
    min_shards = plan.size // (search.shard_bytes * search.waves) + 1
    min_tasks = min(
        get_shuffle_partitions(texts.sparkSession), plan.size // _CHUNK_BYTES + 1
    )
    num_tasks = max(min_tasks, math.ceil(min_shards / _MAX_SHARDS_PER_TASK))
    num_shards = math.ceil(min_shards / num_tasks) * num_tasks
    widths = parcels.route_widths(num_shards, search.fan_out)
    byte_limit = (
        _OVERFLOW_FACTOR * search.shard_bytes
        if plan.gram < search.gram_sizes[-1]
        else math.inf
    )

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_row_chunks(batches, _CHUNK_BYTES)
        return parcels.serialize_fragments(
            (
                _extract_fragments(*chunk, search, plan, num_shards, wave)
                for chunk in chunks
            ),
            widths[0],
        )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tune_malloc_threshold()
        repeats = []
        for result in (
            part
            for route in parcels.group_by_route(batches)
            for part in _search_shard(*route, search, byte_limit)
        ):
            if isinstance(result, Fragments):
                yield _fragments_to_batch(result)
                continue
            repeats.append(result)
            if len(repeats) == _SCANS_PER_BATCH:
                yield _bucket_repeats(repeats, search.fan_out)
                repeats = []
        if repeats:
            yield _bucket_repeats(repeats, search.fan_out)

    payloads = map_batches(
        texts.select("rank", "variant", "start", "text"),
        build_payloads,
        parcels.PAYLOAD_SCHEMA,
    )
    return map_batches(
        parcels.shuffle_to_shards(payloads, widths, num_shards, num_tasks),
        search_shards,
        _RESULT_SCHEMA,
    )


def _minimizers(data: np.ndarray, window: int, plan: _ShardingPlan) -> np.ndarray:
    """Return the minimum n-gram hash in the window starting at each position."""
    hashes = _gram_hashes(data, plan.gram)
    hashes |= (
        plan.frequent.take(hashes & len(plan.frequent) - 1).astype(np.uint32) << 31
    )
    covered = 1
    grams_per_window = window - plan.gram + 1
    while covered < grams_per_window:
        shift = min(covered, grams_per_window - covered)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        covered = covered + shift
    return hashes


def _extract_fragments(
    rows: pa.RecordBatch,
    texts: pa.Array,
    search: SubstringDedupConfig,
    plan: _ShardingPlan,
    num_shards: int,
    wave: int,
) -> parcels.ShardedFragments:
    """Extract runs of consecutive windows that share a minimizer, keeping only those assigned to `wave`."""
    data, offsets = from_binary_array(texts)
    minimizers = _minimizers(data, search.window, plan)
    windows_end = np.maximum(offsets[1:] - search.window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[run_offsets(minimizers)] = is_boundary[offsets] = is_boundary[
        windows_end
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    row_idx = parent_indices(np.searchsorted(boundaries, offsets))
    runs = np.flatnonzero(boundaries[:-1] < windows_end[row_idx])
    wave_ids, shard_ids = np.divmod(
        mixed(minimizers[boundaries[runs]].astype(np.uint64))
        % (num_shards * search.waves),
        num_shards,
    )
    runs = runs[wave_ids == wave]
    shard_ids = shard_ids[wave_ids == wave].astype(np.int64)

    row_idx = row_idx[runs]
    sizes = np.diff(boundaries)[runs] + search.window - 1
    start = rows["start"].to_numpy()[row_idx] + boundaries[runs] - offsets[row_idx]
    spans = Spans(
        rows["rank"].to_numpy()[row_idx],
        rows["variant"].to_numpy()[row_idx],
        start,
        start + sizes,
    )
    return parcels.ShardedFragments(
        shard_ids, Fragments(spans, data.take(concat_ranges(boundaries[runs], sizes)))
    )


def _search_shard(
    route: int,
    payloads: Iterator[bytes],
    search: SubstringDedupConfig,
    byte_limit: float,
) -> Iterator[Spans | Fragments]:
    """Return a shard's duplicate spans, or all its fragments for resharding if its payloads reach `byte_limit`."""
    if route < 0:
        return (
            parcels.deserialize_fragments(payload).fragments.spans
            for payload in payloads
        )
    buffered = next(batch_by_weight(payloads, len, byte_limit))
    deserialized = (
        parcels.deserialize_fragments(payload).fragments
        for payload in chain(buffered, payloads)
    )
    if sum(map(len, buffered)) >= byte_limit:
        return deserialized
    batches = batch_by_weight(
        deserialized, lambda fragments: len(fragments.data), search.batch_bytes
    )
    return find_repeated_spans(map(Fragments.joined, batches), search.window)


def _bucket_repeats(span_batches: list[Spans], num_buckets: int) -> pa.RecordBatch:
    """Bucket duplicate spans by document hash and return one row per bucket (`lane`).

    A passage is spread across shards, so with one row per document, each document's row count would grow with the
    number of tasks.
    """
    spans = Spans(*map(np.concatenate, zip(*span_batches)))
    bucket_ids = (
        mixed((spans.doc_id ^ spans.variant).view(np.uint64)) % num_buckets
    ).astype(np.int64)
    order = np.argsort(bucket_ids)
    runs = run_offsets(bucket_ids[order])
    span_matrix = np.stack(spans, axis=1)[order]
    repeats = to_binary_array(span_matrix, runs * span_matrix.itemsize * len(spans))
    null_fragment_columns = [
        *[pa.nulls(len(repeats), pa.int64())] * 3,
        pa.nulls(len(repeats), pa.binary()),
    ]
    return _build_result_batch(
        bucket_ids[order[runs[:-1]]], repeats, *null_fragment_columns
    )


def _fragments_to_batch(fragments: Fragments) -> pa.RecordBatch:
    (doc_id, variant, start, end), data = fragments
    null_repeat_columns = pa.nulls(len(start), pa.int64()), pa.nulls(
        len(start), pa.binary()
    )
    return _build_result_batch(
        *null_repeat_columns,
        doc_id,
        variant,
        start,
        to_binary_array(data, sizes_to_offsets(end - start)),
    )


def _build_result_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), ["lane", "repeats", "rank", "variant", "start", "text"]
    )


def _group_ranges_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group the spans in a task's buckets by document, yielding batches that match `_RANGES_SCHEMA`."""
    for buffers in batch_by_weight(
        (from_binary_array(batch["repeats"])[0] for batch in batches),
        len,
        _BUFFER_BYTES,
    ):
        span_matrix = (
            np.concatenate(buffers).view(np.int64).reshape(-1, len(Spans._fields))
        )
        doc_id, variant, start, end = span_matrix[
            np.lexsort((span_matrix[:, 1], span_matrix[:, 0]))
        ].T
        runs = run_offsets(doc_id, variant)
        endpoints = to_list_array(
            np.stack([start, end], axis=1).astype(np.int32).ravel(), 2 * runs
        )
        yield pa.record_batch(
            {
                "rank": doc_id[runs[:-1]],
                "variant": variant[runs[:-1]],
                "edges": endpoints,
            }
        )


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_chunks(batches, _CHUNK_BYTES):
        data, offsets = from_binary_array(texts)
        endpoint_counts = rows["edges"].value_lengths().fill_null(0).to_numpy()
        row_idx = parent_indices(sizes_to_offsets(endpoint_counts // 2))
        start, end = (
            rows["edges"].flatten().to_numpy().reshape(-1, 2).T + offsets[row_idx]
        )
        start, end = np.sort(start), np.sort(end)

        runs = run_offsets(row_idx, np.cumsum(start > np.roll(end, 1)))
        row_idx = row_idx[runs[:-1]]
        start = start[runs[:-1]]
        end = end[runs[1:] - 1]
        range_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        removed = pa.StructArray.from_arrays(
            [start - offsets[row_idx], end - offsets[row_idx]], ["start", "end"]
        )
        kept = to_binary_array(
            np.delete(data, concat_ranges(start, end - start)),
            offsets - sizes_to_offsets(end - start)[range_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(removed, range_offsets),
                "kept": kept,
            }
        )
