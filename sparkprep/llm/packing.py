"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced by two
unpacked pieces if they leave less unused space. These choices depend only on how many pieces of each length remain,
so the plan is computed once from the corpus-wide length histogram, one run of identical patterns at a time.
Spark then ranks the pieces and looks up the slot for each rank. No capacity is wasted at partition boundaries.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from sparkprep.llm.texts import map_batches, iter_row_chunks
from sparkprep.llm.tokenizing import build_encoder
from sparkprep.operators.ordering import POSITION, number_rows
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize

SEQUENCE_TOKENS = 4096

_CHUNK_BYTES = 2 << 20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, `ids` and `ids_crc32`
    (checksum of the ids as little-endian 32-bit integers). A null or empty text yields only the EOS token. Duplicate
    rows produce duplicate pieces, and null document ids are preserved. Other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(tokenizer_broadcast.value)
        for rows, texts in iter_row_chunks(batches, _CHUNK_BYTES):
            ids, doc_offsets = encode(texts)
            ids, doc_offsets = np.insert(
                ids, doc_offsets[1:], eos_token_id
            ), doc_offsets + np.arange(len(doc_offsets))
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = parent_indices(sizes_to_offsets(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_list_array(ids, piece_offsets),
                    "ids_crc32": [
                        zlib.crc32(ids[start:end].astype("<u4"))
                        for start, end in pairwise(piece_offsets.tolist())
                    ],
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>, ids_crc32 bigint"
    return map_batches(texts, tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within it, replacing any columns with those names.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; all its columns are preserved. Pieces are
    contiguous within a sequence. Those of equal length are assigned slots in order of `doc_id` (nulls first) and
    `piece`. Duplicate rows each get their own slot, and empty input gives an empty result.
    """
    # Row ids are only stable once materialized.
    numbered = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id(), F.struct("*")
    )
    materialized = materialize(numbered.toDF("row_no", "row"), "pieces")
    piece_lengths = materialized.select(
        "row_no", "row.length", "row.doc_id", "row.piece"
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots_broadcast = pieces.sparkSession.sparkContext.broadcast(
        _compute_slots(plan_sequences(histogram, capacity))
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def lookup_slot(ranks: pa.Array) -> pa.Array:
        first_ranks, first_sequence_ids, offsets = slots_broadcast.value
        ranks = ranks.to_numpy()
        slot_indices = np.searchsorted(first_ranks, ranks, side="right") - 1
        sequence_ids = (
            first_sequence_ids[slot_indices] + ranks - first_ranks[slot_indices]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[slot_indices]], ["sequence_id", "offset"]
        )

    ranked, _ = number_rows(piece_lengths, ["length", "doc_id", "piece", "row_no"])
    assignments = materialize(
        ranked.select("row_no", lookup_slot(POSITION).alias("slot")), "slots"
    )
    return skew_safe_join(materialized, assignments, ["row_no"]).select(
        "row.*", "slot.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return the packing plan as a list of (pattern of piece lengths, repeat count) pairs.

    Each pattern repeats until too few pieces of one of its lengths remain, so the size of the plan depends on
    `capacity` and not on the number of pieces.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    plan = []
    while remaining.any():
        available = remaining.copy()
        greedy = _fill_greedily(available, capacity)
        gap = capacity - sum(greedy)
        pair = (
            _find_best_pair(available, greedy[-1], greedy[-1] + gap)
            if gap and len(greedy) > 1
            else None
        )
        lengths = [*greedy[:-1], *pair] if pair else greedy

        used, required = Counter(lengths), Counter([*greedy, *(pair or ())])
        repeats = 1 + min(
            (remaining[length] - required[length]) // count
            for length, count in used.items()
        )
        remaining[list(used)] -= repeats * np.array(list(used.values()))
        plan.append((lengths, int(repeats)))
    return plan


def _fill_greedily(available: np.ndarray, free_space: int) -> list[int]:
    """Repeatedly take the longest piece that fits, decrementing the `available` counts in place."""
    lengths = []
    while len(candidates := np.flatnonzero(available[: free_space + 1])):
        length = int(candidates[-1])
        count = min(int(available[length]), free_space // length)
        lengths += [length] * count
        available[length] -= count
        free_space -= count * length
    return lengths


def _find_best_pair(
    available: np.ndarray, lower_bound: int, free_space: int
) -> tuple[int, int] | None:
    """Find the two available lengths with the largest sum in (`lower_bound`, `free_space`], most balanced on ties."""
    lengths = np.flatnonzero(available[:free_space])
    shorter = np.arange(np.searchsorted(lengths, free_space // 2, side="right"))
    longer = np.searchsorted(lengths, free_space - lengths[shorter], side="right") - 1
    sums = np.where(
        (longer > shorter) | (available[lengths[shorter]] > 1),
        lengths[shorter] + lengths[longer],
        0,
    )
    if sums.max(initial=0) <= lower_bound:
        return None
    best = np.flatnonzero(sums == sums.max())[-1]
    return int(lengths[longer[best]]), int(lengths[best])


def _compute_slots(
    plan: list[tuple[list[int], int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first piece rank, first sequence id and offset of each slot in each pattern, ordered by length."""
    start_ids = accumulate((repeats for _, repeats in plan), initial=0)
    slots = sorted(
        (length, start_id, offset, repeats)
        for (lengths, repeats), start_id in zip(plan, start_ids)
        for length, offset in zip(lengths, accumulate(lengths, initial=0))
    )
    _, first_sequence_ids, offset, repeats = np.array(slots, np.int64).reshape(-1, 4).T
    return sizes_to_offsets(repeats)[:-1], first_sequence_ids.copy(), offset.copy()
