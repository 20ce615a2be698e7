"""Suffix array index over the windows of one corpus shard, using the logarithmic method (Bentley and Saxe, 1980).

The index only needs to detect duplicate windows, so suffixes are sorted by their first `window` bytes only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from sparkprep.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets


class Spans(NamedTuple):
    """Byte ranges in documents. `end` is exclusive."""

    doc_id: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Fragments(NamedTuple):
    """Document spans and their concatenated bytes."""

    spans: Spans
    data: np.ndarray

    @staticmethod
    def joined(parts: Iterable[Fragments]) -> Fragments:
        spans, data = zip(*parts)
        return Fragments(Spans(*map(np.concatenate, zip(*spans))), np.concatenate(data))


class SuffixArrayLevel(NamedTuple):
    """A suffix array over one or more `batches` of fragments. Each window is kept only for its smallest document id.

    `heads` holds the 16-byte prefix of each suffix, which resolves most comparisons without reading the fragments.
    """

    fragments: Fragments
    suffixes: np.ndarray
    heads: np.ndarray
    batches: int


def find_repeated_spans(batches: Iterable[Fragments], window: int) -> Iterator[Spans]:
    """Yield the spans covered by windows that also occur in a document with a smaller id, across all batches.

    Each batch gets its own suffix array, which is merge-scanned against every level, smallest first. Levels with the
    same batch count are combined, like carries in a binary counter, so the number of levels is logarithmic.
    """
    levels: list[SuffixArrayLevel] = []
    for batch in batches:
        current, repeats = _deduplicate_windows(
            _build_first_level(batch, window), window
        )
        yield repeats
        larger_levels = []
        for level in levels:
            merged, repeats = _deduplicate_windows(
                _merged(level, current, window), window
            )
            yield repeats
            if level.batches == current.batches:
                current = merged
            else:
                boundary = len(level.fragments.data)
                old_idx = np.flatnonzero(merged.suffixes < boundary)
                new_idx = np.flatnonzero(merged.suffixes >= boundary)
                larger_levels.append(
                    level._replace(
                        suffixes=merged.suffixes.take(old_idx),
                        heads=merged.heads.take(old_idx),
                    )
                )
                current = current._replace(
                    suffixes=merged.suffixes.take(new_idx) - boundary,
                    heads=merged.heads.take(new_idx),
                )
        levels = [current, *larger_levels]


def build_suffix_array(fragments: Fragments, window: int) -> np.ndarray:
    """Return the start offsets of all windows contained in a fragment, in lexicographic byte order."""
    return _build_first_level(fragments, window).suffixes


def _build_first_level(fragments: Fragments, window: int) -> SuffixArrayLevel:
    """Build a single-batch level by radix sorting the prefixes, comparing full windows only to break ties."""
    sizes = fragments.spans.end - fragments.spans.start
    suffixes = concat_ranges(sizes_to_offsets(sizes)[:-1], sizes - window + 1)
    heads = _sliding_view(fragments.data, "S16")[suffixes]
    halves = heads.view(">u8").astype(np.uint64).reshape(-1, 2)

    # Pack each radix digit and its suffix index into one integer, since sorting values is much faster than argsort.
    index_bits = len(suffixes).bit_length()
    shifts = range(0, 128, 64 - index_bits)
    digits = [
        _extract_bits(halves, shift) >> index_bits << index_bits for shift in shifts
    ]
    order = indices = np.arange(len(suffixes))
    for digit in reversed(digits):
        keys = digit.take(order) | indices.view(np.uint64)
        keys.sort()
        order = order.take(keys.view(np.int64) & (1 << index_bits) - 1)
    return _break_ties(
        SuffixArrayLevel(fragments, suffixes.take(order), heads.take(order), 1), window
    )


def _find_ties(heads: np.ndarray) -> np.ndarray:
    """Return a mask indicating, for each prefix except the last, whether it equals the next."""
    high, low = heads.view(np.uint64).reshape(-1, 2).T
    return (high[1:] == high[:-1]) & (low[1:] == low[:-1])


def _break_ties(level: SuffixArrayLevel, window: int) -> SuffixArrayLevel:
    """Sort tied suffixes in place by their full windows. The level must already be sorted by prefix."""
    is_tied = np.zeros(len(level.suffixes) + 1, bool)
    is_tied[1:-1] = _find_ties(level.heads)
    tied_idx = np.flatnonzero(is_tied[:-1] | is_tied[1:])
    level.suffixes[tied_idx] = _sort_suffixes(
        level.fragments.data, level.suffixes[tied_idx], window
    )
    return level


def _extract_bits(heads: np.ndarray, shift: int) -> np.ndarray:
    """Extract 64 bits starting at bit `shift` from each (high, low) integer pair."""
    return (
        heads[:, 0] << shift | heads[:, 1] >> 64 - shift
        if shift < 64
        else heads[:, 1] << shift - 64
    )


def _sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding window view of `data` with one `dtype` value at each byte offset where a full value fits."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def _sort_suffixes(data: np.ndarray, suffixes: np.ndarray, window: int) -> np.ndarray:
    return suffixes[
        np.argsort(_sliding_view(data, f"S{window}")[suffixes], kind="stable")
    ]


def _merged(
    first: SuffixArrayLevel, second: SuffixArrayLevel, window: int
) -> SuffixArrayLevel:
    fragments = Fragments.joined([first.fragments, second.fragments])
    suffixes = np.concatenate(
        [first.suffixes, second.suffixes + len(first.fragments.data)]
    )
    heads = np.concatenate([first.heads, second.heads])
    # The stable sort detects and merges presorted runs, so merging two suffix arrays takes one linear pass.
    order = np.argsort(heads, kind="stable")
    return _break_ties(
        SuffixArrayLevel(
            fragments,
            suffixes.take(order),
            heads.take(order),
            first.batches + second.batches,
        ),
        window,
    )


def _deduplicate_windows(
    level: SuffixArrayLevel, window: int
) -> tuple[SuffixArrayLevel, Spans]:
    """Keep each window only for its smallest document id. Return the deduplicated level and the removed spans."""
    (spans, data), suffixes = level.fragments, level.suffixes
    candidates = np.flatnonzero(_find_ties(level.heads))
    windows = _sliding_view(data, f"S{window}")
    equals_previous = np.zeros(len(suffixes) + 1, bool)
    equals_previous[candidates + 1] = (
        windows[suffixes[candidates]] == windows[suffixes[candidates + 1]]
    )

    match_idx = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
    sizes = spans.end - spans.start
    offset_to_fragment = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    doc_ids = spans.doc_id[offset_to_fragment[suffixes[match_idx]]]
    is_run_start = ~equals_previous[match_idx]
    duplicate_idx = match_idx[
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    ]

    duplicate_offsets = np.sort(suffixes[duplicate_idx])
    runs = run_offsets(duplicate_offsets - np.arange(len(duplicate_offsets)))
    run_starts = duplicate_offsets[runs[:-1]]
    fragment_idx = offset_to_fragment[run_starts]
    start = (
        spans.start[fragment_idx] + run_starts - sizes_to_offsets(sizes)[fragment_idx]
    )
    repeats = Spans(
        spans.doc_id[fragment_idx],
        spans.variant[fragment_idx],
        start,
        start + np.diff(runs) - 1 + window,
    )
    return (
        level._replace(
            suffixes=np.delete(suffixes, duplicate_idx),
            heads=np.delete(level.heads, duplicate_idx),
        ),
        repeats,
    )
