"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations, groupby

from tokenizers import Tokenizer, models, pre_tokenizers

from sparkprep.llm.token_counts import UnigramVocabulary

_ASCII_LOWERCASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def component_min_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def near_duplicates(
    texts: Mapping[int, str | None],
) -> list[tuple[int, int, int, bool]]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= 75 * (len(a) + len(b) - overlap)

    roots = component_min_ids(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def repeats(
    texts: Mapping[int, str | None], window_size: int = 50
) -> list[tuple[int, int, list[tuple[int, int]], bytes]]:
    """Return each document's ID, byte size, removed ranges and remaining bytes after substring deduplication."""
    seen_windows, results = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, duplicate_mask = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        seen_windows.update(windows)
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                remaining_bytes,
            )
        )
    return results


def best_two_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Fill each sequence greedily, then search all remaining pairs for a tighter replacement for its last piece."""
    unpacked = sorted(lengths, reverse=True)
    sequences = []
    while unpacked:
        packed = []
        for length in list(unpacked):
            if sum(packed) + length <= capacity:
                packed.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(packed[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if packed[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(packed) > 1:
            unpacked.append(packed.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                packed.append(length)
                unpacked.remove(length)
            unpacked.sort(reverse=True)
        sequences.append(packed)
    return sequences


def sequence_piece_lengths(pieces: Iterable) -> list[list[int]]:
    """Return the piece lengths in each sequence, asserting that the pieces are contiguous."""
    sequences = []
    for _, sequence_pieces in groupby(
        sorted(pieces, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        sequences.append([])
        for piece in sequence_pieces:
            assert piece.offset == sum(sequences[-1])
            sequences[-1].append(piece.length)
    return sequences


def find_contained_items(
    texts: Mapping[int, str | None], items: Mapping[int, str]
) -> dict[int, list[int]]:
    """Map each document ID to the IDs of the items it contains as contiguous word sequences."""

    def normalize(text: str | None) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])

    normalized_items = {
        item_id: normalize(text) for item_id, text in sorted(items.items())
    }
    matches = defaultdict(list)
    for doc_id, text in texts.items():
        normalized_text = normalize(text)
        matches[doc_id] = [
            item_id
            for item_id, item in normalized_items.items()
            if item in normalized_text
        ]
    return matches


def pattern_spans(text: str | None) -> list[tuple[int, int, str]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def reference_token_counts(
    vocabulary: UnigramVocabulary, texts: Iterable[str | None]
) -> list[int]:
    """Count tokens with a Hugging Face Unigram tokenizer built from the same vocabulary."""
    fallback = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    pieces = [("<unk>", 0.0), *fallback, *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch_fast([text or "" for text in texts])
    ]
