"""Encode texts with a `tokenizers` file, caching each word's token ids per task when that gives identical results."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sparkprep.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    find_indices,
)
from sparkprep.llm.texts import split_words, to_string_list

Encoder = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
# Control character inserted between words so that many can be encoded in a single call.
_WORD_SEPARATOR = "\x01"
# If word-by-word encoding changes the ids for this text, fall back to encoding whole texts.
_PROBE_TEXT = f" It's  a\tPROBE. Yes, one.\r\nof 12 white-space\x0bkinds\x0c{_WORD_SEPARATOR} ¿señor? é ́e ΟΔΟΣ 中文\n\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_encoder(tokenizer_json: str) -> Encoder:
    """Build a function that maps texts to flat token ids and offsets, given the contents of a tokenizer JSON file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array(
        [
            _PROBE_TEXT,
            *(
                f"a {token.content} b"
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
    )
    if len(_encode_texts(tokenizer, [_WORD_SEPARATOR]).flatten()) == 1:
        encode_by_word = _WordEncoder(tokenizer).encode
        if to_list_array(*encode_by_word(probe)) == _encode_texts(
            tokenizer, to_string_list(probe)
        ):
            return encode_by_word
    return lambda texts: from_list_array(
        _encode_texts(tokenizer, to_string_list(texts))
    )


class _WordEncoder:
    """Caching word encoder for uncased tokenizers that split on punctuation and whitespace and discard whitespace."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        (self.divider,) = tokenizer.encode(
            _WORD_SEPARATOR, add_special_tokens=False
        ).ids
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(_normalize_case_and_punctuation(texts))
        cache_idx = find_indices(words.vocabulary, self.words)
        is_new = cache_idx == len(self.words)
        new_words = words.vocabulary.filter(is_new)
        cache_idx[is_new] += np.arange(len(new_words))
        batches = (
            to_string_list(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids_by_word = pa.concat_arrays([self.ids, *map(self._encode_together, batches)])
        self.words, self.ids = (
            pa.concat_arrays([self.words, new_words])[:_MAX_CACHED_WORDS],
            ids_by_word[:_MAX_CACHED_WORDS],
        )

        ids, word_offsets = from_list_array(ids_by_word.take(cache_idx[words.ids]))
        return ids, word_offsets[words.bounds]

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        ids, _ = from_list_array(
            _encode_texts(self.tokenizer, [f" {_WORD_SEPARATOR} ".join([*words, ""])])
        )
        ends = np.flatnonzero(ids == self.divider)
        if len(ends) != len(words):
            return _encode_texts(self.tokenizer, words)
        return to_list_array(
            np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])
        )


def _normalize_case_and_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Convert `Word,` to `word ,`. Only changes ASCII surrounded by ASCII, so Unicode normalization is unaffected."""
    data, offsets = from_binary_array(pc.binary_join_element_wise(" ", texts, " ", ""))
    data, is_lower = data.copy(), data - ord("a") < 26
    upper_idx = np.flatnonzero(data - ord("A") < 26)
    data[upper_idx[is_lower[upper_idx + 1] & (data[upper_idx - 1] <= ord(" "))]] += ord(
        "a"
    ) - ord("A")
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punct_idx = punct_idx[is_lower[punct_idx - 1]]
    return to_binary_array(
        np.insert(data, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
        pa.string(),
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.int32),
        sizes_to_offsets(np.array(list(map(len, ids)))),
    )
