"""Utilities for passing texts to vectorized code in bounded-size chunks and splitting them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from sparkprep.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    mixed,
    release_memory,
    tune_malloc_threshold,
    slice_by_weight,
)
from sparkprep.session import set_default_arrow_batch_size

CHUNK_BYTES = 1 << 20
# Fixed overhead counted for each row, which bounds the row count in a chunk of empty texts.
ROW_BYTES = 128

_ASCII_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

MetricFunction = Callable[[pa.StringArray], Sequence[Any]]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text `i` is `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    bounds: np.ndarray

    def spelled(self, start: int, end: int) -> list[str]:
        return to_string_list(self.vocabulary.take(self.ids[start:end]))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word in every text. Hashes are consistent across tasks."""
        encoded = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[self.ids]


def to_string_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def plain(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase texts and replace everything except letters, combining marks and digits with spaces."""
    data, offsets = from_binary_array(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(_ASCII_WORD_BYTES), np.uint8),
        offsets,
        pa.string(),
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each window of `size` consecutive hashes into one n-gram hash."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, size):
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams += hashes[offset : offset + count]
    return mixed(ngrams)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield (row slice, texts) chunks of about `chunk_bytes`, never splitting a text. Nulls become empty strings."""
    tune_malloc_threshold()
    target_type = pa.string() if pa.types.is_large_string(texts.type) else texts.type
    for row_slice in slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, chunk_bytes
    ):
        yield row_slice, texts[row_slice].fill_null("").cast(target_type)


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Split a task's batches into (rows, texts) chunks with about `chunk_bytes` of `text` each."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], chunk_bytes):
            yield batch[row_slice], texts


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow` in small batches, releasing worker memory when each task finishes."""

    @wraps(func)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def with_text_metrics(
    docs: DataFrame, schema: str, metric_factory: Callable[[], MetricFunction]
) -> DataFrame:
    """Add the metric columns in `schema`, replacing existing columns of the same name.

    Each task calls `metric_factory` once to create a function that maps a chunk of texts to one array per column. Only
    `text` is sent to Python, so Spark can still prune the other columns.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    metric_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(metric_schema))

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        metric_func = metric_factory()
        for batch in batches:
            for _, texts in iter_text_chunks(batch):
                values = [
                    pa.array(array, field.type)
                    for array, field in zip(metric_func(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(values, fields=fields)
        del metric_func
        release_memory()

    metrics = F.arrow_udf(compute_metrics, metric_schema)(F.col("text").cast("string"))
    return docs.drop(*metric_schema.names).select("*", F.inline(F.array(metrics)))
