"""Shuffle many small fragments to many shards by batching them into a few compressed payloads.

A task writing directly to millions of shards would have only one fragment for each. Instead, it writes to at most
`fan_out` routes, each covering a range of shards. Later shuffles split the ranges until every route is one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    batch_by_weight,
    from_binary_array,
    run_offsets,
)
from sparkprep.llm.suffix_index import Fragments, Spans
from sparkprep.llm.texts import map_batches

PAYLOAD_SCHEMA = "route bigint, parcel binary"

_BATCH_BYTES = 16 << 20
_NUM_METADATA_FIELDS = 5


class ShardedFragments(NamedTuple):
    """Fragments paired with their target shard ids."""

    shards: np.ndarray
    fragments: Fragments


def route_widths(num_shards: int, fan_out: int) -> list[int]:
    """Return the number of shards per route at each shuffle stage."""
    widths = [1]
    while widths[0] * fan_out < num_shards:
        widths.insert(0, widths[0] * fan_out)
    return widths


def serialize_fragments(
    parts: Iterable[ShardedFragments], width: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of fragments into one compressed payload per route.

    A fragment that also occurs under a smaller document id in the batch is a known duplicate. Only its metadata is
    sent, on a negative route, so a passage shared by many documents is shuffled once per batch.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batch_by_weight(
        (part for part in parts if len(part.shards)), _size_in_bytes, _BATCH_BYTES
    ):
        shards = np.concatenate([part.shards for part in batch])
        (doc_id, variant, start, end), data = Fragments.joined(
            part.fragments for part in batch
        )
        batch.clear()
        texts = to_binary_array(data, sizes_to_offsets(end - start))
        content_ids = texts.dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(content_ids), doc_id.max())
        np.minimum.at(min_doc_ids, content_ids, doc_id)
        routes = np.where(
            doc_id > min_doc_ids[content_ids], -1 - shards[0], shards // width
        )

        order = np.argsort(routes, kind="stable")
        payloads = []
        route_offsets = run_offsets(routes[order])
        for run_start, run_end in pairwise(route_offsets.tolist()):
            indices = order[run_start:run_end]
            id_deltas = np.diff(doc_id[indices], prepend=0)
            sizes = end[indices] - start[indices]
            metadata = np.stack(
                [
                    shards[indices] % width,
                    id_deltas,
                    variant[indices],
                    start[indices],
                    sizes,
                ]
            )
            # Group bytes by significance (byte shuffle) so the mostly zero high-order bytes compress well.
            header = compress(
                np.ascontiguousarray(metadata.view(np.uint8).reshape(-1, 8).T)
            )
            body = compress(
                from_binary_array(texts.take(indices))[0]
                if routes[indices[0]] >= 0
                else b""
            )
            payloads.append(len(header).to_bytes(4, "little") + header + body)
        yield pa.record_batch(
            {
                "route": routes[order[route_offsets[:-1]]],
                "parcel": pa.array(payloads, pa.binary()),
            }
        )


def shuffle_to_shards(
    payloads: DataFrame, widths: list[int], num_shards: int, num_partitions: int
) -> DataFrame:
    """Shuffle payloads serialized at `widths[0]` to their shards, spread evenly over `num_partitions` partitions."""

    def repartition_by_route(df: DataFrame, width: int) -> DataFrame:
        salt_buckets = (
            1 if width == 1 else math.ceil(num_partitions * width / num_shards)
        )
        partition_id = F.pmod(
            F.col("route") * salt_buckets + F.crc32("parcel") % salt_buckets,
            F.lit(num_partitions),
        )
        return df.repartitionById(
            num_partitions, partition_id.cast("int")
        ).sortWithinPartitions("route")

    for width, narrower in pairwise(widths):
        payloads = map_batches(
            repartition_by_route(payloads, width),
            partial(_reroute_payloads, width, narrower),
            PAYLOAD_SCHEMA,
        )
    return repartition_by_route(payloads, 1)


def group_by_route(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    rows = (
        (route.as_py(), payload.as_py())
        for batch in batches
        for route, payload in zip(*batch.columns)
    )
    return (
        (route, map(itemgetter(1), group))
        for route, group in groupby(rows, itemgetter(0))
    )


def deserialize_fragments(payload: bytes, first_shard: int = 0) -> ShardedFragments:
    body_offset = 4 + int.from_bytes(payload[:4], "little")
    header, data = (
        np.frombuffer(zstandard.decompress(part), np.uint8)
        for part in (payload[4:body_offset], payload[body_offset:])
    )
    shards, id_deltas, variant, start, sizes = (
        np.stack(header.reshape(8, -1), axis=1)
        .view(np.int64)
        .reshape(_NUM_METADATA_FIELDS, -1)
    )
    return ShardedFragments(
        first_shard + shards,
        Fragments(Spans(np.cumsum(id_deltas), variant, start, start + sizes), data),
    )


def _reroute_payloads(
    width: int, narrower: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for route, payloads in group_by_route(batches):
        if route < 0:
            yield from (
                pa.record_batch({"route": [route], "parcel": [payload]})
                for payload in payloads
            )
        else:
            yield from serialize_fragments(
                (deserialize_fragments(payload, route * width) for payload in payloads),
                narrower,
            )


def _size_in_bytes(part: ShardedFragments) -> int:
    return len(part.fragments.data)
