"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. The blocks are sorted, and each distinct block gets an integer id (`name`).
Adjacent ids are then paired and the pairs are assigned ids in the same way, until each text has a single content id.
Two texts get the same id if and only if they are equal: hashing is not needed, and no row holds more than one block.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
)
from sparkprep.llm.documents import KEY_TYPE, with_document_key, exclude_documents
from sparkprep.llm.texts import map_batches, iter_row_chunks
from sparkprep.operators.sets import union_by_name
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize, scratch

BLOCK_BYTES = 1024

# A value id packs the level, the partition id in that level's sort, and the value's dense rank within the partition.
_PARTITION_BITS, _RANK_BITS = 24, 33
_PARTS_SCHEMA = f"doc {KEY_TYPE}, place int, parts int"


def exact_duplicates(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Flag documents with identical text by adding `keep_id` (the group's largest id), `group_size` and `kept`.

    With `fold_case`, ASCII letters are compared case-insensitively. Null text is treated as empty. Exactly one document
    per group is kept; null ids sort lowest, and a hash of the text breaks ties between equal ids. Rows with the same id
    and text are returned once. Existing columns with the output names are replaced. Empty input gives empty output.
    """
    corpus_df = with_document_key(docs)
    flagged_df = skew_safe_join(
        corpus_df, _flag_duplicates(corpus_df, fold_case, block_bytes), ["doc"]
    )
    added_cols = ["keep_id", "group_size", "kept"]
    return flagged_df.select(
        *(F.col("row")[name].alias(name) for name in docs.drop(*added_cols).columns),
        *added_cols,
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate by text, returning the original rows that `exact_duplicates` marks as `kept`."""
    corpus_df = with_document_key(docs)
    return exclude_documents(
        corpus_df,
        _flag_duplicates(corpus_df, fold_case, block_bytes).filter("NOT kept"),
    )


def _flag_duplicates(
    corpus_df: DataFrame, fold_case: bool, block_bytes: int
) -> DataFrame:
    with scratch() as materialize_result:
        content_ids_df = materialize(
            _compute_content_ids(_split_into_blocks(corpus_df, fold_case, block_bytes)),
            "identities",
        )
        groups_df = content_ids_df.groupBy("name").agg(
            F.max("doc").alias("last"), F.count("*").alias("size")
        )
        joined_df = skew_safe_join(
            content_ids_df,
            materialize(groups_df.filter("size > 1"), "groups"),
            ["name"],
            "left",
        )
        canonical_key = F.coalesce("last", "doc")
        group_size = F.coalesce("size", F.lit(1))
        dedup_cols = {
            "keep_id": canonical_key["doc_id"],
            "group_size": group_size,
            "kept": canonical_key == F.col("doc"),
        }
        return materialize_result(
            joined_df.withColumns(dedup_cols).select("doc", *dedup_cols)
        )


def _split_into_blocks(
    corpus_df: DataFrame, fold_case: bool, block_bytes: int
) -> DataFrame:
    """Split texts into blocks (`value`) with an index (`place`) and count (`parts`). Empty text is one empty block."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches):
            data, offsets = from_binary_array(
                pc.ascii_lower(texts) if fold_case else texts
            )
            block_counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
            row_indices = parent_indices(sizes_to_offsets(block_counts))
            block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
            yield pa.record_batch(
                {
                    "doc": rows["doc"].take(row_indices),
                    "place": block_indices.astype(np.int32),
                    "parts": block_counts[row_indices].astype(np.int32),
                    "value": to_binary_array(
                        data,
                        np.append(
                            offsets[row_indices] + block_indices * block_bytes,
                            len(data),
                        ),
                    ),
                }
            )

    return map_batches(
        corpus_df.select("doc", "text"), split_batches, f"{_PARTS_SCHEMA}, value binary"
    )


def _compute_content_ids(values_df: DataFrame) -> DataFrame:
    """Compute the content id (`name`) of each `doc`, halving its number of parts at each level until one remains."""
    root_dfs = []
    for level in count():
        ids_df = _assign_value_ids(values_df, level)
        root_dfs.append(ids_df.filter("parts = 1").select("doc", "name"))
        pending_df = ids_df.filter("parts > 1")
        if pending_df.isEmpty():
            return union_by_name(root_dfs)
        values_df = _pair_adjacent_ids(pending_df)


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Concatenate each pair of adjacent ids into one value. An unpaired last id is padded with -1, never a valid id."""
    left_id, right_id = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name")).otherwise(-1))
        for parity in (0, 1)
    )
    next_level_cols = F.shiftright("place", 1).alias("place"), F.shiftright(
        F.col("parts") + 1, 1
    ).alias("parts")
    pair_value = F.unhex(
        F.concat(F.lpad(F.hex(left_id), 16, "0"), F.lpad(F.hex(right_id), 16, "0"))
    )
    return ids_df.groupBy("doc", *next_level_cols).agg(pair_value.alias("value"))


def _assign_value_ids(values_df: DataFrame, level: int) -> DataFrame:
    """Replace each `value` with an id (`name`) that two rows share if and only if their values are equal.

    To avoid skew, the sort key ends with the document key and position, so a hot value spans partitions in proportion
    to its frequency. Such a run gets one id per partition, and these ids are then remapped to the first one.
    """

    def assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id = (
            level << _PARTITION_BITS | TaskContext.get().partitionId()
        ) << _RANK_BITS
        first_row = last_row = None
        for batch in filter(len, batches):
            values = batch["value"]
            starts_new_run = last_row is None or values[0] != last_row["value"][0]
            value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
                zero_copy_only=False
            )
            ids = current_id + np.cumsum(
                np.concatenate([[starts_new_run], value_changed])
            )
            batch_with_ids = batch.append_column("name", pa.array(ids))
            first_row = first_row or batch_with_ids.take([0])
            last_row = batch_with_ids.take([len(batch_with_ids) - 1])
            current_id = int(ids[-1])
            yield batch_with_ids.set_column(
                batch_with_ids.schema.get_field_index("value"),
                "value",
                pa.nulls(len(batch_with_ids), values.type),
            )
        # Re-emit the partition's two boundary rows to detect split runs. Only these rows have a non-null value.
        if first_row:
            yield from (first_row, last_row)

    sorted_df = values_df.select("doc", "place", "parts", "value").orderBy(
        "value", "doc.doc_id", "doc.variant", "place"
    )
    ids_df = materialize(
        map_batches(
            sorted_df, assign_run_ids, f"{_PARTS_SCHEMA}, value binary, name bigint"
        ),
        "names",
    )

    # Safe to collect: there are at most two ids per shuffle partition.
    boundaries_df = (
        ids_df.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(F.collect_set("name").alias("names"))
    )
    split_runs = [
        sorted(ids)
        for (ids,) in boundaries_df.filter("size(names) > 1").select("names").collect()
    ]
    return ids_df.filter("value IS NULL").select(
        "doc", "place", "parts", _resolve_split_run_id(split_runs).alias("name")
    )


def _resolve_split_run_id(split_runs: list[list[int]]) -> Column:
    """Return the row's id (`name`), or the first id of its run if the run started in an earlier partition.

    Only the run with rank 1 can continue from an earlier partition, so one lookup entry per partition is enough.
    """
    partition_mask = (1 << _PARTITION_BITS) - 1
    value_id = F.col("name")
    first_id_by_partition = {
        alias_id >> _RANK_BITS & partition_mask: first_id
        for first_id, *alias_ids in split_runs
        for alias_id in alias_ids
    }
    id_lookup = [
        first_id_by_partition.get(partition_id)
        for partition_id in range(max(first_id_by_partition, default=0) + 1)
    ]
    partition_id = (
        F.shiftright(value_id, _RANK_BITS).bitwiseAND(partition_mask).cast("int")
    )
    canonical_id = F.get(
        F.from_json(F.lit(json.dumps(id_lookup)), "array<bigint>"), partition_id
    )
    return F.coalesce(F.when(value_id % (1 << _RANK_BITS) == 1, canonical_id), value_id)
