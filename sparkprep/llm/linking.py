"""Link similar nodes within groups of any size, using bounded tasks and without enumerating pairs.

Each task finds the connected components of a tile of members and emits one edge per member. A group that exceeds the
tile weight is hash-partitioned into blocks, and a few of its members, the pivots, are replicated to every block.
Members connected to the group's main pivot already share a component, so a large cluster of near-duplicates resolves
in linear time. Only the remaining members are then compared with every block, so no edge between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrays import run_offsets
from sparkprep.llm.storing import Materializer
from sparkprep.llm.texts import map_batches
from sparkprep.operators.skew import get_shuffle_partitions, skew_safe_join
from sparkprep.workspace import materialize

# Takes a tile's payloads and returns a function that maps (row, candidate rows) to a boolean similarity mask.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_NUM_PIVOTS = 4
_TILE_KEY = ("group", "block", "partner")


def link_similar_nodes(
    members: DataFrame,
    payloads: DataFrame,
    comparer: Comparer,
    tile_weight: int,
    find_isolated_nodes: Callable[[DataFrame], DataFrame] | None = None,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return edges (`a`, `b`) that form the same connected components as all similar pairs within the groups.

    `members` has integer columns `group`, `node` and `weight`; a node may belong to many groups. `payloads` has one
    `payload` per `node`. Each block has a total weight of about `tile_weight`, and a tile holds at most two blocks.
    `find_isolated_nodes` takes the nodes of all multi-block groups and returns those that need no edge to the others.
    """
    assigned = _assign_blocks(members, tile_weight, materializer)
    multi_block = assigned.filter("blocks > 1")
    if find_isolated_nodes and not multi_block.isEmpty():
        isolated_nodes = materializer(
            find_isolated_nodes(multi_block.select("node").distinct()), "loners"
        )
        if not isolated_nodes.isEmpty():
            pruned = _assign_blocks(
                skew_safe_join(multi_block, isolated_nodes, ["node"], "left_anti"),
                tile_weight,
                materializer,
            )
            assigned = assigned.filter("blocks = 1").unionByName(pruned)
            multi_block = pruned.filter("blocks > 1")

    def compute_components(seats: DataFrame) -> DataFrame:
        return materializer(_solve_tiles(seats, payloads, comparer), "tiles")

    local_tiles = _assign_tiles(assigned, "block")
    if multi_block.isEmpty():
        return _roots_to_edges(compute_components(local_tiles))

    pivot_exprs = [
        F.min_by("node", F.xxhash64("node", F.lit(seed))) for seed in range(_NUM_PIVOTS)
    ]
    pivots = multi_block.groupBy("group", "blocks").agg(
        F.explode(F.array_distinct(F.array(*pivot_exprs))).alias("node")
    )
    local_components = compute_components(
        local_tiles.unionByName(
            _assign_tiles(pivots, _explode_block_ids("blocks"), pivot=True)
        )
    )

    anchors = local_components.filter("anchor IS NOT NULL AND NOT pivot").select(
        "group", "node", "anchor"
    )
    with_anchors = materializer(
        skew_safe_join(multi_block, anchors, ["group", "node"], "left"), "reached"
    )
    num_unresolved_blocks = F.ceil(
        F.col("blocks") * (1 - F.max("count") / F.col("size"))
    ).cast("int")
    unresolved_groups = (
        with_anchors.filter("anchor IS NOT NULL")
        .groupBy("group", "size", "blocks", "anchor")
        .count()
        .groupBy("group", "size", "blocks")
        .agg(
            F.max_by("anchor", "count").alias("main"),
            num_unresolved_blocks.alias("loose_blocks"),
        )
        .filter("loose_blocks > 0")
        .select("group", "main", "loose_blocks")
    )
    unresolved_groups = materializer(unresolved_groups, "unsettled")
    if unresolved_groups.isEmpty():
        return _roots_to_edges(local_components)

    candidates = skew_safe_join(with_anchors, unresolved_groups, ["group"])
    unresolved_members = candidates.filter(~F.col("anchor").eqNullSafe(F.col("main")))
    candidate_tiles = _assign_tiles(
        candidates, "block", _explode_block_ids("loose_blocks")
    )
    unresolved_tiles = _assign_tiles(
        unresolved_members, _explode_block_ids("blocks"), _hash_to_block("loose_blocks")
    )
    return _roots_to_edges(local_components).unionByName(
        _roots_to_edges(
            compute_components(candidate_tiles.unionByName(unresolved_tiles))
        )
    )


def label_components(
    num_rows: int, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each row with the lowest row index in its connected component. Visited rows are not candidates again."""
    roots = np.arange(num_rows)
    unvisited = np.arange(num_rows)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = is_similar(frontier.pop(), unvisited)
            roots[unvisited[is_match]] = root
            frontier += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
    return roots


def _assign_blocks(
    members: DataFrame, tile_weight: int, materializer: Materializer
) -> DataFrame:
    """Add each member's group `size`, block count (`blocks`) and assigned `block`, dropping singleton groups."""
    num_blocks = F.least(F.ceil(F.sum("weight") / tile_weight), F.count("*")).cast(
        "int"
    )
    groups = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"), num_blocks.alias("blocks"))
        .filter("size > 1")
    )
    with_sizes = skew_safe_join(
        members.select("group", "node", "weight"),
        materializer(groups, "groups"),
        ["group"],
    )
    return materializer(
        with_sizes.withColumn("block", _hash_to_block("blocks")), "members"
    )


def _hash_to_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), F.col(num_blocks_col)).cast("int")


def _explode_block_ids(num_blocks_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))


def _assign_tiles(
    rows: DataFrame,
    block: Column | str,
    partner: Column | None = None,
    pivot: bool = False,
) -> DataFrame:
    assignments = rows.select(
        "group", block, F.lit(0) if partner is None else partner, "node", F.lit(pivot)
    )
    return assignments.toDF(*_TILE_KEY, "node", "pivot")


def _roots_to_edges(components: DataFrame) -> DataFrame:
    return components.filter("node != root").select(
        F.col("node").alias("a"), F.col("root").alias("b")
    )


def _solve_tiles(
    seats: DataFrame, payloads: DataFrame, comparer: Comparer
) -> DataFrame:
    """Find the connected components of each tile, given the node-to-tile assignments in `seats`.

    Each row gets its component's lowest node (`root`) and lowest pivot (`anchor`, null if there is none). Root rows
    without an anchor are dropped.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            payload, nodes = batch["payload"], batch["node"].to_numpy()
            tiles = pairwise(offsets.tolist())
            roots = np.concatenate(
                [
                    start + label_components(end - start, comparer(payload[start:end]))
                    for start, end in tiles
                ]
            )
            is_pivot = batch["pivot"].to_numpy(zero_copy_only=False)
            anchors = np.full(len(nodes), len(nodes))
            np.minimum.at(anchors, roots[is_pivot], np.flatnonzero(is_pivot))
            has_no_anchor = anchors[roots] == len(nodes)
            labelled = batch.select(["group", "node", "pivot"]).append_column(
                "root", pa.array(nodes[roots])
            )
            labelled = labelled.append_column(
                "anchor",
                pa.array(nodes.take(anchors[roots], mode="clip"), mask=has_no_anchor),
            )
            yield labelled.filter((nodes != nodes[roots]) | ~has_no_anchor)

    tiles = skew_safe_join(payloads, seats, ["node"]).repartition(
        get_shuffle_partitions(seats.sparkSession), *_TILE_KEY
    )
    schema = "group bigint, node bigint, pivot boolean, root bigint, anchor bigint"
    return map_batches(
        tiles.sortWithinPartitions(*_TILE_KEY, "node"), label_partition, schema
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no tile spans two batches, yielding each batch with its tile offsets."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(*(rows[key].to_numpy() for key in _TILE_KEY))
        if len(offsets) > 2:
            yield rows[: offsets[-2]], offsets[:-1]
        pending = rows[offsets[-2] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])
