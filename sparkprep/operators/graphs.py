"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import explode_records, column
from sparkprep.operators.macros import iterate
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize


def find_roots(
    df: DataFrame, node: str, parent: str, max_passes: int = 64
) -> DataFrame:
    """Find each node's root (`top`) and `depth`. If its path leads to a cycle, `loops` is true and both are null.

    `df` must have one row per node, whose parent is another node, or null for a root. Uses pointer jumping: each
    iteration replaces a node's pointer with its target's pointer, doubling the distance covered. Depths are
    contiguous, so once an iteration resolves no new nodes, the remaining nodes can never reach a root.
    """

    def advance_pointers(state: DataFrame) -> DataFrame:
        targets = state.select(
            F.col("node").alias("top"), F.struct("top", "depth", "done").alias("next")
        )
        advanced = skew_safe_join(
            state.filter(~F.col("done")), targets, ["top"]
        ).select(
            "node",
            "next.top",
            (F.col("depth") + F.col("next.depth")).alias("depth"),
            "next.done",
            F.col("next.done").alias("just_done"),
        )
        return (
            state.filter("done")
            .withColumn("just_done", F.lit(False))
            .unionByName(advanced)
        )

    def has_converged(_: DataFrame, state: DataFrame) -> bool:
        return not state.agg(
            F.bool_or("just_done") & F.bool_or(~F.col("done"))
        ).first()[0]

    initial_state = df.select(
        column(node).alias("node"),
        F.coalesce(column(parent), column(node)).alias("top"),
        column(parent).isNotNull().cast("bigint").alias("depth"),
        column(parent).isNull().alias("done"),
    )
    return iterate(initial_state, advance_pointers, has_converged, max_passes).select(
        F.col("node").alias(node),
        F.when(F.col("done"), F.col("top")).alias("top"),
        F.when(F.col("done"), F.col("depth")).alias("depth"),
        (~F.col("done")).alias("loops"),
    )


def connected_components(
    df: DataFrame, a: str, b: str, max_passes: int = 100
) -> DataFrame:
    """Return each `node` in the edge list with its `group`, the representative node of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration ranks the nodes by a new hash
    and relabels every node with its lowest-ranked neighbour, including itself. The resulting self-loops are
    dropped, so the graph shrinks by a constant fraction per iteration regardless of its topology.
    """
    mappings: list[DataFrame] = []

    def rank_node(col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(len(mappings)), col).alias("rank"),
            F.col(col).alias("node"),
        )

    def contract_graph(edges: DataFrame) -> DataFrame:
        representative = F.min(F.least(rank_node("a"), rank_node("b")))["node"]
        mapping = materialize(
            edges.groupBy(F.col("a").alias("node")).agg(representative.alias("group")),
            "renaming",
        )
        mappings.append(mapping)
        return (
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            .filter("a != b")
            .distinct()
        )

    symmetric_edges = df.select(
        explode_records(
            [{"a": column(a), "b": column(b)}, {"a": column(b), "b": column(a)}]
        )
    )
    iterate(
        symmetric_edges.dropna(),
        contract_graph,
        lambda _, edges: edges.isEmpty(),
        max_passes,
    )
    # Compose the mappings from last (smallest) to first, so the largest is processed only once.
    return reduce(
        lambda acc, mapping: materialize(
            _relabel_nodes(mapping, "group", acc), "groups"
        ),
        reversed(mappings),
    )


def _relabel_nodes(df: DataFrame, col: str, mapping: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        df,
        mapping.select(F.col("node").alias(col), F.col("group").alias("_new")),
        [col],
        "left",
    )
    return joined.withColumn(col, F.coalesce("_new", col)).select(*df.columns)
