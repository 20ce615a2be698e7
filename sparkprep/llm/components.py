"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import explode_records
from sparkprep.llm.storing import Materializer
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize, scratch


def find_connected_components(
    pairs_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges between integers `a` and `b`.

    Root nodes have no output row. Edges are undirected and may be duplicated; self-loops and nulls are ignored. Each
    node's minimum neighbour is aggregated and joined back with a skew-safe join, so no task has to hold all neighbours
    of a high-degree node. Converges in O(log^2 n) iterations for n nodes.
    """
    edges_df = pairs_df.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    with scratch() as materialize_result:
        while True:
            edges_df = materializer(edges_df.distinct(), "edges")
            neighbour_stats_df = materializer(
                _aggregate_neighbours(edges_df), "neighbours"
            )
            if neighbour_stats_df.filter(
                "smaller > 1 OR smaller > 0 AND larger > 0"
            ).isEmpty():
                return materialize_result(edges_df)
            edges_df = _small_star(
                _large_star(edges_df, neighbour_stats_df), materializer
            )


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    """Compute the minimum of each node and its neighbours (`least`), and count `smaller` and `larger` neighbours."""
    node, root = F.col("node"), F.col("root")
    endpoints_df = edges_df.select(
        "root",
        explode_records(
            [{"node": node, "upper": True}, {"node": root, "upper": False}]
        ),
    )
    return endpoints_df.groupBy("node").agg(
        F.min("root").alias("least"),
        F.count_if("upper").alias("smaller"),
        F.count_if(~F.col("upper")).alias("larger"),
    )


def _large_star(edges_df: DataFrame, neighbour_stats_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    new_roots_df = neighbour_stats_df.filter("smaller > 0 AND larger > 0").select(
        F.col("node").alias("root"), "least"
    )
    return skew_safe_join(edges_df, new_roots_df, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = materializer(
        edges_df.groupBy("node").agg(F.min("root").alias("least")), "least"
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return skew_safe_join(edges_df, min_neighbour_df, ["node"]).select(
        source_node.alias("node"), F.col("least").alias("root")
    )
