"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesgap.functions import exprs
from salesgap.operators.skew import with_group_aggregates
from salesgap.session import IterationCheckpointer


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Map each ``member`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Large-star and small-star steps alternate until each component
    is a star around its root. The edge count never grows, and the iteration count is logarithmic in
    the longest path (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    Neighbours are only aggregated, so a high-degree node's edges are never collected in one task.
    """
    src_col, dst_col = graph_df.columns
    edges_df = graph_df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS member",
        f"least({src_col}, {dst_col}) AS root",
    )
    checkpointer = IterationCheckpointer()
    while True:
        edges_df = checkpointer.save(_small_star(_large_star(edges_df)))
        if _is_star_forest(edges_df):
            return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, member, root, root, member) AS (node, neighbour)"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df), ["node"], {"smallest": "min(neighbour)"}
    )
    return neighbours_df.filter("neighbour > node").selectExpr(
        "neighbour AS member", "least(node, smallest) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    neighbours_df = with_group_aggregates(
        edges_df, ["member"], {"smallest": "min(root)"}
    )
    return neighbours_df.selectExpr(
        "if(root = smallest, member, root) AS member", "smallest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(*exprs("count(*) AS links", "min(neighbour) AS smallest"))
    )
    return nodes_df.filter("smallest < node AND links > 1").isEmpty()
