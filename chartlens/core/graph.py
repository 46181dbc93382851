"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.skew import skew_join


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parent_df = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return skew_join(edges, min_parent_df, "parent", "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_parent_df = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return skew_join(edges, min_parent_df, "node").selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one parent and every parent is a root."""
    endpoints_df = edges.selectExpr("stack(2, node, 1, parent, 0) AS (vertex, as_node)")
    vertex_flags_df = endpoints_df.groupBy("vertex").agg(
        F.expr("max(as_node) = 1 AND count(*) > 1 AS tangled")
    )
    return vertex_flags_df.filter("tangled").isEmpty()


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected two-column edge list to its component's minimum node, as ``parent``.

    The minimum nodes themselves are omitted. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): each iteration halves path lengths, the edge count never
    grows, and the neighbours of a high-degree node are only aggregated to their minimum, never collected.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    edges = materialize(directed_edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges
