"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from curaflow.llm.common import staged


def _stars(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Point each node's neighbours (and, for the small star, the node) at its least neighbour."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = turned if smaller_only else edges.unionByName(turned)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = around.join(least, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("node"), "root").unionByName(least.select(F.col("a").alias("node"), "root"))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("node"), "root")
    return moved.where("node != root").select(F.col("root").alias("a"), F.col("node").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of ``edges`` (a, b).

    Large and small stars take turns until each component is one star around its least
    node. Every round works on a table of edges that does not grow. Edges from a node to
    itself and repeated edges are allowed; a node that has no other edge is left out.
    """
    edges = staged(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "edges")
    mark = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        edges = staged(_stars(_stars(edges, smaller_only=False), smaller_only=True), "edges")
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)
