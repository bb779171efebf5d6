"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.storage import stored


def _to_least(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Hang the neighbours of each node below the least among them and it.

    Edges lead from the larger end ``a`` to the smaller end ``b``.  Either the
    larger neighbours move, seen from every node, or the smaller ones do.
    """
    if only_larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        moved = (edges.select(F.col("b").alias("a"), F.col("a").alias("node")).join(least, "a")
                 .select("node", F.least("a", "least").alias("least")))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("node"), "least").union(
            least.select("a", "least"))
    return moved.where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and the least id of its component, for nodes that are not the
    least themselves.  ``edges`` has two id columns ``a`` and ``b``."""
    edges = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        edges = stored(_to_least(_to_least(edges, only_larger=True), only_larger=False), "edges")
