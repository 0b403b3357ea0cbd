"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node of its component.

    Two steps alternate until nothing changes. The first hangs all larger neighbours of a node on its smallest
    neighbour, the second does so with the smaller ones. Neither splits a component, and each
    component becomes a star around its smallest node after a number of rounds that grows with the logarithm of
    the longest chain. A node's neighbours are only counted down to their minimum, never
    collected, so one with very many links does not fill a task.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(
            hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", "low")).distinct())
