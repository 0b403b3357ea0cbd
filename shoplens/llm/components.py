"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Every node points to a smaller node of its component, at first itself. A
    round hooks the target of each node to the smallest target among its
    neighbours and then follows the pointers twice, so long chains shrink by a
    factor in each round. Only grouped minima and joins are used: a node with very
    many links never has them gathered in one place. Self-links give
    single-node components; an empty input gives an empty result.
    """
    both = stored(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("at")), "labels")
    state = labels
    while True:
        seen = both.join(state.select(F.col("node").alias("b"), F.col("at").alias("near")), "b")
        lowest = seen.groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        # The smallest label next to any member is offered to the node that the member points to.
        offers = state.join(lowest, "node").select("node", "at", F.least("at", "near").alias("low"))
        hooked = (
            offers.select(F.col("at").alias("node"), "low")
            .union(offers.select("node", "low"))
            .groupBy("node").agg(F.min("low").alias("low"))
        )
        after = stored(hooked, "hooks")
        jump = after.select(F.col("node").alias("low"), F.col("low").alias("next"))
        moved = stored(
            after.join(jump, "low").select("node", F.col("next").alias("low")).join(jump, "low")
            .join(state.select("node", F.col("at").alias("before")), "node")
            .select("node", F.col("next").alias("at"), "before"),
            "labels",
        )
        changed = moved.where("at <> before").limit(1).count()
        discard(after, labels)
        labels, state = moved, moved.select("node", "at")
        if not changed:
            discard(both)
            return state.select("node", F.col("at").alias("component"))
