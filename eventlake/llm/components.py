"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Each round points every node at its smallest neighbour, follows these
    pointers to their ends, and keeps the links between the nodes there, so the
    graph shrinks until none is left. Every step is stored, so lost executors
    cost at most one step. Links may repeat, in
    either direction; null ends are ignored. Returns ``node`` and ``component``.
    """
    edges = stage(links.select("a", "b").dropna().distinct(), "component-links")
    ends = edges.select(F.col("a").alias("node")).union(edges.select("b"))
    labels = stage(ends.distinct().withColumn("component", F.col("node")), "component-labels")
    edges = stage(edges.filter("a <> b"), "component-links")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("into"))
        merge = _follow(stage(nearest, "component-merges"))
        into_a = merge.select("a", F.col("into").alias("new_a"))
        into_b = merge.select(F.col("a").alias("b"), F.col("into").alias("new_b"))
        merged = edges.join(into_a, "a").join(into_b, "b").filter("new_a <> new_b")
        low, high = F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
        edges = stage(merged.select(low, high).distinct(), "component-links")
        step = merge.select(F.col("a").alias("component"), "into")
        labels = stage(
            labels.join(step, "component", "left").select("node", F.coalesce("into", "component").alias("component")),
            "component-labels",
        )
    return labels


def _follow(pointers: DataFrame) -> DataFrame:
    """Point every node ``a`` at the end of its chain of pointers ``into``; each step doubles the distance."""
    while True:
        onward = pointers.select(F.col("a").alias("into"), F.col("into").alias("next"))
        moved = (F.col("next") != F.col("into")).alias("moved")
        pointers = stage(pointers.join(onward, "into").select("a", F.col("next").alias("into"), moved), "component-merges")
        if pointers.filter("moved").isEmpty():
            return pointers.select("a", "into")
