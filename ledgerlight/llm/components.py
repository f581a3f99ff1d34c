"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, from edges ``a, b``.

    In each round every node joins its smallest neighbour, if that is smaller than itself,
    and then the node that one has joined. Edges are redrawn between the nodes that remain,
    equal ones merged, until none is left; the graph shrinks fast, and a dense group to a
    single node at once. Each round is written to the shared folder.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_lowest")).select(
            "node", F.least("node", "_lowest").alias("_joined")
        )
        onward = joined.select(F.col("node").alias("_joined"), F.col("_joined").alias("_next"))
        moved = stored(joined.join(onward, "_joined").select("node", F.col("_next").alias("component")), "joined-nodes")
        for end in ("a", "b"):
            edges = edges.join(moved.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("component", end)
        edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges")
        if labels is None:
            labels = moved
        else:
            later = moved.select(F.col("node").alias("component"), F.col("component").alias("_later"))
            labels = labels.join(later, "component", "left").select("node", F.coalesce("_later", "component").alias("component"))
    return stored(labels, "components")
