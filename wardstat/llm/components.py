"""Connected components of a graph of links, with work spread over its edges.

Each round connects every node's neighbours to the smallest of them and points nodes at the smallest node
known, so the number of rounds grows with the logarithm of a component's diameter. The edge list is written
to the shared folder between rounds, and a node with very many links is joined like any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.settings import materialize


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node in ``links``; component is the smallest node reachable.

    Null ends and links of a node with itself are ignored. An empty table gives an empty result.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to").distinct()
    edges = materialize(edges, "links")
    while True:
        # Every node points at smaller ones. It keeps the smallest, and its other targets point there too.
        smallest = materialize(edges.groupBy("node").agg(F.min("to").alias("least"), F.count("*").alias("n")), "least")
        if smallest.where("n > 1").isEmpty():
            break
        hooked = edges.join(smallest, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = materialize(
            smallest.select("node", F.col("least").alias("to")).union(hooked).distinct(), "links"
        )
    trees = smallest.select("node", F.col("least").alias("component"))
    while True:  # every node has one smaller target: follow the targets, doubling the reach each round
        up = trees.select(F.col("node").alias("component"), F.col("component").alias("above"))
        higher = materialize(
            trees.join(up, "component", "left").select("node", F.coalesce("above", "component").alias("component"), F.col("above").isNotNull().alias("moved")),
            "trees",
        )
        trees = higher.select("node", "component")
        if higher.where("moved").isEmpty():
            break
    roots = trees.select(F.col("component").alias("node"), "component").distinct()
    return trees.union(roots)
