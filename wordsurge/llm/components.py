"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsurge.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b).

    ``component`` is the smallest node that can be reached.  Each step links
    every node's larger neighbours, then its smaller ones, to its smallest
    neighbour, until the graph is made of stars (the alternating algorithm of
    Kiveris et al., 2014).  A node's neighbours are only ever aggregated or
    joined, never gathered, so one node may hold any share of the links.
    An empty table gives an empty result; links to oneself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    state = None
    while True:
        edges = store(_small_star(_large_star(edges)), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(a.alias("node"), b.alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to its smallest neighbour or itself."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()
