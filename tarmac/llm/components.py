"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns node and root; loops and repeated edges change nothing, and an
    edge with a null end is left out.  Each pass links all larger neighbours of
    a node to its smallest neighbour, then all smaller ones, until nothing
    moves.  The number of edges never grows, and passes rise with the
    logarithm of the longest chain.  A hub's edges are reduced by a partial
    minimum before they meet, and joins on the hub can be split.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stored(links, "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = _to_smallest_below(_to_smallest_around(links))


def _to_smallest_around(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smallest_below(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest).distinct()
