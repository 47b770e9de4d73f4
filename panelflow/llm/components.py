"""Connected components of an edge table by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hook(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node.

    ``larger`` links the neighbours above the node; otherwise those below it,
    and the node itself.
    """
    kept = pairs if larger else pairs.filter("b < a")
    least = kept.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    if larger:
        linked = kept.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = (kept.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .union(least.select("a", F.col("m").alias("b"))))
    return linked.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``edges`` (columns a and b).

    The component id is its smallest node.  Nulls and loops link nothing.  Each
    round replaces the edges by fewer hops to smaller nodes and keeps what is
    connected connected; it ends when every node points at its smallest, after
    a number of rounds that grows with the logarithm of the longest path.
    Minima are combined before the shuffle, so a node with very many neighbours
    is one row for each input partition.
    """
    stars = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct(), "edges")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        stars = written(_hook(_hook(_both_ways(stars), True), False), "edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct())
