"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.staging import staged


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour; combined before the shuffle, so hubs stay cheap."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); component is the smallest
    node that links reach.

    Null ends and self-links are ignored and repeated links count once; an empty
    table gives an empty table. Each step hangs a node's neighbours on the smallest
    of them: first the larger ones, then the smaller ones. Steps needed grow with
    the logarithm of the longest chain. No neighbour list is ever gathered.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        low = _nearest(both).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _nearest(larger)
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(smaller.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
