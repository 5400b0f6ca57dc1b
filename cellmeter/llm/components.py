"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.storage import stored


def _to_smallest(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link each node's neighbours to the smallest among them and the node itself.

    With `all_neighbours`, the larger neighbours get a new link (the node's own
    links to smaller ones are found from their side); without, the smaller ones
    and the node itself do. Minima are aggregated before they meet the links,
    so a node with very many neighbours needs no list of them.
    """
    if all_neighbours:
        edges = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    met = edges.join(least, "a")
    if all_neighbours:
        met = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        met = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return met.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b); component is the smallest node reached.

    Alternates two rewritings of the links, which keep the components, until
    each node is linked to its component's smallest node only. The number of
    rounds grows with the logarithm of the longest path.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
