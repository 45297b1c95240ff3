"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (long columns a and b) that is not its component's smallest.

    Each pass hooks the neighbours of a node to the smallest of them, larger
    ones first, until every component is a star around its smallest node. A
    node's neighbours are never gathered: only their minimum is, and the join
    that hands it out is one whose skewed keys Spark can split.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        now = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        hooked = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        nearest = hooked.groupBy("a").agg(F.min("b").alias("m"))
        rest = hooked.join(nearest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = rest.union(nearest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
