"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sensorline.llm.common import staged


def _star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node, and the node, to the smallest of them (both directions in)."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b) that isn't a root itself: the smallest node reachable.

    Alternates two contractions until nothing changes: each node's larger
    neighbours move to its smallest neighbour, then each node and its smaller
    neighbours do. The link count never grows, every pass is a group-by and a
    join, and each pass ends in a written table.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(least, "a").select(F.explode(F.array(
                F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").filter("a != b").distinct()
        )
        edges = staged(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
