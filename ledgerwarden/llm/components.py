"""Connected components of a large graph by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwarden.llm import tables


def with_smallest(edges: DataFrame) -> DataFrame:
    """Every edge ``a, b`` with ``m``, the smallest neighbour of ``a``.

    The minimum is aggregated before the shuffle and joined back, so a node with very
    many neighbours is neither sorted nor kept in one task: Spark splits its edges.
    """
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Each round hangs
    the neighbours of every node on the smallest of them, first the larger
    neighbours, then the others, until nothing moves. Paths shrink by a factor
    each round, so long chains take few rounds.
    """
    edges = tables.stored(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        down = tables.stored(large.where("a != b").distinct(), "links")
        small = with_smallest(down).select(
            F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e")
        )
        edges = tables.stored(small.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
