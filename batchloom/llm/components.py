"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchloom.llm.tables import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_least(links: DataFrame) -> DataFrame:
    """Links with ``least``, the smallest node among ``a`` and its partners.

    The minima are written first, so that the join has two plain shuffled
    sides and Spark can split a node with very many links over several tasks.
    """
    least = saved(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-partner")
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger
    partners to its smallest one, then links its smaller partners to it. Each
    component ends as a star around its smallest node, after a number of rounds
    that grows with the logarithm of its size. Links with a null end are ignored;
    a link from a node to itself only makes the node appear.
    """
    known = links.where("a is not null and b is not null").select("a", "b").distinct()
    current, before = saved(known, "links"), None
    loops = current.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    current = current.where("a <> b")
    while True:
        large = _with_least(_both_ways(current)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = saved(large.where("a <> b").distinct(), "large-star")
        down = _with_least(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        small = down.select("a", F.col("least").alias("b")).unionAll(down.select(F.col("b").alias("a"), F.col("least").alias("b")))
        current = saved(small.where("a <> b").distinct(), "small-star")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(centres.unionAll(loops)).groupBy("node").agg(F.min("component").alias("component"))
