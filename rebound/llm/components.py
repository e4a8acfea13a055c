"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.tables import release, stage


def components(links: DataFrame) -> DataFrame:
    """Label each node of the links ``(a, b)`` with the smallest node it can reach.

    Alternates two star operations until nothing changes: every neighbour
    above a node is tied to the node's smallest neighbour, then every
    neighbour below it.  Hubs are folded before the shuffle (a minimum per
    node) and joined back, so adaptive execution can split them.

    Returns ``(node, component)``; an empty table gives none.  Links of a node
    with itself and repeated links are harmless.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stage(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        old, links = links, stage(small.where("a <> b").distinct(), "links")
        release(old)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
