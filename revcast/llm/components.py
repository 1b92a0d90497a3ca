"""Connected components of a link table, by repeated joins with each node's smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.store import stored


def connect(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is its component's smallest node.

    Each pass hangs the larger neighbours of a node on the smallest one and then
    the smaller ones too, which keeps the number of links from growing and ends
    after a number of passes that grows with the logarithm of the longest chain.
    Links of a node to itself and repeated links change nothing; no links give
    no rows.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("hi"), F.col("m").alias("lo")).distinct()
        first = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (
            large.join(first, "hi")
            .select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
            .select("e.hi", "e.lo")
            .where("hi != lo")
            .distinct()
        )
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return roots.union(edges.select("lo", "lo").distinct())
