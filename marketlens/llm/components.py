"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _pointed(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the least of them and the node itself.

    ``links`` go from ``a`` to ``b``. Counting and joining back keeps no node's neighbours together in one task.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Alternates large-star and small-star steps until every node points at its component. Links may be repeated, go
    either way or join a node to itself; nodes without links to others are absent.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        state = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = stored(_pointed(_pointed(both, True), False), "links")
