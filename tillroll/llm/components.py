"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``edges`` (``a``, ``b``: bigint).

    Each round links every node's neighbours to the smallest one, first the
    larger neighbours and then the smaller ones, until every node hangs on its
    component's smallest node; the rounds grow with the logarithm of the
    graph's size.  Minima are combined before the shuffle, and each round's
    edges are stored, so hubs and lost executors do no harm.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    now, before = store(linked(edges), "component-edges"), None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours go to the smallest node around.
        now = store(linked(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))),
                    "component-edges")
        # So do smaller neighbours and the node itself.
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        joined = now.join(least, "a")
        now = store(linked(joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                           .union(least.select("a", F.col("m").alias("b")))), "component-edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = state
