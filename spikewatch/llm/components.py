"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from spikewatch.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the smallest node reachable.

    Each round hangs the neighbours of every node on the smallest of them.  The
    link table never grows, a chain shrinks by a constant factor per round, and
    every round is cut off by a checkpoint, so a lost executor repeats one round.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .where("a <> b").distinct())
        lower = large.groupBy("a").agg(F.min("b").alias("root"))
        edges = (large.join(lower, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionAll(lower.select("a", F.col("root").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
