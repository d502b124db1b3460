"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.session import run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``links`` has the nodes ``a`` and ``b`` of each link, in any direction and
    repeated or not. Returns ``node`` and ``component`` for every node that has a
    link to another. Each step hangs a node's neighbours under the smallest of
    them, first the larger ones, then the smaller, so that long chains shrink by
    half; it ends when every node hangs directly under its component's smallest.
    """
    spark = links.sparkSession

    def store(edges: DataFrame) -> tuple[DataFrame, tuple]:
        kept = write_table(edges.distinct(), run_dir(spark, "components"))
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def under_smallest(edges: DataFrame) -> DataFrame:
        """Each neighbour of a node, and the node, with the smallest among them."""
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return edges.join(least, "a")

    edges, state = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = under_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = under_smallest(large.where("a <> b").distinct())
        edges = small.select("b", "least").unionByName(small.select(F.col("a").alias("b"), "least"))
        edges, now = store(edges.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        if now == state:
            roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now
