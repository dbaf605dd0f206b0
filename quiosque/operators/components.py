"""Connected components of graphs of any size."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiosque.sources.store import materialize


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The least node of each node's component, for ``edges`` (a, b) between comparable nodes.

    Returns ``node`` and ``root``, with a row for every node that has an edge to another.

    Each round first links the greater neighbours of every node to its least neighbour, and then the
    lesser ones and the node itself.  That keeps components whole, never adds links, and leaves stars around
    the least nodes after few rounds (about the logarithm of the longest chain).  Each round is written
    below ``folder``: a lost executor costs no more than the current round.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("node > root").distinct(), f"{folder}/links-0")
    for turn in count(1):
        around = links.union(links.select("root", "node")).toDF("node", "near")
        least = around.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        greater = (around.where("near > node").join(least, "node")
                   .select(F.col("near").alias("node"), F.col("least").alias("root")).distinct())
        least = greater.groupBy("node").agg(F.min("root").alias("least"))
        lesser = greater.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = materialize(lesser.where("node > root").union(least).distinct(), f"{folder}/links-{turn}")
        # in a star, neither a node nor a root has a second root
        roots = links.select("root").distinct().select("root", F.col("root").alias("itself"))
        all_roots = links.union(roots).groupBy("node").agg(F.min("root").alias("a"), F.max("root").alias("b"))
        if all_roots.where("a < b").isEmpty():
            return links.union(roots)
