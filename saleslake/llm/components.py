"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); ``root`` is the smallest node of its component.

    Each round hands every node, and its root, the smallest root among its neighbours, and then
    jumps from roots to their roots, so a chain of n links settles in about log2(n) rounds.
    """
    checkpoint_root(links.sparkSession)
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*").distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root"))
    while True:
        own = roots.select(F.col("node").alias("a"), F.col("root").alias("own"))
        near = roots.select(F.col("node").alias("b"), F.col("root").alias("near"))
        offers = both.join(near, "b").groupBy("a").agg(F.min("near").alias("near")).join(own, "a")
        offers = offers.where("near < own").select(F.explode(F.array("a", "own")).alias("node"), "near").groupBy("node").agg(F.min("near").alias("near"))
        taken = roots.join(offers, "node", "left").select("node", F.coalesce(F.least("root", "near"), "root").alias("root"), F.coalesce(F.col("near") < F.col("root"), F.lit(False)).alias("changed")).checkpoint()
        above = taken.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = taken.join(above, "root").select("node", F.col("top").alias("root")).checkpoint()
        if taken.where("changed").isEmpty():
            return roots
