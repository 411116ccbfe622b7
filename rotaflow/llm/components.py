"""Connected components of a graph held in a table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) of every ``node`` that has a link.

    ``links`` has the integer columns ``a`` and ``b``. Every round points the neighbours of each
    node at the smallest of them, first the larger neighbours and then the smaller ones, until
    only stars are left. That takes few rounds even for long chains. The smallest neighbours are
    written out before they are joined, which lets Spark split the links of a node with very many.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(
            F.least(F.min("b"), F.first("a")).alias("least")).checkpoint()
        larger = both.join(least, "a").where("b > a and b <> least").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        # The smallest node of a star keeps no row of its own as ``a``, so add links to it.
        larger = larger.union(least.where("least < a").select("a", "least")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        stars = smaller.union(least.select("a", "least")).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 31))).first()
        if now == state:
            break
        state = now
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(stars.select("b", "b").distinct())
