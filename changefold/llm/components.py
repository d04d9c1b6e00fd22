"""Connected components of a link table, as alternating star contractions.

Each round hangs every node under the smallest node it can see, first from
its larger neighbours (large star), then from its smaller ones (small star),
until all components are stars (Kiveris et al., 2014).  A node with very many
links costs one row per link and never a list, and no links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.common import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link; ``component`` is its smallest node.

    ``links`` has ``a`` and ``b``; direction, repeats and loops do not matter.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = settled(edges, "links"), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()) != before:
        before = now
        edges = settled(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()
