"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.corpus import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``links`` has two ``long`` columns, ``a`` and ``b``; null ends and loops are
    ignored.  Returns ``(node, root)``, one row per node with a link, the root
    itself included.  Alternates the large-star and small-star steps until every
    link points at a root, which takes a number of steps that grows with the
    logarithm of the component size.  Links stay in tables throughout.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = staged(links.distinct(), "links")
    while not _all_stars(links):
        links = staged(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node is either a root or linked to one root only."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where((F.col("up") + F.col("down")) > 1).where("up > 0").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest of its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.where("b > a").join(least, "a")
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
