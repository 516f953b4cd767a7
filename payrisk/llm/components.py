"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.tables import stored


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour and no other, or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return counts.agg(F.count_if((F.col("up") > 0) & (F.col("n") > 1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id in reach) of every node of ``links`` (columns a and b).

    Alternates two steps until all links form stars around their smallest node: each node links its
    larger neighbours to the smallest node it knows, then its smaller ones.  Links never grow in
    number, and chains shorten by a factor each time.  A node with very many links costs partial
    minima and a join that can be split, never a collected list.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _all_stars(links):
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least")
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        large = stored(large.where("a != b").distinct(), "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "least")
        small = (large.join(least, "a").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
                 .union(least.select("a", "least")))
        links = stored(small.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
