"""Connected components of links by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and its ``component``, the smallest id it can reach, for all ids in links ``a``, ``b``.

    Every round ties larger neighbours of an id, then smaller ones, to the smallest id next
    to it, until all ids of a component hang on its smallest. Minima are taken before rows
    meet, so an id with very many links needs no task of its own. Links from an id to
    itself and links with a null are ignored.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = staged(links.where(F.col("a") != F.col("b")).select(a, b).distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(near.union(least.select("a", "m")).distinct(), "edges")
