"""Connected components of a graph given as pairs, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that can be reached from it.

    ``links`` has the columns ``a`` and ``b``; order, repeats and self-links don't matter,
    and nodes without a link to another one aren't returned. Each round hangs every
    larger neighbour of a node, and then every smaller one, on the smallest neighbour,
    which at least halves long chains. A node's neighbours are never gathered: their
    minimum is an aggregate, and the join that applies it can be split.
    """
    pairs = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.col("m").alias("b")).where("a <> b")
        pairs = store(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
