"""Connected components of a table of links, by alternating large and small stars.

Every round points each node's larger neighbours, then its smaller ones, to the smallest node in
reach, until only stars are left.  A node with very many links is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored


def _least(links: DataFrame) -> DataFrame:
    """Each left node with the smallest node linked to it."""
    return links.groupBy("a").agg(F.min("b").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``a`` (every linked node but the smallest of its component) and ``b``, that smallest node.

    ``links`` has the long columns a and b; their order, repeats and loops make no difference.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
        both = links.unionAll(links.select("b", "a"))
        large = (both.join(_least(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = _least(large)
        small = (large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), "m")
                 .unionAll(least))
        links = stored(small.select("a", F.col("m").alias("b")).distinct(), "links")
