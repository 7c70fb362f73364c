"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node that is not its own root.

    ``links`` has two columns ``a`` and ``b`` of one ordered type.  Each round
    first ties every node's larger neighbours to the smallest node it knows,
    then does so with its smaller ones, until the links are stars; the number
    of rounds grows with the logarithm of the longest chain.  Minima are taken
    before rows of a node meet, so a node with very many links is no burden.
    """
    known = freeze(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = _mark(known)
    while True:
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct(F.greatest("b", "least").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("link"))
        known = freeze(small.select("link.*").filter("a <> b").distinct())
        last, mark = mark, _mark(known)
        if mark == last:
            return known.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _mark(links: DataFrame) -> tuple:
    """A fingerprint of a set of links, to see when it stops changing."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
