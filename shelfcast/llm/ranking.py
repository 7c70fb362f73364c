"""Numbering of all rows of a table in one order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import freeze

# Low bits of a row's increasing id hold its place in its partition.
PLACE_BITS = 33


def rank_rows(rows: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """The rows with a gapless number from 1 in the given order, over any number of tasks.

    Rows are dealt out in ranges and sorted there; the sizes of the earlier
    ranges, one row for each, say where a range begins.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = freeze(ranged.withColumn("_at", F.monotonically_increasing_id()))
    part, place = F.shiftright("_at", PLACE_BITS), F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    sizes = placed.groupBy(part.alias("_of")).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("_of", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_begin"))
    numbered = placed.join(F.broadcast(begins), part == F.col("_of"))
    return numbered.select(*(F.col(name) for name in rows.columns), (F.col("_begin") + place + 1).alias(rank))
