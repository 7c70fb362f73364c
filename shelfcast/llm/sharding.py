"""Shards of a table by jump consistent hashing.

A row's key and the number of shards decide its shard.  When one shard is
appended, each row stays or moves into the new one, so only the necessary
fraction moves, and no ring table is kept.

The hash follows a row through the growth of the table: from shard ``b`` it
jumps to the next count at which it would move, ``floor((b + 1) / r)`` with
``r`` drawn evenly from (0, 1], until that lies beyond the number of shards.
Draw number ``i`` is the hash of the key and ``i``.

Everything is a DataFrame expression.  Defined results: null keys share one
shard; rows with equal keys share a shard; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A row makes about ln(shards) jumps, 22 for two billion shards; more than 96 have a chance below 1e-30.
MOST_JUMPS = 96
# Parts of a shard whose rows are numbered apart from each other.
PARTS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key among ``shards``."""
    if shards < 1:
        raise ValueError("there must be a shard")

    def jump(state: Column, draw: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, draw), 11) + 1) / F.lit(float(1 << 53))
        further = F.least(F.floor((state["next"] + 1) / even), F.lit(shards).cast("long"))
        moves = state["next"] < shards
        return F.struct(F.when(moves, state["next"]).otherwise(state["shard"]).alias("shard"), F.when(moves, further).otherwise(state["next"]).alias("next"))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    draws = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(draws, start, jump, lambda state: state["shard"].cast("int"))


def number_rows(rows: DataFrame, group: str, slot: str = "slot") -> DataFrame:
    """The rows with a gapless number from 0 within each ``group``.

    Equal rows are counted first and get consecutive numbers.  The others are
    numbered in hashed parts, and the parts' totals (at most ``PARTS`` for a
    group) say where each part begins, so a large group is many tasks' work.
    """
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(PARTS)))
    totals = counted.groupBy(group, "_part").agg(F.sum("_copies").alias("_total"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_begin"))
    within = Window.partitionBy(group, "_part").orderBy(*columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.withColumn("_last", F.sum("_copies").over(within)).join(begins, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    end = F.col("_begin") + F.col("_last")
    return placed.select(*columns, F.explode(F.sequence(end - F.col("_copies"), end - 1)).alias(slot))


def write_shards(documents: DataFrame, path: str, shards: int, key: str = "doc_id", parts: int = 8) -> None:
    """Write the documents as one folder for each shard, each of several files."""
    shard = jump_shard(F.col(key), shards)
    spread = F.pmod(F.xxhash64(F.struct("*")), F.lit(parts))
    documents.withColumn("shard", shard).repartition("shard", spread).write.partitionBy("shard").parquet(path)


def shard_documents(documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document its size, text checksum, shard, slot and its shard after one more is appended.

    ``size`` is the UTF-8 length of the text plus 1; a null text counts as
    empty.  ``slot`` numbers the documents of a shard from 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    key = F.col(doc_id)
    rows = documents.select(
        key.alias("doc_id"),
        (F.octet_length(whole).cast("long") + 1).alias("size"),
        F.crc32(F.encode(whole, "UTF-8")).alias("text_crc32"),
    )
    placed = rows.withColumns({"shard": jump_shard(F.col("doc_id"), shards), "grown_shard": jump_shard(F.col("doc_id"), shards + 1)})
    return number_rows(placed, "shard")
