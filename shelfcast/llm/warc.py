"""WARC records of texts, and a fixity audit of replicated archives.

Replicas are compared by Merkle trees, so that equal ones cost one look at
each root.  A leaf is the hash of a record.  A node covers a range of offsets
and hashes what lies in it in order: records at the lowest level, ranges
``FANOUT`` times as narrow at the others.  The root covers a whole archive.
From roots that differ, the audit follows only differing ranges down to the
records in them, and matches these by their ids.  A lost or added record moves all
later ones of its archive; those are looked at too, but a record that has only moved
is sound.

Everything is a DataFrame expression.  Defined results: a null text is an empty
record; records that share an id are matched by what they hold, then in turn; archives or records that only one side has are reported as missing
there; rows without an archive form one archive of their own; two empty sides
agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import freeze

# Bytes in the narrowest ranges, and how many of one level make one of the next.
RANGE, FANOUT = 1 << 16, 16


def text_records(documents: DataFrame, archive: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``archive``, ``record_id`` and ``record``: each text as the bytes of a WARC conversion record."""
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    name = F.coalesce(F.col(doc_id).cast("string"), F.lit("none"))
    lines = ["WARC/1.1", "WARC-Type: conversion", F.concat(F.lit("WARC-Record-ID: <urn:document:"), name, F.lit(">")), "Content-Type: text/plain; charset=utf-8"]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))
    head = F.concat_ws("\r\n", *(F.lit(line) if isinstance(line, str) else line for line in lines), length, F.lit(""), F.lit(""))
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    return documents.select(archive.alias("archive"), F.col(doc_id).alias("record_id"), record.alias("record"))


def index_records(records: DataFrame) -> DataFrame:
    """``archive``, ``record_id``, ``offset``, ``length`` and ``digest`` (SHA-256) of records laid out in the order of their ids.

    Records are hashed where they are read; only lengths and digests move.
    Lengths are added up in ranges of ids, so a large archive is spread over tasks.
    """
    hashed = records.select("archive", "record_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    order = ["archive", "record_id", "digest"]
    ranged = freeze(hashed.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy(F.col("archive").alias("of"), F.col("range").alias("part")).agg(F.sum("length").alias("size"))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("of", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy("archive", "range").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("within", F.coalesce(F.sum("length").over(before), F.lit(0)))
    placed = within.join(starts, F.col("archive").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part")))
    return placed.select("archive", "record_id", "length", "digest", (F.col("start") + F.col("within")).alias("offset"))


def _ranges(entries: DataFrame, size: int) -> DataFrame:
    """``archive``, ``offset`` and ``digest`` of the ranges of ``size`` bytes over entries below them."""
    start = F.floor(F.col("offset") / size) * size
    parts = F.array_sort(F.collect_list(F.struct("offset", "digest")))
    joined = F.array_join(F.transform(parts, lambda part: F.concat_ws(":", part["offset"], part["digest"])), ",")
    return entries.groupBy("archive", start.alias("offset")).agg(F.sha2(joined, 256).alias("digest"))


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Entries of equal archive and offset whose digests differ, or that one side lacks."""
    ours, theirs = left.alias("l"), right.alias("r")
    same = F.col("l.archive").eqNullSafe(F.col("r.archive")) & (F.col("l.offset") == F.col("r.offset"))
    return ours.join(theirs, same, "full").filter(~F.col("l.digest").eqNullSafe(F.col("r.digest")))


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Damaged records: ``archive``, ``offset``, ``record_id``, ``state`` and the digests of both sides.

    Both sides are tables as ``index_records`` makes them.  ``state`` is
    ``changed``, ``missing`` (in the replica) or ``extra`` (only there).
    """
    sides = [freeze(side) for side in (primary, replica)]
    length = max((side.agg(F.max("offset")).first()[0] or 0) for side in sides)
    levels, size = [], RANGE
    below = sides
    while True:
        below = [freeze(_ranges(side, size)) for side in below]
        levels.append((size, below))
        if size > length:
            break
        size *= FANOUT

    suspect = None
    for size, level in reversed(levels):
        if suspect is not None:
            level = [_inside(side, suspect, size * FANOUT) for side in level]
        found = _differing(*level)
        suspect = freeze(found.select(F.coalesce("l.archive", "r.archive").alias("archive"), F.coalesce("l.offset", "r.offset").alias("offset")))
    found = _unmatched(*(_inside(side, suspect, RANGE) for side in sides))
    state = F.when(F.col("r.digest").isNull(), "missing").when(F.col("l.digest").isNull(), "extra").otherwise("changed")
    both = [F.coalesce(f"l.{name}", f"r.{name}").alias(name) for name in ("archive", "offset", "record_id")]
    return found.select(*both, state.alias("state"), F.col("l.digest").alias("digest"), F.col("r.digest").alias("replica_digest"))


def _unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records of either side without an equal one of their archive and id on the other, those of one id side by side."""

    def numbered(side: DataFrame, *keys: str) -> DataFrame:
        return side.withColumn("turn", F.row_number().over(Window.partitionBy(*keys).orderBy("digest", "offset")))

    def same(keys: tuple[str, ...]) -> Column:
        return reduce(Column.__and__, (F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")) for key in keys))

    equal = ("archive", "record_id", "digest")
    ours, theirs = (freeze(numbered(side, *equal)) for side in (left, right))
    rest = [a.alias("l").join(b.alias("r"), same((*equal, "turn")), "left_anti") for a, b in ((ours, theirs), (theirs, ours))]
    ours, theirs = (numbered(side, "archive", "record_id") for side in rest)
    return ours.alias("l").join(theirs.alias("r"), same(("archive", "record_id", "turn")), "full")


def _inside(entries: DataFrame, ranges: DataFrame, size: int) -> DataFrame:
    """The entries that lie in one of the ranges."""
    inside = ranges.select(F.col("archive").alias("of"), F.col("offset").alias("start"))
    start = F.floor(F.col("offset") / size) * size
    return entries.join(inside, F.col("archive").eqNullSafe(F.col("of")) & (start == F.col("start")), "left_semi")
