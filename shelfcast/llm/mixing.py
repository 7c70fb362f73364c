"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the copies expected of it in the mix, between 0 and
``most_copies``.  Of all rates that give each source its target of words, the
ones closest to one copy of each document are wanted, closeness being the
relative entropy of the copies.  A document's entropy counts for its words
plus those of an average document, which keeps long documents from taking all
of the change.  The solution tilts the rates exponentially,

    rate = most_copies * p,   p / (1 - p) = base * exp(tilt * words / (words + mean)),

with one tilt for each source.  Newton steps on the convex dual find the tilts;
each step sums over the documents of all sources as one Spark job.

Rates become copies by systematic rounding in the order of size: the copies of
the first n documents differ from their summed rates by less than one, so the
words taken from a source miss its target by less than its longest document
has, and of several ways to start the rounding the nearest is taken.  Where the miss
still shows, as in a source of few and long documents, single copies are then added or
taken back, each time the one that brings the source nearest to its target.

Defined results: a null text has no words; documents without words take no
part and yield no words; a null source is a source of its own, ordered last; an empty table
gives an empty one.  Rows are rounded in an order that only their values
decide, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import freeze

WORD = r"[^\x20\x09-\x0D]+"
# Parts in which documents of one source and size are numbered.
PARTS = 4096
# Newton steps at most, and the relative miss of a target at which they stop.
STEPS, CLOSE = 40, 1e-4
# Offsets tried for rounding.
OFFSETS = 32
# A miss that shows, as a share of the target, and how many copies of a source are changed for it at most.
VISIBLE, CHANGES = 1e-3, 6


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: float) -> DataFrame:
    """Sources with their ``source_size`` and ``target``.

    ``sizes`` has ``source``, ``size`` and ``n`` (documents).  Sources in code
    point order, null last, take the weights in turn and share ``share`` times
    all words.  A target stops at ``most_copies`` times the source's size, and
    the excess goes to the others by weight.  The table has one row for each
    source and no text.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)
    rows = totals.withColumn("weight", weight).withColumn("room", F.col("source_size") * float(most_copies))
    # Sources fill up in the order of their room for their weight.  What the
    # earlier ones leave, shared by weight, is the level of the rest.
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, every = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words = F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", words / open_weight).withColumn("place", F.row_number().over(filling))
    # The first source that its level does not fill sets the level of all later ones.
    level = F.min(F.when(F.col("level") * F.col("weight") < F.col("room"), F.struct("place", "level"))).over(every)["level"]
    target = F.least("room", F.coalesce(level * F.col("weight"), F.col("room")))
    return rows.select("source", "source_size", target.alias("target"))


def _share_of_copies(tilt: Column, size: Column, mean: Column, most_copies: float) -> Column:
    """The rate of a document as a share of ``most_copies``."""
    tilted = math.log(most_copies - 1) - tilt * size / F.greatest(size + mean, F.lit(1.0))
    return 1 / (1 + F.exp(tilted))


def solve_tilts(sizes: DataFrame, targets: DataFrame, most_copies: float) -> DataFrame:
    """``targets`` with the ``mean`` size and ``tilt`` of each source.

    Newton steps, kept within the bounds that earlier steps have proven.
    """
    means = sizes.groupBy(F.col("source").alias("of")).agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    same = F.col("source").eqNullSafe(F.col("of"))
    start = {"tilt": F.lit(0.0), "low": F.lit(-200.0), "high": F.lit(200.0)}
    state = freeze(targets.join(means, same).drop("of").withColumns(start))
    share = _share_of_copies(F.col("tilt"), F.col("size"), F.col("mean"), most_copies)
    words = F.col("n") * F.col("size") * most_copies
    slope = words * F.col("share") * (1 - F.col("share")) * F.col("size") / F.greatest(F.col("size") + F.col("mean"), F.lit(1.0))
    for _ in range(STEPS):
        tilted = sizes.join(state.select(F.col("source").alias("of"), "tilt", "mean"), same).withColumn("share", share)
        sums = tilted.groupBy("of").agg(F.sum(words * F.col("share")).alias("words"), F.sum(slope).alias("slope"))
        seen = state.join(sums, same).drop("of").withColumn("miss", F.col("target") - F.col("words"))
        low = F.when(F.col("miss") >= 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("miss") <= 0, F.col("tilt")).otherwise(F.col("high"))
        seen = seen.withColumns({"low": low, "high": high})
        newton = F.col("tilt") + F.try_divide("miss", "slope")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        # A source that all its copies just fill has no finite tilt and needs none.
        full = F.col("target") >= F.col("source_size") * most_copies
        off = ~full & (F.abs("miss") > F.col("target") * CLOSE)
        fresh = F.when(~off, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = freeze(seen.select("source", "source_size", "target", "mean", fresh.alias("tilt"), "low", "high", off.alias("off")))
        if not state.filter("off").limit(1).count():
            break
    return state.select("source", "source_size", "target", "mean", "tilt")


def _copies(begin: Column, rates: Column, offset: Column) -> Column:
    """Copies due to documents whose summed rates start at ``begin`` and amount to ``rates``."""
    start = begin + offset
    return F.floor(start + rates) - F.floor(start)


def mix_sources(documents: DataFrame, weights: tuple[float, ...], share: float, most_copies: int = 2, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """For every document ``id``, ``digest`` (of its text and source), ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` go to the sources in code point order, again and again;
    ``share`` is the size of the mix in terms of the input.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text, source).alias("digest"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
    rows = freeze(rows.withColumn("part", F.pmod(F.xxhash64("id", "digest"), F.lit(PARTS))))
    groups = freeze(rows.groupBy("source", "size", "part").agg(F.count("*").alias("n")))
    sizes = groups.groupBy("source", "size").agg(F.sum("n").alias("n"))
    tilts = solve_tilts(sizes, source_targets(sizes, weights, share, most_copies), most_copies)

    full = F.col("target") >= F.col("source_size") * most_copies
    rate = F.when(full, F.lit(float(most_copies))).otherwise(most_copies * _share_of_copies(F.col("tilt"), F.col("size"), F.col("mean"), most_copies))
    tilts = tilts.withColumnRenamed("source", "of")
    rated = sizes.join(tilts, sizes["source"].eqNullSafe(tilts["of"])).withColumn("rate", rate)
    before = Window.partitionBy("of").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rated = rated.withColumn("begin", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(before), F.lit(0.0))).drop("source")
    # Of the even offsets for rounding, each source takes the one that comes nearest to its target.
    taken = [F.sum(F.col("size") * _copies(F.col("begin"), F.col("n") * F.col("rate"), F.lit(i / OFFSETS))) for i in range(OFFSETS)]
    misses = F.array(*(F.struct(F.abs(words - F.first("target")).alias("miss"), F.lit(i / OFFSETS).alias("offset")) for i, words in enumerate(taken)))
    offsets = rated.groupBy(F.col("of").alias("whose")).agg(F.array_min(misses)["offset"].alias("offset"))
    rated = rated.join(offsets, rated["of"].eqNullSafe(offsets["whose"]))
    rated = rated.select("of", F.col("size").alias("of_size"), "source_size", "target", "rate", "begin", "offset")
    # Documents of one size are numbered in parts, which begin where the earlier parts end.
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = groups.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = parts.join(rated, parts["source"].eqNullSafe(rated["of"]) & (parts["size"] == rated["of_size"]))
    parts = parts.select("of", "of_size", F.col("part").alias("of_part"), "first", "source_size", "target", "rate", "begin", "offset")

    within = Window.partitionBy("source", "size", "part").orderBy("id", "digest")
    placed = rows.withColumn("place", F.row_number().over(within))
    placed = placed.join(parts, placed["source"].eqNullSafe(parts["of"]) & (placed["size"] == parts["of_size"]) & (placed["part"] == parts["of_part"]))
    place = F.col("first") + F.col("place")
    copies = _copies(F.col("begin") + (place - 1) * F.col("rate"), F.col("rate"), F.col("offset"))
    placed = placed.select("id", "digest", "source", "size", place.alias("place"), "source_size", "target", F.least(copies, F.lit(most_copies)).cast("int").alias("copies"))
    return _settle(freeze(placed), most_copies).select("id", "digest", "size", "source_size", "target", "copies")


def _settle(placed: DataFrame, most_copies: int) -> DataFrame:
    """The rows with single copies changed in sources whose words visibly miss their target."""
    for _ in range(CHANGES):
        sums = placed.groupBy(F.col("source").alias("of")).agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("miss"), F.first("target").alias("wanted"))
        sums = freeze(sums.filter(F.abs("miss") > F.col("wanted") * VISIBLE))
        change = F.when(F.col("miss") > 0, 1).otherwise(-1)
        left = F.abs(F.col("miss") - change * F.col("size"))
        able = (F.col("copies") + change).between(0, most_copies) & (left < F.abs("miss"))
        missing = placed.join(sums, placed["source"].eqNullSafe(sums["of"])).filter(able)
        best = freeze(missing.groupBy("of").agg(F.min(F.struct(left.alias("left"), "size", "place", change.alias("change"))).alias("best")).select("of", "best.size", "best.place", "best.change"))
        if best.isEmpty():
            break
        same = placed["source"].eqNullSafe(best["of"]) & (placed["size"] == best["size"]) & (placed["place"] == best["place"])
        changed = (F.col("copies") + F.coalesce("change", F.lit(0))).cast("int").alias("copies")
        placed = freeze(placed.join(best, same, "left").select(*(placed[name] for name in placed.columns if name != "copies"), changed))
    return placed


def take_copies(documents: DataFrame, mix: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of a mix, each as often as it has copies; columns stay as they are."""
    totals = mix.groupBy("id", "digest").agg(F.sum("copies").alias("copies")).filter("copies > 0")
    marked = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("own"), F.xxhash64(text, source).alias("mark"))
    found = marked.join(totals, marked["own"].eqNullSafe(totals["id"]) & (marked["mark"] == totals["digest"]))
    # Equal documents share their copies; the first row stands for all.
    one = Window.partitionBy("own", "mark").orderBy(F.xxhash64("row"))
    first = found.withColumn("place", F.row_number().over(one)).filter("place = 1")
    return first.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
