"""Approximate nearest neighbours by cross-polytope hashing.

Pseudo-random rotations, three rounds of random signs and a fast Hadamard
transform, turn each unit vector; the signed axis it then lies nearest to is
its hash.  ``hashes`` of these make a cell of one table, and there are several
tables.  Every vector is stored in one cell of each table; a query looks into
the ``probes`` cells of each table that it most nearly falls into, and all it
meets there is ranked by exact cosine.

With ``hashes=1`` a table of ``d`` dimensions has ``2 d`` cells, which suits up to
some million vectors; add a hash, and more tables and probes, when cells grow.
Cells of more than ``BLOCK`` vectors or queries are dealt out in blocks.

Queries that meet fewer vectors than asked for, as in small tables, look again
into the wider cells of one hash less, and at last at all vectors.

Equal vectors are searched for once, as one class known by its smallest ids,
so many copies of a vector are neither a crowded cell nor a burden.

Defined results: vectors that are null, empty, zero or hold null or non-finite
components take no part, as queries or as neighbours; vectors meet only those
of their own length; rows that repeat an id count as one vector each.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import freeze

BLOCK = 4096
ROUNDS = 3


def _hadamard(vectors: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = vectors.shape
    half = 1
    while half < width:
        pairs = vectors.reshape(rows, -1, 2, half)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return vectors / np.sqrt(width)


@functools.lru_cache(maxsize=64)
def _signs(width: int, table: int, place: int) -> np.ndarray:
    return np.random.default_rng([width, table, place]).choice([-1.0, 1.0], size=(ROUNDS, width))


def cells(vectors: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """For each row the numbers of its ``probes`` nearest cells of a table, the nearest first."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    codes, costs = np.zeros((len(vectors), 1), dtype=np.int64), np.zeros((len(vectors), 1))
    for place in range(hashes):
        turned = padded
        for signs in _signs(width, table, place):
            turned = _hadamard(turned * signs)
        size = np.abs(turned)
        near = np.argsort(-size, axis=1, kind="stable")[:, : min(probes, width)]
        axis = 2 * near + (np.take_along_axis(turned, near, 1) < 0)
        cost = (size.max(axis=1, keepdims=True) - np.take_along_axis(size, near, 1)) ** 2
        # The cheapest combinations of the cells so far with this hash's axes.
        costs = (costs[:, :, None] + cost[:, None, :]).reshape(len(vectors), -1)
        codes = (codes[:, :, None] * 2 * width + axis[:, None, :]).reshape(len(vectors), -1)
        best = np.argsort(costs, axis=1, kind="stable")[:, :probes]
        codes, costs = np.take_along_axis(codes, best, 1), np.take_along_axis(costs, best, 1)
    return codes


def _in_cells(classes: DataFrame, tables: int, hashes: int, probes: int) -> DataFrame:
    """A row for each class, table and probed cell."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                vectors = own.column("vector").flatten().to_numpy().reshape(-1, length)
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                for table in range(tables):
                    found = cells(vectors, table, hashes, probes)
                    taken = own.take(pa.array(np.repeat(np.arange(len(vectors)), found.shape[1])))
                    where = [pa.array(np.full(found.size, length)), pa.array(np.full(found.size, table)), pa.array(found.ravel())]
                    yield pa.RecordBatch.from_arrays([*taken.columns, *where], [*taken.schema.names, "length", "table", "cell"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in classes.schema)
    return classes.mapInArrow(place, f"{columns}, length long, table long, cell long")


def _nearest_in_cell(most: int, items: pa.Table, queries: pa.Table) -> pa.Table:
    """The ``most`` nearest items of each query."""
    kind = pa.schema([("query", pa.int64()), ("members", pa.list_(pa.int64())), ("score", pa.float64())])
    if not items.num_rows or not queries.num_rows:
        return kind.empty_table()
    items = items.sort_by("class")
    matrix = [np.array(side.column("vector").to_pylist(), dtype=float) for side in (items, queries)]
    norms = [np.linalg.norm(side, axis=1) for side in matrix]
    scores = (matrix[1] @ matrix[0].T) / (norms[1][:, None] * norms[0])
    order = np.argsort(-scores, axis=1, kind="stable")[:, :most]
    query = np.repeat(queries.column("class").to_numpy(), order.shape[1])
    members = items.column("members").combine_chunks().take(pa.array(order.ravel()))
    return pa.table([pa.array(query), members, pa.array(np.take_along_axis(scores, order, 1).ravel())], schema=kind)


def _nearest_classes(classes: DataFrame, asking: DataFrame, most: int, tables: int, probes: int, hashes: int) -> DataFrame:
    """``query``, ``members`` and ``score``: the ``most`` nearest classes that each asking class meets in its cells."""
    items = _in_cells(classes, tables, hashes, 1)
    asked = _in_cells(asking.select("class", "vector"), tables, hashes, probes)
    cell = ["length", "table", "cell"]
    blocks = items.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("item_blocks"))
    asked_blocks = asked.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks"))
    blocks = freeze(blocks.join(asked_blocks, cell))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its side's blocks, once for each block of the other side."""
        mine, each = F.pmod(F.xxhash64("class"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        return side.join(blocks, cell).select(*side.columns, mine, each)

    task = [*cell, "item_blocks", "query_blocks"]
    grouped = dealt(items, "item_blocks", "query_blocks").groupBy(*task).cogroup(dealt(asked, "query_blocks", "item_blocks").groupBy(*task))
    found = grouped.applyInArrow(functools.partial(_nearest_in_cell, most), "query long, members array<long>, score double")

    # A pair met in several tables counts once.
    pairs = found.groupBy("query", F.col("members")[0].alias("class")).agg(F.max("score").alias("score"), F.first("members").alias("members"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    return pairs.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= most).select("query", "members", "score")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int, vec_id: str = "vec_id", vector: str = "embedding", tables: int = 10, probes: int = 8, hashes: int = 1) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``count`` nearest found of each query.

    ``score`` is the cosine in double precision; ties go to the smaller id.
    Every row is a candidate for every query but itself.
    """
    sound = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(sound & F.col("id").isNotNull())

    # A class needs one member more than asked for, as a query isn't its own neighbour.
    first = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= count + 1)
    classes = few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("members")).withColumn("class", F.col("members")[0])
    classes = freeze(classes.select("class", "members", "vector"))
    asking = rows.filter("asks").groupBy("vector").agg(F.lit(True).alias("asks")).join(classes, "vector")

    best_classes = freeze(_nearest_classes(classes, asking, count + 1, tables, probes, hashes))
    for fewer in reversed(range(hashes)):
        served = best_classes.groupBy("query").agg(F.sum(F.size("members")).alias("met")).filter(F.col("met") > count)
        asking = freeze(asking.join(served, F.col("class") == F.col("query"), "left_anti"))
        if asking.isEmpty():
            break
        # Without hashes there is one cell, the same in every table.
        wider = freeze(_nearest_classes(classes, asking, count + 1, tables if fewer else 1, probes, fewer))
        best_classes = best_classes.join(served.select("query"), "query", "left_semi").select(*wider.columns).union(wider)
    askers = rows.filter("asks").join(classes.select("vector", "class"), "vector").select(F.col("id").alias("query_id"), F.col("class").alias("query"))
    each = askers.join(best_classes, "query").select("query_id", "score", F.explode("members").alias("vec_id")).filter("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
