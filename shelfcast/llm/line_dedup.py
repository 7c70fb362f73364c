"""Removal of lines that many documents share.

A line's key is the line without white space at its ends and with A to Z
lower-cased; keys of ``SHORTEST`` code points or more take part.  A key found in
enough documents stays only in the one with the largest id.

Lines travel as 128-bit hashes, never as text.  The distinct hashes that occur in
several documents are dealt into shards.  A shard is a minimal perfect hash with
three arrays beside it: a fingerprint of each line, the number of its documents
and the id of the one that keeps it.  The documents' hashes probe these arrays,
and what is to be dropped goes back to the documents.  Shards have a bounded number of
lines.  A shard that is asked for often, as one with a very common line, is copied,
and each copy answers a bounded number of probes.

Defined results: a null or empty text is one empty line; each row is a document of
its own, and all rows of the largest id keep a line; rows without an id keep all
lines and count for none; an empty table gives an empty one.  Columns other than
the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.perfect_hash import PerfectHash
from shelfcast.session import freeze

SHORTEST = 20
# Lines in a shard and probes answered by one copy of it, about.
LINES, PROBES = 1 << 15, 1 << 16
_SPACE = " \t\n\x0b\x0c\r"


def line_hash(line: str) -> bytes | None:
    """The hash of a line's key; None for keys that are too short to take part."""
    import xxhash

    key = line.strip(_SPACE)
    return xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()) if len(key) >= SHORTEST else None


def _as_keys(hashes: pa.ChunkedArray) -> np.ndarray:
    """Hashes as rows of two unsigned numbers."""
    return np.frombuffer(b"".join(hashes.to_pylist()), dtype=np.uint64).reshape(-1, 2)


def hash_lines(documents: DataFrame) -> DataFrame:
    """``id`` and ``line``: the hash of every distinct line of each document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = {line_hash(line) for line in (value.as_py() or "").split("\n")} - {None}
                ids += [own] * len(found)
                lines += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], ["id", "line"])

    return documents.select("id", "text").filter("id is not null").mapInArrow(hashed, "id long, line binary")


def index_lines(repeated: DataFrame, shards: int) -> DataFrame:
    """One row for each shard of ``line``, ``documents``, ``keeper`` rows: its perfect hash and the arrays behind it."""

    def build(lines: pa.Table) -> pa.Table:
        keys = _as_keys(lines.column("line"))
        perfect = PerfectHash.build(keys)
        order = np.argsort(perfect(keys))
        counts, keepers = (lines.column(name).to_numpy()[order] for name in ("documents", "keeper"))
        # The half of a hash that did not choose the first place tells lines apart that are not in the index.
        arrays = [keys[order, 1], counts.astype(np.uint64), keepers.astype(np.int64)]
        row = [lines.column("shard")[0].as_py(), [level.tobytes() for level in perfect.levels], *(array.tobytes() for array in arrays)]
        return pa.table({name: pa.array([value], kind) for name, value, kind in zip(names, row, kinds, strict=True)})

    names, kinds = ["shard", "levels", "fingerprints", "counts", "keepers"], [pa.int64(), pa.list_(pa.binary()), pa.binary(), pa.binary(), pa.binary()]
    sharded = repeated.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("long"))
    return sharded.groupBy("shard").applyInArrow(build, "shard long, levels array<binary>, fingerprints binary, counts binary, keepers binary")


def probe_index(lines: DataFrame, index: DataFrame, shards: int, least: int) -> DataFrame:
    """The ``id``, ``line`` rows that are to be dropped: lines of ``least`` documents or more, but for those of the keeper."""

    def probe(asked: pa.Table, found: pa.Table) -> pa.Table:
        if not found.num_rows or not asked.num_rows:
            return asked.select(["id", "line"]).slice(0, 0)
        shard = found.slice(0, 1).to_pylist()[0]
        perfect = PerfectHash([np.frombuffer(level, dtype=np.uint64) for level in shard["levels"]])
        fingerprints, counts = (np.frombuffer(shard[name], dtype=np.uint64) for name in ("fingerprints", "counts"))
        keepers, keys = np.frombuffer(shard["keepers"], dtype=np.int64), _as_keys(asked.column("line"))
        place = perfect(keys)
        known = (place >= 0) & (fingerprints[place] == keys[:, 1])
        dropped = known & (counts[place] >= least) & (keepers[place] != asked.column("id").to_numpy())
        return asked.select(["id", "line"]).filter(pa.array(dropped))

    asked = lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("long"))
    copies = asked.groupBy("shard").agg(F.ceil(F.count("*") / PROBES).alias("copies"))
    copy = F.pmod(F.xxhash64("id"), F.col("copies"))
    asked = asked.join(copies, "shard").select("shard", copy.alias("copy"), "id", "line")
    copied = index.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")
    return asked.groupBy("shard", "copy").cogroup(copied.groupBy("shard", "copy")).applyInArrow(probe, "id long, line binary")


def drop_shared_lines(documents: DataFrame, least: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``text`` (the lines that stay), ``n_lines`` (before) and ``n_dropped`` of every document.

    Lines found in ``least`` documents or more are dropped but for the largest id.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    lines = freeze(hash_lines(rows))
    repeated = freeze(lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("id").alias("keeper")).filter("documents > 1"))
    shards = repeated.count() // LINES + 1
    dropped = probe_index(lines, index_lines(repeated, shards), shards, least)
    dropped = dropped.groupBy(F.col("id").alias("of")).agg(F.collect_set("line").alias("dropped"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for value, marked in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                lines = (value.as_py() or "").split("\n")
                hashes = set(marked or ())
                kept = [line for line in lines if line_hash(line) not in hashes] if hashes else lines
                texts.append("\n".join(kept))
                before.append(len(lines))
                gone.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())], ["id", "text", "n_lines", "n_dropped"])

    marked = rows.join(dropped, F.col("id") == F.col("of"), "left").select("id", "text", "dropped")
    return marked.mapInArrow(clean, "id long, text string, n_lines long, n_dropped long")
