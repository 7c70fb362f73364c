"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles.  To find fingerprints a few bits apart without comparing all of
them, each is cut into three segments and every segment is decoded by the
binary Golay code [23, 12, 7]: the whole space is covered by balls of three
bits around 4,096 codewords, and a codeword's index is the segment's key.

* If two fingerprints differ in at most four bits, some two of the three
  segments together differ in at most two (pigeonhole).
* Two segments one bit apart share a key if each side also takes the keys of
  all words one bit away; that makes one key for words near their codeword and
  six for the others.  With the neighbours taken on one segment of a pair at a
  time, fingerprints with errors split (0, 0) to (2, 0), (1, 1) or (0, 2) all
  share a key of the pair.

So no link is missed, and each fingerprint has some 30 keys of 24 bits.  Only
fingerprints that share a key are compared.

Defined results: a null text counts as empty; texts without words have
fingerprint zero and are linked like any other; rows with equal ids count as
one document of that id; rows without an id have no component.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm.components import connected_components
from shelfcast.session import freeze

SEED = 42
# Bits of the three segments; the code has 23, the rest is filled with zeros.
SEGMENTS = (22, 21, 21)
# Generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
# Shingles whose hashes are held at a time, so that very long texts need no more memory.
SHINGLES_AT_A_TIME = 1 << 16
# Fingerprints under one key that are compared in one go; more are dealt out in blocks.
BLOCK = 2048
# Up to so many fingerprints under a key, all links are reported; beyond, those that connect them.
SMALL = 64


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text, unsigned."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, dtype=np.int64)
    for begin in range(0, last, SHINGLES_AT_A_TIME):
        part = words[begin : min(begin + SHINGLES_AT_A_TIME, last) + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(gram, SEED) for gram in grams), dtype=np.uint64)
        # Count set bits in bytes of 255 rows, widened once per group of rows.
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > last).tolist())


def fingerprints(documents: DataFrame, shingle: int, keys: list[str], text: str = "text") -> DataFrame:
    """The ``keys`` columns and ``fingerprint`` (64 bits as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(value.as_py() or "", shingle) for value in batch.column(0)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found.view(np.int64))], [*keys, "fingerprint"])

    columns = documents.select(*keys).schema
    return documents.select(text, *keys).mapInArrow(hashed, StructType([*columns, StructField("fingerprint", LongType())]))


@functools.cache
def _golay() -> np.ndarray:
    """For every word of 23 bits the index of the codeword that is at most three bits away."""

    def remainder(words: np.ndarray) -> np.ndarray:
        words = words.copy()
        for bit in range(22, 10, -1):
            words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
        return words

    single = 1 << np.arange(23, dtype=np.int32)
    errors = np.unique(np.concatenate([single & 0, (single[:, None] | single).ravel(), (single[:, None, None] | single[:, None] | single).ravel()]))
    leader = np.zeros(1 << 11, dtype=np.int32)
    leader[remainder(errors)] = errors
    words = np.arange(1 << 23, dtype=np.int32)
    # The upper 12 bits of a codeword determine it.
    return ((words ^ leader[remainder(words)]) >> 11).astype(np.int16)


def _segment_keys(segment: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of each segment, and those of the words within one bit of it (repeats are -1)."""
    index = _golay()
    near = index[np.column_stack([segment, *(segment ^ (1 << bit) for bit in range(width))])].astype(np.int64)
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    return index[segment].astype(np.int64), near


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints: positions in ``prints`` and keys, each pair once."""
    shift, segments = 0, []
    for width in SEGMENTS:
        segments.append(_segment_keys(((prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64), width))
        shift += width
    rows, keys = [], []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        (own_a, near_a), (own_b, near_b) = segments[a], segments[b]
        first = np.where(near_a >= 0, near_a << 12 | own_b[:, None], -1)
        second = np.where((near_b >= 0) & (near_b != own_b[:, None]), own_a[:, None] << 12 | near_b, -1)
        both = np.column_stack([first, second])
        row, column = np.nonzero(both >= 0)
        rows.append(row)
        keys.append(both[row, column] | pair << 24)
    return np.concatenate(rows), np.concatenate(keys)


def _spanning_links(prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of links that connect all fingerprints at most ``most`` bits apart: a spanning forest."""
    label = np.arange(len(prints))
    left, right = [], []
    for i in range(len(prints) - 1):
        near = np.flatnonzero(np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= most) + i + 1
        for j in near[label[near] != label[i]].tolist():
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                left.append(i)
                right.append(j)
    return np.array(left, dtype=int), np.array(right, dtype=int)


def links_in_runs(runs: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints whose run number is the same; equal runs lie together."""
    starts = np.flatnonzero(np.diff(runs, prepend=runs[0] - 1)) if len(runs) else np.array([], dtype=int)
    lengths = np.diff(starts, append=len(runs))
    left, right = [], []
    for start, length in zip(starts[lengths > SMALL].tolist(), lengths[lengths > SMALL].tolist(), strict=True):
        a, b = _spanning_links(prints[start : start + length], most)
        left.append(prints[start + a])
        right.append(prints[start + b])
    # In small runs every fingerprint meets the next, the one after it, and so on.
    at = np.flatnonzero(np.repeat(lengths <= SMALL, lengths))
    for step in range(1, SMALL):
        at = at[at + step < len(runs)]
        at = at[runs[at] == runs[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= most]
        left.append(prints[near])
        right.append(prints[near + step])
    return (np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def near_links(prints: DataFrame, most: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most ``most`` (up to 4) bits apart.

    Fingerprints are grouped by key and compared there.  A key shared by more
    than ``BLOCK`` of them is dealt out in blocks, and each pair of blocks is
    compared on its own, so no task holds more than two blocks of a key.
    """
    if most > 4:
        raise ValueError("the keys find fingerprints up to 4 bits apart")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(values), 4096):
                part = values[start : start + 4096]
                rows, keys = golay_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["key", "print"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            held = np.column_stack([held, np.stack([column.to_numpy() for column in batch.columns])])
            changes = np.any(held[:2, 1:] != held[:2, :-1], axis=0)
            whole = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
            yield links_of(held[:, :whole])
            held = held[:, whole:]
        yield links_of(held)

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        runs = np.concatenate([[0], np.cumsum(np.any(rows[:2, 1:] != rows[:2, :-1], axis=0))])[: rows.shape[1]]
        a, b = links_in_runs(runs, rows[2].view(np.uint64), most)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    entries = prints.select("fingerprint").distinct().mapInArrow(keyed, "key long, print long")
    crowded = entries.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("print"), blocks)
    dealt = entries.join(crowded, "key", "left").select("key", "print", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    # The two blocks a group of rows comes from, as one number.
    pair = F.least("own", "other") * F.lit(1 << 31) + F.greatest("own", "other")
    grouped = dealt.select("key", pair.alias("pair"), "print").repartition("key", "pair").sortWithinPartitions("key", "pair")
    return grouped.mapInArrow(compared, "a long, b long")


def group_near_duplicates(documents: DataFrame, shingle: int, most: int, keys: list[str], text: str = "text") -> DataFrame:
    """The ``keys`` columns, ``fingerprint`` and ``group`` of every row.

    Rows have the same group if a chain of fingerprints, each at most ``most``
    bits from the next, joins them; the group is the chain's smallest one.
    """
    prints = freeze(fingerprints(documents, shingle, keys, text))
    roots = connected_components(near_links(prints, most))
    joined = prints.join(roots, prints["fingerprint"] == roots["node"], "left")
    return joined.select(*(prints[key] for key in keys), prints["fingerprint"], F.coalesce(roots["root"], prints["fingerprint"]).alias("group"))


def drop_near_duplicates(documents: DataFrame, shingle: int, most: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id (rows without one come last).

    Rows that agree in id and text are one document.  Columns stay as they are.
    """
    marked = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    grouped = group_near_duplicates(marked, shingle, most, ["id", "digest"])
    best = grouped.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "digest")).alias("best")).select("best.id", "best.digest")
    kept = marked.join(best, marked["id"].eqNullSafe(best["id"]) & (marked["digest"] == best["digest"]), "left_semi")
    one = Window.partitionBy("id", "digest").orderBy(F.xxhash64("row"))
    return kept.withColumn("place", F.row_number().over(one)).filter("place = 1").select("row.*")
