"""Phrases: word sequences that occur together far more often than their parts suggest.

Texts are parsed prefix-free.  A window of words whose checksum is a multiple of
``PERIOD`` triggers a cut, so equal passages are cut alike wherever they stand.
Chunks overlap by the trigger, one word less than the longest phrase, and a
sequence belongs to the chunk in which it starts before the trigger; so every
sequence lies whole in one chunk and is counted once.  Distinct chunks form a
dictionary with their frequencies, and sequences are counted in each of them
once, weighted by its frequency: copied passages cost no more than one.

A sequence is frequent only if all its parts are.  Words are counted first, then
pairs of frequent words, then longer runs of frequent pairs.  Between these
steps, a bit field of fixed size tells tasks which words or pairs are frequent.
It may let others pass, which are counted in vain, but misses none.

Defined results: a null text is empty; a null language is ``und``; repeated
rows count each time; an empty table gives an empty result.  Columns other than
the text and the language are not read.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.perfect_hash import mix
from shelfcast.session import freeze

# A cut is triggered once in so many places.
PERIOD = 16
# Bits of the field of frequent words or pairs (4 MB).
FIELD = 1 << 25
# Distinct chunks that a task holds at a time.
HELD = 100_000
_piece_ends = re.compile(rb"[.,;:!?\x0A-\x0D]")


def chunks(words: list[bytes], longest: int) -> Iterator[tuple[bytes, int]]:
    """Chunks of a piece of text, and how many of the words of each start a sequence that belongs to it."""
    begin, window = 0, longest - 1
    for place in range(1, len(words) - window + 1):
        if zlib.crc32(b" ".join(words[place : place + window])) % PERIOD == 0:
            yield b" ".join(words[begin : place + window]), place - begin
            begin = place
    yield b" ".join(words[begin:]), len(words) - begin


def _handed_on(counts: Counter, names: list[str]) -> pa.RecordBatch:
    keys = list(zip(*counts, strict=True)) or [[] for _ in names[:-1]]
    kinds = {"starts": pa.int32(), "lang": pa.string()}
    columns = [pa.array(key, kinds.get(name, pa.binary())) for name, key in zip(names[:-1], keys, strict=True)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], names)


def chunk_dictionary(documents: DataFrame, longest: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``chunk``, ``starts`` and ``times``: the distinct chunks of all texts and how often each occurs."""
    names = ["lang", "chunk", "starts", "times"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for piece in _piece_ends.split((value.as_py() or b"").lower()):
                    if words := piece.split():
                        for chunk, starts in chunks(words, longest):
                            counts[own, chunk, starts] += 1
                if len(counts) >= HELD:
                    yield _handed_on(counts, names)
                    counts.clear()
        yield _handed_on(counts, names)

    rows = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    parsed = rows.mapInArrow(parse, "lang string, chunk binary, starts int, times long")
    return parsed.groupBy("lang", "chunk", "starts").agg(F.sum("times").alias("times"))


class Chunks:
    """The words of some rows of ``lang`` and ``chunk``, one after another."""

    def __init__(self, rows: pa.Table) -> None:
        lists = pc.split_pattern(rows.column("chunk").combine_chunks(), b" ")
        self.words = lists.flatten()
        lengths = pc.list_value_length(lists).to_numpy()
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.left = lengths[self.row] - self.place
        self.langs = rows.column("lang").combine_chunks()

    def bits(self, size: int) -> np.ndarray:
        """For each word but the last ones, the bit of the ``size`` words from it on in the field of frequent ones."""
        words, langs = self.words.dictionary_encode(), self.langs.dictionary_encode()
        sums, start = (np.array([zlib.crc32(word) for word in side], dtype=np.uint64) for side in (words.dictionary.to_pylist(), pc.cast(langs.dictionary, pa.binary()).to_pylist()))
        sums, count = sums[words.indices.to_numpy()], max(len(self.words) - size + 1, 0)
        found = start[langs.indices.to_numpy()][self.row[:count]]
        for step in range(size):
            found = mix(found << np.uint64(32) ^ found ^ sums[step : step + count])
        return (found % np.uint64(FIELD)).astype(np.int64)

    def sequences(self, begins: np.ndarray, size: int, part: int, frequent: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Rows and phrases of ``size`` words that begin at marked places and consist of ``frequent`` parts."""
        able = begins & (self.left >= size)
        for step in range(size - part + 1 if part else 0):
            able[: len(frequent) - step] &= frequent[step:]
        at = np.flatnonzero(able)
        return self.row[at], pc.binary_join_element_wise(*(self.words.take(pa.array(at + step)) for step in range(size)), b" ")


def frequent_field(phrases: DataFrame, size: int) -> np.ndarray:
    """The bit field of some ``lang``, ``phrase`` rows of ``size`` words; its own size does not depend on theirs."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = Chunks(pa.table(batch.columns, ["lang", "chunk"]))
            bits = chunks.bits(size)[chunks.place[: len(chunks.words) - size + 1] == 0]
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 3), pa.array(1 << (bits & 7))], ["byte", "bits"])

    marked = phrases.select("lang", "phrase").mapInArrow(mark, "byte long, bits long").groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow()
    field = np.zeros(FIELD >> 3, dtype=np.uint8)
    field[marked.column("byte").to_numpy()] = marked.column("bits").to_numpy().astype(np.uint8)
    return field


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together to tables of about ``HELD`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(own.num_rows for own in held) >= HELD:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _count(dictionary: DataFrame, sizes: range, least: int, part: int = 0, field: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of the sequences that occur ``least`` times or more.

    With a ``field``, only sequences are counted whose parts of ``part`` words may all be frequent.
    """
    shared = dictionary.sparkSession.sparkContext.broadcast(field)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tables(batches):
            chunks, frequent = Chunks(rows), np.empty(0, dtype=bool)
            if part:
                bits = chunks.bits(part)
                frequent = (shared.value[bits >> 3] >> (bits & 7) & 1).astype(bool)
            starts, times = (rows.column(name).to_numpy() for name in ("starts", "times"))
            begins = chunks.place < starts[chunks.row]
            for size in sizes:
                row, found = chunks.sequences(begins, size, part, frequent)
                table = pa.table({"lang": chunks.langs.take(pa.array(row)), "phrase": found, "times": times[row]})
                counted = table.group_by(["lang", "phrase"], use_threads=False).aggregate([("times", "sum")])
                yield from counted.rename_columns(["lang", "phrase", "times"]).to_batches(max_chunksize=100_000)

    counted = dictionary.select("lang", "chunk", "starts", "times").mapInArrow(count, "lang string, phrase binary, times long")
    return counted.groupBy("lang", "phrase").agg(F.sum("times").alias("f")).filter(F.col("f") >= least)


def frequent_sequences(dictionary: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``f`` and ``size`` of all sequences of 1 to ``longest`` words that occur ``least`` times or more."""
    words = freeze(_count(dictionary, range(1, 2), least))
    pairs = freeze(_count(dictionary, range(2, 3), least, 1, frequent_field(words, 1)))
    found = words.unionByName(pairs)
    if longest > 2:
        found = found.unionByName(_count(dictionary, range(3, longest + 1), least, 2, frequent_field(pairs, 2)))
    return freeze(found.withColumn("phrase", F.col("phrase").cast("string")).withColumn("size", F.size(F.split("phrase", " "))))


def score_phrases(sequences: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``size``, ``a``, ``l``, ``r``, ``n`` and ``score`` of the sequences of two words or more.

    Cut in two, a phrase of frequency a with parts of frequencies l and r scores
    1000 * a * n / (l * r), rounded down; its lowest-scoring cut counts, the first of equal ones.
    """
    whole = sequences.filter("size > 1").withColumn("words", F.split("phrase", " "))
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = whole.select("lang", "phrase", "size", F.col("f").alias("a"), "words", cut.alias("k"))
    cuts = cuts.withColumns({"first": F.array_join(F.slice("words", F.lit(1), F.col("k")), " "), "rest": F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ")}).drop("words")
    left = sequences.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = sequences.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    met = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang")
    # Whole numbers of up to 38 digits, so nothing is rounded before the division.
    met = met.withColumn("score", F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    return met.groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "n", "cut.score")


def _covered(sequences: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longer``: the highest frequency of a longer sequence in which a phrase lies."""
    long = sequences.filter("size > 2").withColumn("words", F.split("phrase", " "))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: F.array_join(F.slice("words", start, size), " "))))
    return long.select("lang", F.explode(spans).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def mine_phrases(documents: DataFrame, least: int, most: int, longest: int = 5, covered: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words of each language, with ``rank`` from 1.

    Phrases occur ``least`` times or more.  One that lies within a longer phrase is
    left out if that has ``covered`` percent of its occurrences.
    """
    dictionary = freeze(chunk_dictionary(documents, longest, text, lang))
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("starts") * F.col("times")).alias("n"))
    sequences = frequent_sequences(dictionary, longest, least)
    scored = score_phrases(sequences, totals).join(_covered(sequences), ["lang", "phrase"], "left")
    kept = scored.filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
