"""Resampling of documents by their importance for a target collection.

Texts are lower-cased (A to Z) and cut into words by a pre-tokenizer that needs
no training.  A feature is a run of neighbouring words, and its checksum puts
it into one of a fixed number of buckets.  A bucket's gain says how much more
common it is in the target collection than in the documents, and a document
weighs as much as its features gain on average.  With Gumbel noise drawn from
its id added, the highest scores are a sample in which a document's chance
follows its weight.

Documents are cut into words once; their bucket numbers are kept and read again
for the weights.  The gains are one number for each bucket, whatever the size
of the input.

Defined results: a null text has no words and weighs 0; an empty target
collection or table is a histogram of zeros; each row is a document of its
own, so repeated rows repeat; equal scores are drawn by id, rows without an id
last.  Columns other than the id and the text are not read.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ranking import rank_rows
from shelfcast.session import freeze

# What separates words: every ASCII character but digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Features whose buckets a worker remembers, and characters that are cut into words at a time.
REMEMBERED, CHARS_AT_A_TIME = 500_000, 1_000_000
_between = re.compile(BETWEEN)
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


class Words:
    """Words of a text with their offsets, as the pre-tokenizer cuts them."""

    def __init__(self) -> None:
        from tokenizers import Regex, pre_tokenizers

        self.split = pre_tokenizers.Split(Regex(BETWEEN), "removed").pre_tokenize_str

    def __call__(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        lowered = text.translate(_LOWER)
        if len(lowered) <= CHARS_AT_A_TIME:
            return self.split(lowered)
        found, start = [], 0
        while start < len(lowered):
            # A long text is cut between words.
            gap = _between.search(lowered, start + CHARS_AT_A_TIME)
            stop = gap.end() if gap else len(lowered)
            found += [(word, (start + first, start + last)) for word, (first, last) in self.split(lowered[start:stop])]
            start = stop
        return found


class Buckets(dict):
    """The bucket of each feature."""

    def __init__(self, count: int) -> None:
        self.count = count

    def __missing__(self, feature: str) -> int:
        bucket = zlib.crc32(feature.encode("utf-8", "surrogatepass")) % self.count
        if len(self) < REMEMBERED:
            self[feature] = bucket
        return bucket

    def of(self, words: list[tuple[str, tuple[int, int]]], longest: int) -> list[int]:
        """Buckets of all windows of 1 to ``longest`` neighbouring words, joined by one space."""
        found = [self[word] for word, _ in words]
        for size in range(2, longest + 1):
            windows = zip(*(words[first:] for first in range(size)), strict=False)
            found += [self[" ".join(word for word, _ in window)] for window in windows]
        return found


def _number_type(buckets: int) -> np.dtype:
    return np.min_scalar_type(buckets - 1)


def bucket_features(documents: DataFrame, longest: int, buckets: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``buckets`` (the bucket numbers of all features as bytes) of every document."""
    kind = _number_type(buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, bucket = Words(), Buckets(buckets)
        for batch in batches:
            counts, found = [], []
            for value in batch.column(1):
                words = words_of(value.as_py() or "")
                counts.append(len(words))
                found.append(np.array(bucket.of(words, longest), dtype=kind).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.binary())], ["id", "n_words", "buckets"])

    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "id long, n_words long, buckets binary")


def histogram(features: DataFrame, buckets: int) -> list[int]:
    """How many features of all documents each bucket holds."""
    kind = _number_type(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_py(), dtype=kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    sums = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = [0] * buckets
    for row in sums.collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to every count."""
    buckets, every, wanted = len(corpus), float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((target[b] + 1) * every / ((corpus[b] + 1) * wanted))) for b in range(buckets)]


def resample(documents: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, buckets: int = 10_000, least_words: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``least_words`` words or more, ``percent`` of a hundred
    are drawn; ``rank`` is their place from 1 and null for all others.
    """
    features = freeze(bucket_features(documents, longest, buckets, doc_id, text))
    gains = np.array(bucket_gains(histogram(features, buckets), histogram(bucket_features(target.withColumn("_id", F.lit(0)), longest, buckets, "_id", text), buckets)))
    kind = _number_type(buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_py(), dtype=kind) for value in batch.column(2)]
            sizes = [len(own) for own in found]
            weights = [int(gains[own].sum()) // max(len(own), 1) for own in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], ["id", "n_words", "n_features", "weight"])

    weighed = features.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = freeze(weighed.withColumn("score", F.col("weight") + noise))

    open_to_all = F.col("n_words") >= least_words
    drawn = scored.filter(open_to_all).count() * percent // 100
    ranked = rank_rows(scored.filter(open_to_all), [F.desc("score"), F.asc_nulls_last("id"), F.asc("n_features")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~open_to_all), allowMissingColumns=True).select("id", "n_features", "weight", "score", "rank")
