"""Exact top-k search by BM25 for the documents most like whole texts.

The index is an inverted one, in segments of up to ``DOCUMENTS`` documents: the terms
of a segment in order, and for each of them its postings, which are the documents that have
it and how often.  Each segment is searched on its own.  Document frequencies and
the mean length are of all documents, so a document has the same score wherever
it lies, and the best of all segments together are exact.

A query reads the postings of its own terms only, rare terms first.  The best
documents by these are scored in full, which gives a score to reach.  Common terms,
which have most of the postings, are read only until the others can add no more than a
part of that score.  The highest scores of these others in each block of documents
bound what a document can still reach, and only documents whose bound is high
enough are looked up.

The index stays where it is; the queries come to it in rounds of about
``QUERY_TERMS`` terms, so neither grows with the other.

Defined results: null and empty texts are documents without terms; queries
without terms find nothing; equal scores are ordered by id; rows that repeat an
id are documents of their own; rows without an id take no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import freeze, scratch_path

K1, B = 1.2, 0.75
BLOCK = 64
# Terms in more than one of so many documents of a segment are common ones.
COMMON = 8
# A query reads common terms until the others can add only this share of the score to reach.
LEFT = 0.4
# A segment is full at so many documents (32,767 at most) or postings, which bounds the memory of a task.
DOCUMENTS, POSTINGS = 4096, 1_000_000
# Terms of queries in one round.
QUERY_TERMS = 1_000_000
# More than a bound can lose by adding in another order than the scores, as a share of it.
SLACK = 1e-9
# Segments are large rows, so each is written and read by itself.
ONE_BY_ONE = {"parquet.block.row.count.limit": 1}
SEGMENT = "doc_ids array<long>, lengths array<int>, terms array<string>, sizes array<int>, places array<int>, counts array<int>"
_words = re.compile(r"\w+").findall


def terms(text: str | None) -> Counter:
    """Lower-case words of a text and their counts."""
    return Counter(_words((text or "").lower()))


def _segment(documents: list[tuple[int, Counter]]) -> pa.RecordBatch:
    """The inverted index of some documents, as one row."""
    names = pa.array([name for _, own in documents for name in own], pa.string()).dictionary_encode()
    order = pc.sort_indices(names.dictionary).to_numpy()
    codes = np.argsort(order)[names.indices.to_numpy()]
    postings = np.argsort(codes, kind="stable")
    places = np.repeat(np.arange(len(documents)), [len(own) for _, own in documents])
    counts = np.fromiter((count for _, own in documents for count in own.values()), np.int32, len(codes))
    columns = [
        pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        pa.array([own.total() for _, own in documents], pa.int32()),
        names.dictionary.take(pa.array(order)),
        pa.array(np.bincount(codes, minlength=len(order)), pa.int32()),
        pa.array(places[postings], pa.int32()),
        pa.array(counts[postings], pa.int32()),
    ]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column) for column in columns]
    return pa.RecordBatch.from_arrays(lists, ["doc_ids", "lengths", "terms", "sizes", "places", "counts"])


def build_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Segments of an inverted index, one a row.

    ``doc_ids`` and ``lengths`` in words are by document; ``terms`` and ``sizes`` (documents that have
    it) by term; ``places`` (a document's number in ``doc_ids``) and ``counts`` by posting, term after term.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, postings = [], 0
        for batch in batches:
            for number, value in zip(batch.column(0), batch.column(1), strict=True):
                own = terms(value.as_py())
                if gathered and (len(gathered) == DOCUMENTS or postings + len(own) > POSTINGS):
                    yield _segment(gathered)
                    gathered, postings = [], 0
                gathered.append((number.as_py(), own))
                postings += len(own)
        if gathered:
            yield _segment(gathered)

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    return rows.mapInArrow(index, SEGMENT)


def query_terms(queries: DataFrame) -> DataFrame:
    """``query`` and ``term``: every term of each query text, once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(terms(value.as_py())) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["query", "terms"])

    rows = queries.select(F.col("query").cast("long").alias("query"), "text").filter("query is not null")
    return rows.mapInArrow(split, "query long, terms array<string>").select("query", F.explode("terms").alias("term")).distinct()


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class Queries:
    """The queries of a round; their terms are numbered in order."""

    def __init__(self, asked: pa.Table) -> None:
        coded = pa.array(asked.column("term").to_numpy(), pa.string()).dictionary_encode()
        codes, idf = coded.indices.to_numpy(), np.empty(len(coded.dictionary))
        idf[codes] = asked.column("idf").to_numpy()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        self.vocabulary, self.idf = coded.dictionary.take(pa.array(order)), idf[order]
        self.ids, query = np.unique(asked.column("query").to_numpy(), return_inverse=True)
        numbers = np.argsort(order)[codes]
        self.numbers = numbers[np.lexsort((numbers, query))]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(query, minlength=len(self.ids)))])


class Segment:
    """A segment of the index, opened for the terms of a round of queries."""

    def __init__(self, row: pa.RecordBatch, queries: Queries, mean_length: float) -> None:
        self.ids, lengths, sizes, places, counts = (row.column(name).flatten().to_numpy().astype(np.int64) for name in ("doc_ids", "lengths", "sizes", "places", "counts"))
        held = pc.index_in(queries.vocabulary, value_set=row.column("terms").flatten())
        asked = np.flatnonzero(held.is_valid().to_numpy(zero_copy_only=False))
        held = held.drop_null().to_numpy()
        at = _runs((np.cumsum(sizes, dtype=np.int64) - sizes)[held], sizes[held])
        term, self.places, counts = np.repeat(asked, sizes[held]), places[at], counts[at]
        self.scores = queries.idf[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.places] / mean_length))
        self.sizes = np.bincount(term, minlength=len(queries.idf))
        self.starts = np.cumsum(self.sizes) - self.sizes

        # A term's postings in one block of documents lie together.
        block = self.places // BLOCK
        new = np.flatnonzero(np.diff(term * (len(self.ids) // BLOCK + 1) + block, prepend=-1))
        self.blocks, self.maxima = block[new], np.maximum.reduceat(self.scores, new) if len(new) else self.scores
        self.block_counts = np.bincount(term[new], minlength=len(queries.idf))
        self.block_starts = np.cumsum(self.block_counts) - self.block_counts
        self.highest = np.zeros(len(queries.idf))
        np.maximum.at(self.highest, term[new], self.maxima)

        # Scores of common terms by document, to look single ones up.
        common = np.flatnonzero(self.sizes * COMMON > len(self.ids))
        self.column = np.full(len(queries.idf), -1)
        self.column[common] = np.arange(len(common))
        self.common, column = np.zeros((len(self.ids), len(common))), self.column[term]
        self.common[self.places[column >= 0], column[column >= 0]] = self.scores[column >= 0]

        # The same postings by document, to score single ones in full.
        order = np.argsort(self.places.astype(np.int16), kind="stable")
        self.own_terms, self.own_scores = term[order].astype(np.int32), self.scores[order]
        self.own_sizes = np.bincount(self.places, minlength=len(self.ids))
        self.own_starts = np.cumsum(self.own_sizes) - self.own_sizes

    def best(self, numbers: np.ndarray, asked: np.ndarray, query: int, most: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that may be among the ``most`` best of a query, given the score to reach.

        ``numbers`` are the query's terms, which are also marked in ``asked``.
        """
        numbers = numbers[self.sizes[numbers] > 0]
        column = self.column[numbers]
        scores = self._add_up(numbers[column < 0])
        scores[self.ids == query] = -np.inf
        common = numbers[column >= 0]
        if len(scores) > most:
            first = np.argpartition(scores, -most)[-most:]
            least = max(least, self._with_common(scores, first, common).min() * (1 - SLACK))
        # The terms that give most for each posting come first; ``left`` is what the terms from each one on can add.
        common = common[np.argsort(-self.highest[common] / self.sizes[common], kind="stable")]
        left = np.cumsum(self.highest[common][::-1])[::-1]
        read = np.count_nonzero(left > least * LEFT)
        scores += self._add_up(common[:read])
        bounds = scores + np.repeat(self._bounds(common[read:]), BLOCK)[: len(scores)]
        found = np.flatnonzero((bounds > 0) & (bounds >= least * (1 - SLACK)))
        full = self._with_common(scores, found, common[read:])
        if len(full) > most:
            least = max(least, np.partition(full, -most)[-most])
        found = found[full >= least * (1 - SLACK)]
        exact = self._exact(found, asked)
        return self.ids[found[exact > 0]], exact[exact > 0]

    def _add_up(self, numbers: np.ndarray) -> np.ndarray:
        """What some terms give to each document."""
        at = _runs(self.starts[numbers], self.sizes[numbers])
        # Without postings the sums would be whole numbers.
        return np.bincount(self.places[at], self.scores[at], len(self.ids)).astype(np.float64)

    def _with_common(self, scores: np.ndarray, places: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Scores of some documents with what further common terms give to them."""
        return scores[places] + self.common[places[:, None], self.column[numbers]].sum(axis=1)

    def _bounds(self, numbers: np.ndarray) -> np.ndarray:
        """What some terms can give at most to a document of each block."""
        at = _runs(self.block_starts[numbers], self.block_counts[numbers])
        return np.bincount(self.blocks[at], self.maxima[at], len(self.ids) // BLOCK + 1)

    def _exact(self, places: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Scores of some documents, each added up in the order of its terms."""
        sizes = self.own_sizes[places]
        at = _runs(self.own_starts[places], sizes)
        return np.bincount(np.repeat(np.arange(len(places)), sizes), self.own_scores[at] * asked[self.own_terms[at]], len(places))


def best_documents(batches: Iterator[pa.RecordBatch], queries: Queries, most: int, mean_length: float) -> Iterator[pa.RecordBatch]:
    """The ``most`` best documents of each query among those of some segments, but for the query's own."""
    best = [(np.empty(0, np.int64), np.empty(0))] * len(queries.ids)
    asked = np.zeros(len(queries.idf), dtype=bool)
    for row in (batch.slice(number, 1) for batch in batches for number in range(batch.num_rows)):
        segment = None  # The last one goes before the next is opened.
        segment = Segment(row, queries, mean_length)
        for query, (docs, scores) in enumerate(best):
            numbers = queries.numbers[queries.starts[query] : queries.starts[query + 1]]
            asked[numbers] = True
            found = segment.best(numbers, asked, queries.ids[query], most, scores[-1] if len(docs) == most else 0.0)
            asked[numbers] = False
            docs, scores = np.concatenate([docs, found[0]]), np.concatenate([scores, found[1]])
            order = np.lexsort((docs, -scores))[:most]
            best[query] = docs[order], scores[order]
    ids = np.repeat(queries.ids, [len(docs) for docs, _ in best])
    yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(np.concatenate(side)) for side in zip(*best, strict=True))], ["query_id", "doc_id", "score"])


def similar_documents(documents: DataFrame, queries: DataFrame, count: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score``: the documents most like each query text.

    ``queries`` has ``query`` (an id) and ``text``.  All terms of the whole text
    are searched for, each once, and a document of the query's own id is not
    among its results.  The top ``count`` by BM25 are exact.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "search-index")
    build_index(documents, doc_id, text).write.options(**ONE_BY_ONE).parquet(path)
    index = spark.read.parquet(path)
    words = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, length: total + length)
    everything, total = index.agg(F.sum(F.size("doc_ids")), F.sum(words)).first()
    everything = everything or 0
    mean_length = max((total or 0) / max(everything, 1), 1.0)
    sizes = index.select(F.inline(F.arrays_zip("terms", "sizes")))
    frequencies = sizes.toDF("term", "size").groupBy("term").agg(F.sum("size").alias("df"))
    idf = F.log1p((F.lit(everything) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    wanted = freeze(query_terms(queries).join(frequencies, "term").select("query", "term", idf.alias("idf")))

    rounds = wanted.count() // QUERY_TERMS + 1
    results = spark.createDataFrame([], "query_id long, doc_id long, score double")
    for number in range(rounds):
        own = wanted.filter(F.pmod(F.xxhash64("query"), F.lit(rounds)) == number).toArrow()
        if own.num_rows:
            shared = spark.sparkContext.broadcast(Queries(own))
            found = index.mapInArrow(lambda batches, shared=shared: best_documents(batches, shared.value, count, mean_length), results.schema)
            results = results.union(freeze(found))
            shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return results.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "doc_id", "score")
