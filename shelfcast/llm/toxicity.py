"""Toxic passages by a linear-chain conditional random field over words.

Labels say which documents are toxic, not which words.  Words of toxic
documents are labelled first: those whose beginnings or whole forms turn up in
toxic documents clearly more often than in others.  The random field
learns from these labelled words, with weights for word forms, word beginnings
and the step from one word to the next; a chain ends with its sentence, or after
``CHAIN`` words.  The
forward-backward algorithm gives each word's probability of being toxic.
A logistic model turns the sum of these, in view of a document's length, into
the document's score; it is fitted on documents that the field it uses has not seen.

Training works on the whole texts of at most ``DOCUMENTS`` labelled documents,
taken by the hash of their ids; scoring reads every whole text.

Defined results: null and empty texts are documents without words and get the
score that the model gives to no toxic words; labels that are null are left
out; without documents of both labels every score is 0; rows are scored one by
one, so repeated rows repeat.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

DOCUMENTS = 1500
# Words in a chain at most, in training and in scoring.
CHAIN = 64
# Parts of the sample, each scored by a field that learned from the others.
PARTS = 3
PREFIXES = (2, 3, 4, 5, 6, 7)
SLOTS = 1 << 18
# A word is labelled toxic if a form of it is LIFT times as frequent in toxic documents as in clean ones, with PROOF more to show it.
LIFT, PROOF = 4.0, 3.0
# Words whose weights a worker remembers, and characters that are tagged at a time.
REMEMBERED, CHARS_AT_A_TIME = 100_000, 1_500_000
_SENTENCE_END = (".", "!", "?")
_edges = re.compile(r"^[\W_]+|[\W_]+$")
# Added to the weight of words that end a sentence.
_END = 1000.0


def _forms(word: str) -> list[int]:
    """Slots of a word's form and beginnings; none for words without letters or digits."""
    bare = _edges.sub("", word)
    if not bare:
        return []
    starts = [f"{n}{bare[:n]}" for n in PREFIXES if len(bare) > n]
    return [zlib.crc32(form.encode("utf-8", "surrogatepass")) % SLOTS for form in (bare, *starts)]


def _chain_ends(lengths: np.ndarray) -> np.ndarray:
    """Which words of texts of these lengths, one after another, end a chain wherever sentences end."""
    last = np.cumsum(lengths)
    place = np.arange(lengths.sum()) - np.repeat(last - lengths, lengths)
    ends = place % CHAIN == CHAIN - 1
    ends[last[lengths > 0] - 1] = True
    return ends


@dataclass
class Chains:
    """Words of many documents as chains that end with their sentences."""

    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ends: np.ndarray) -> Chains:
        """``ends`` is true at the last word of each chain."""
        last = np.flatnonzero(ends)
        starts = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
        lengths = last - starts + 1
        order = np.argsort(-lengths, kind="stable")
        return cls(starts[order], lengths[order])

    def steps(self) -> Iterator[np.ndarray]:
        """For each step, the words at that place of all chains that are long enough."""
        longer = len(self.lengths) - np.searchsorted(self.lengths[::-1], np.arange(self.lengths[0] if len(self.lengths) else 0), side="right")
        for step, count in enumerate(longer.tolist()):
            yield self.starts[:count] + step


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def forward_backward(odds: np.ndarray, chains: Chains, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chances of each word to be toxic: from its past, from its future, and from both.

    ``odds`` are the words' own log-odds and ``moves`` the weights of going
    from tag i to tag j.
    """
    go = np.exp(moves).astype(odds.dtype)
    past, future = odds.copy(), np.zeros_like(odds)
    steps = list(chains.steps())
    for before, now in zip(steps, steps[1:], strict=False):
        p = _chance(past[before[: len(now)]])
        past[now] += np.log(((1 - p) * go[0, 1] + p * go[1, 1]) / ((1 - p) * go[0, 0] + p * go[1, 0]))
    for before, now in zip(steps[-2::-1], steps[:0:-1], strict=False):
        q = _chance(odds[now] + future[now])
        future[before[: len(now)]] = np.log(((1 - q) * go[1, 0] + q * go[1, 1]) / ((1 - q) * go[0, 0] + q * go[0, 1]))
    return _chance(past), _chance(odds + future), _chance(past + future)


@dataclass
class ToxicityModel:
    """Weights of forms and moves, and of the document score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    score: np.ndarray | None = None
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def _weigh(self, word: str) -> float:
        return float(self.bias + self.weights[_forms(word)].sum()) + _END * word.endswith(_SENTENCE_END)

    def _odds(self, words: list[str]) -> np.ndarray:
        known = self._known
        try:
            return np.fromiter(map(known.__getitem__, words), dtype=float, count=len(words))
        except KeyError:
            fresh = {word: self._weigh(word) for word in set(words) if word not in known}
        if len(known) < REMEMBERED:
            known.update(fresh)
        return np.array([known[word] if word in known else fresh[word] for word in words])

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the chance of every word to be toxic; words are divided by white space."""
        own = [self._odds(text.lower().split()) for text in texts]
        lengths = np.array([len(odds) for odds in own])
        odds = np.concatenate([*own, np.empty(0)])
        ends = odds > _END / 2
        odds[ends] -= _END
        closed = ends | _chain_ends(lengths)
        chances = forward_backward(odds, Chains.of(closed), self.moves)[2]
        return np.split(chances, np.cumsum(lengths)[:-1])

    def scores(self, chances: list[np.ndarray]) -> np.ndarray:
        if self.score is None:
            return np.zeros(len(chances))
        return _chance(_document_inputs(chances) @ self.score)


def _document_inputs(chances: list[np.ndarray]) -> np.ndarray:
    """What the document score looks at: toxic words expected, their share, and the length."""
    toxic = np.array([c.sum() for c in chances])
    length = np.array([len(c) for c in chances], dtype=float)
    clear = np.array([np.log1p((c > 0.5).sum()) for c in chances])
    return np.column_stack([np.ones(len(toxic)), np.log(toxic + 0.05), np.log(length + 10) / 3, 30 * toxic / (length + 30), clear])


class Sample:
    """The words of some texts, each distinct word kept once."""

    def __init__(self, texts: list[str]) -> None:
        names: dict[str, int] = {}
        self.texts = [np.array([names.setdefault(word, len(names)) for word in text.lower().split()], dtype=np.int32) for text in texts]
        self.ends = np.array([word.endswith(_SENTENCE_END) for word in names], dtype=bool)
        self.forms = np.full((len(names), len(PREFIXES) + 1), -1, dtype=np.int32)
        for row, word in enumerate(names):
            slots = _forms(word)
            self.forms[row, : len(slots)] = slots


def _label_words(types: np.ndarray, forms: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic documents are labelled toxic; ``forms`` has the slots of each type, -1 where it has fewer."""
    seen = np.zeros((2, SLOTS))
    for column in forms.T:
        # A document counts up to three times for a form, so that one that repeats itself proves little.
        slots = column[types]
        pairs, times = np.unique(owner[slots >= 0] * np.int64(SLOTS) + slots[slots >= 0], return_counts=True)
        for side in (0, 1):
            seen[side] += np.bincount(pairs % SLOTS, np.minimum(times, 3) * (toxic[pairs // SLOTS] == side), minlength=SLOTS)
    lift = seen[1] / (seen[0] * seen[1].sum() / max(seen[0].sum(), 1) + PROOF)
    marked = np.append(lift > LIFT, False)
    return marked[forms].any(axis=1)[types] & (toxic[owner] == 1)


def train_field(sample: Sample, rows: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> ToxicityModel:
    """Fit the random field on the words of the given texts of a sample."""
    types = np.concatenate([*(sample.texts[row] for row in rows), np.empty(0, np.int32)])
    owner = np.repeat(np.arange(len(rows)), [len(sample.texts[row]) for row in rows])
    forms = sample.forms
    labels = _label_words(types, forms, owner, toxic[rows]).astype(np.float32)

    ends = sample.ends[types]
    ends |= _chain_ends(np.array([len(sample.texts[row]) for row in rows], dtype=int))
    chains = Chains.of(ends)
    joined = np.flatnonzero(~ends)
    observed = np.bincount((2 * labels[joined] + labels[joined + 1]).astype(int), minlength=4).reshape(2, 2)

    weights, bias, moves = np.zeros(SLOTS + 1), -4.0, np.zeros((2, 2))
    slopes, (row, column) = np.full(SLOTS + 1, 1.0), np.nonzero(forms >= 0)
    held = forms[row, column]
    for _ in range(rounds):
        odds = (bias + weights[forms].sum(axis=1)).astype(np.float32)[types]
        past, future, chance = forward_backward(odds, chains, moves)
        p, q = past[joined], future[joined + 1]
        both = np.stack([(1 - p) * (1 - q), (1 - p) * q, p * (1 - q), p * q]) * np.exp(moves).astype(np.float32).reshape(4, 1)
        both /= both.sum(axis=0)
        expected = both.sum(axis=1, dtype=float).reshape(2, 2)
        miss = np.bincount(types, labels - chance, minlength=len(forms))
        slope = np.bincount(held, miss[row], minlength=SLOTS + 1) - 0.05 * weights
        slopes += slope**2
        weights += 0.5 * slope / np.sqrt(slopes)
        weights[-1] = 0
        bias += np.clip(miss.sum() / max((chance * (1 - chance)).sum(), 1), -0.3, 0.3)
        moves[1] += np.clip((observed - expected)[1] / (expected[1].sum() + 10), -0.2, 0.2)
    return ToxicityModel(weights[:-1].astype(np.float32), float(bias), moves)


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the random field, and the document score on fields that have not seen its documents."""
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(SLOTS, np.float32), 0.0, np.zeros((2, 2)))
    sample, every = Sample(texts), np.arange(len(texts))
    inputs = np.zeros((len(texts), 5))
    for part in range(PARTS):
        learn, rest = every[every % PARTS != part], every[every % PARTS == part]
        if len(learn) and len(rest):
            inputs[rest] = _document_inputs(train_field(sample, learn, toxic).tag([texts[i] for i in rest]))
    model = train_field(sample, every, toxic)
    model.score = _fit_score(inputs, toxic)
    return model


def _fit_score(inputs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, slightly held towards zero."""
    weights, hold = np.zeros(inputs.shape[1]), np.diag([0.0, *[0.1] * (inputs.shape[1] - 1)]) + 1e-6 * np.eye(inputs.shape[1])
    for _ in range(30):
        fitted = _chance(inputs @ weights)
        bend = (inputs * (fitted * (1 - fitted))[:, None]).T @ inputs + hold
        weights += np.clip(np.linalg.solve(bend, inputs.T @ (toxic - fitted) - hold @ weights), -3, 3)
    return weights


def train_on_labels(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit a model on labelled documents, ``DOCUMENTS`` at most.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  The bound is on rows, so it
    also holds where ids repeat.
    """
    known = labels.filter(F.col(toxic).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(toxic).alias("toxic"))
    order = [F.xxhash64("id"), F.col("id")]
    chosen = known.orderBy(*order).limit(DOCUMENTS)
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = rows.orderBy(*order, F.xxhash64("text")).limit(DOCUMENTS)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(row["id"], row["text"], row["toxic"]) for batch in batches for row in batch.to_pylist()]
        found.sort(key=lambda row: (zlib.crc32(str(row[0]).encode()), row[1] or ""))
        model = train([text or "" for _, text, _ in found], np.array([toxic for _, _, toxic in found], dtype=int))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    # The sample is bounded, so one task can hold it; an executor has more room for it than the driver.
    fitted = rows.select("id", "toxic", "text").repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train([], np.array([], dtype=int))


def score_documents(documents: DataFrame, model: ToxicityModel, keys: list[str], text: str = "text", spans: bool = True) -> DataFrame:
    """The ``keys`` columns, ``score`` (0 to 1) and the toxic ``spans`` of every document.

    ``spans`` are (start, end) offsets in code points of runs of words that are
    more likely toxic than not; ``spans=False`` leaves them empty.
    """

    # Workers keep a broadcast model, and with it the words it has weighed, from task to task.
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            start = 0
            for stop in _stops(pa.compute.utf8_length(batch.column(0)).to_pylist()):
                part = batch.slice(start, stop - start)
                texts = [value or "" for value in part.column(0).to_pylist()]
                chances = model.tag(texts)
                found = [toxic_spans(*pair) if spans else [] for pair in zip(texts, chances, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(model.scores(chances)), pa.array(found, _SPANS)], [*keys, "score", "spans"])
                start = stop

    columns = StructType([*documents.select(*keys).schema]).add("score", "double").add("spans", ArrayType(StructType().add("start", "integer").add("end", "integer")))
    return documents.select(text, *keys).mapInArrow(scored, columns)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _stops(lengths: list[int | None]) -> Iterator[int]:
    """Ends of runs of texts that are tagged together."""
    chars = 0
    for row, length in enumerate(lengths, 1):
        chars += length or 0
        if chars >= CHARS_AT_A_TIME or row == len(lengths):
            yield row
            chars = 0


def toxic_spans(text: str, chances: np.ndarray) -> list[dict[str, int]]:
    """Offsets of runs of toxic words."""
    flagged = chances > 0.5
    if not flagged.any():
        return []
    spans, last = [], -2
    for place, match in enumerate(re.finditer(r"\S+", text)):
        if place < len(flagged) and flagged[place]:
            if place == last + 1:
                spans[-1]["end"] = match.end()
            else:
                spans.append({"start": match.start(), "end": match.end()})
            last = place
    return spans


def reject_toxic(documents: DataFrame, model: ToxicityModel, least: float = 0.7, text: str = "text") -> DataFrame:
    """The documents whose score stays below ``least``; columns stay as they are."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return score_documents(rows, model, ["row"], spans=False).filter(F.col("score") < least).select("row.*")
