"""Token counts of a unigram tokenizer without its token lists.

An Aho-Corasick automaton over the vocabulary finds every piece in a word, and
dynamic programming carries the best score and its number of pieces from each
position to the next.  Where two ways score the same, the one whose last piece
is longer stays, which is the tokenizer's own rule.

Words are cut before each run of spaces, as no piece has a space after another
character; the counts of frequent words are remembered.

Defined results: null and empty texts have no tokens; characters outside the
vocabulary count one piece for each of their UTF-8 bytes, as the tokenizer
falls back to bytes; rows are handled one by one, so repeated rows repeat.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words whose counts a worker remembers; further ones are counted each time.
REMEMBERED = 1_000_000
# What the tokenizer takes off the lowest score for a character outside the vocabulary.
UNKNOWN_PENALTY = 10.0
SPACE = "▁"
# Runs of spaces with the word after them, without the first space.
_spaced_words = re.compile(" ( *[^ ]+| *)").findall


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model, without its control and byte pieces.

    Pieces of spaces alone have a placeholder for a score, far below what single
    precision can tell apart.  They all get the next score below all others, so
    a run of spaces is cut into as few pieces as possible.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i)))
    pieces = {model.id_to_piece(i): model.get_score(i) for i in ids}
    least = min(score for piece, score in pieces.items() if piece.strip(SPACE))
    return {SPACE: least - 1} | {piece: score if piece.strip(SPACE) else least - 1 for piece, score in pieces.items()}


class PieceCounter:
    """Counts the pieces of the best segmentation under a unigram vocabulary."""

    def __init__(self, pieces: dict[str, float]) -> None:
        import ahocorasick

        self._matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._singles = {piece for piece in pieces if len(piece) == 1}
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self._known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best way through ``word``, spaces being written as pieces write them."""
        scores, counts = [0.0], [0]
        found = self._matches.iter(word)
        end, match = next(found, (len(word), None))
        for at, character in enumerate(word):
            best, pieces = float("-inf"), 0
            # Longer pieces come first, so a shorter one must be truly better.
            while end == at:
                length, score = match
                if scores[at + 1 - length] + score > best:
                    best, pieces = scores[at + 1 - length] + score, counts[at + 1 - length] + 1
                end, match = next(found, (len(word), None))
            if character not in self._singles and scores[at] + self._unknown > best:
                best, pieces = scores[at] + self._unknown, counts[at] + len(character.encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(pieces)
        return counts[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        text, known = text.replace(SPACE, " "), self._known
        words = _spaced_words(" " + text) if text[0] == " " or "  " in text else text.split(" ")
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            fresh = {word: self.count_word(SPACE + word.replace(" ", SPACE)) for word in set(words) if word not in known}
        if len(known) < REMEMBERED:
            known.update(fresh)
        return sum(known[word] if word in known else fresh[word] for word in words)


@functools.lru_cache(maxsize=2)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(read_pieces(model_file))


def count_tokens(documents: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; ``model_file`` must exist on every executor."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            counts = [counter.count(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(counted, f"doc_id {kind}, n_tokens long")


def default_model_file(folder: str | None = None) -> str:
    """The 32k piece model in a folder of tokenizers (by default that of TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
