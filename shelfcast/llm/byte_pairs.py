"""Byte-level BPE: token ids of texts, and texts from token ids.

A rank file (one base64 token and its rank per line) is turned into a
SentencePiece BPE model: every byte becomes one printable character, a token
becomes a piece of such characters, and its score is its negative rank, so the
library merges in rank order.  Normalisation is the identity.  The split
pattern cuts a text into pre-tokens, and the ids of frequent words are remembered.

Defined results: a null or empty text has no tokens and decodes to an empty
text; rows are handled one by one, so repeated rows repeat in the result and
an empty table gives an empty one.  The result has only the id column and the
columns named below; other columns of the input are not read.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose ids a worker remembers; further ones are encoded each time.
REMEMBERED = 400_000
# Texts are encoded and handed on in batches of about this many characters.
BATCH_CHARS = 4_000_000


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _byte_characters() -> list[str]:
    """One character for each byte, none of them white space or special to the model."""
    return [chr(0x100 + byte) for byte in range(256)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a message or text, a whole number or a float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks.

    Ranks must be gapless from 0.  One unknown piece follows the last rank, as
    the library demands; no text can produce it, since every byte is a piece.
    """
    characters = _byte_characters()
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must be gapless from 0")
    pieces = [_field(1, "".join(characters[b] for b in token).encode()) + _field(2, float(-rank)) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    bpe = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens)) + _field(41, 2**32 - 1) + _field(42, 2**32 - 1) + _field(43, 2**32 - 1)
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, bpe) + _field(3, identity)


class BytePairCodec:
    """Encodes texts to packed ids (little-endian, 4 bytes each) and decodes them.

    A space between two visible characters always starts a pre-token, so texts
    are cut there first and the ids of each piece are remembered.  Texts with
    more white space after a space are cut by a slower, exact rule.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        import regex
        import sentencepiece

        self._pre_tokens = regex.compile(pattern).findall
        self._cut = re.compile(r"(?<=\S)(?= \S)").split
        self._model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(ranks))
        self._characters = dict(enumerate(_byte_characters()))
        tokens = sorted(ranks, key=ranks.__getitem__)
        self._lengths = np.array([len(token) for token in tokens], dtype=np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._blob = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._after_space: dict[str, bytes] = {}

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [self._pre_tokens(piece) for piece in pieces]
        mapped = [part.encode().decode("latin-1").translate(self._characters) for parts in split for part in parts]
        ids = iter(self._model.encode(mapped, num_threads=1))
        packed = []
        for parts in split:
            own = [i for _ in parts for i in next(ids)]
            packed.append(struct.pack(f"<{len(own)}I", *own))
        return packed

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        known = self._after_space
        try:
            tail = b"".join(map(known.__getitem__, rest))
        except KeyError:
            fresh = list({part for part in rest if part not in known})
            if any(not part or part[0].isspace() for part in fresh):
                return b"".join(self._encode_pieces(self._cut(text)))
            own = dict(zip(fresh, self._encode_pieces([" " + part for part in fresh]), strict=True))
            if len(known) < REMEMBERED:
                known.update(own)
            tail = b"".join([known[part] if part in known else own[part] for part in rest])
        return self._encode_pieces([first])[0] + tail if first else tail

    def decode(self, packed: bytes) -> np.ndarray:
        """The bytes of all ids, one after the other."""
        ids = np.frombuffer(packed, dtype="<u4")
        lengths = self._lengths[ids]
        shift = self._starts[ids] - np.cumsum(lengths) + lengths
        return self._blob[np.repeat(shift, lengths) + np.arange(lengths.sum())]


@functools.lru_cache(maxsize=2)
def _codec(rank_file: str, pattern: str) -> BytePairCodec:
    with open(rank_file, "rb") as lines:
        return BytePairCodec(read_ranks(lines), pattern)


def encode_documents(documents: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``token_ids`` (binary, 4 little-endian bytes for each id) and ``decoded`` (the UTF-8 bytes the ids decode to).

    ``rank_file`` must exist on every executor, as tokenizer files do.
    ``decoded`` allows a check of each round trip; drop it where it isn't needed.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, pattern)
        for batch in batches:
            start = chars = 0
            ids: list[bytes] = []
            for row, value in enumerate(batch.column(1)):
                whole = value.as_py() or ""
                ids.append(codec.encode(whole))
                chars += len(whole)
                if chars >= BATCH_CHARS or row == batch.num_rows - 1:
                    decoded = [codec.decode(packed).tobytes() for packed in ids]
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start : row + 1], pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "token_ids", "decoded"])
                    start, chars, ids = row + 1, 0, []

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = documents.schema[doc_id].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, token_ids binary, decoded binary")


def default_rank_file(folder: str | None = None) -> str:
    """The 50k byte-level rank file in a folder of tokenizers (by default that of TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
