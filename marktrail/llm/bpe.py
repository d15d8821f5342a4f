"""Byte-level BPE through sentencepiece.

A rank file of byte sequences is written out as a sentencepiece BPE model: each
byte becomes one character, each token one piece whose score is its negative
rank, and the text is left as it is.  Merging the best-scored neighbours is then
the same as merging by lowest rank.  Texts are split into pre-tokens first, and
each is encoded by itself.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Contractions, then words, numbers and other marks with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The letters, numbers and white space of Latin-1, as ranges.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
#: The same split for Latin-1 texts, which most are, in the faster standard module.
LATIN_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+"
    rf"| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Byte b is written as the character FIRST_CHARACTER + b.
FIRST_CHARACTER = 0x4E00
#: Pre-tokens whose ids a worker remembers, and the longest that it does.
REMEMBERED = 300_000
REMEMBERED_LETTERS = 32
TEXTS_AT_ONCE = 200

_CHARACTERS = {byte: FIRST_CHARACTER + byte for byte in range(256)}


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def parse_ranks(content: bytes) -> list[bytes]:
    """Tokens by rank from lines of a base64 token and its rank."""
    pairs = [line.split() for line in content.splitlines() if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    out.append(number)
    return bytes(out)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_CHARACTERS)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model in which the id of each token is its rank."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    normal, unknown = 1, 2
    pieces = [piece(_as_characters(token), -float(rank), normal) for rank, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0.0, unknown))
    bpe = 2
    # No sentence marks or padding.
    absent = b"".join(_number(field, (1 << 64) - 1) for field in (41, 42, 43))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(tokens)) + absent
    # No dummy prefix, no removal of extra white space, no escaping of it.
    normaliser = _message(1, b"identity") + b"".join(_number(field, 0) for field in (3, 4, 5))
    return b"".join(pieces) + _message(2, trainer) + _message(3, normaliser)


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.pieces = pa.array(tokens, pa.binary())
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.split_any = regex.compile(pattern).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else None
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        # Ids as 32-bit numbers side by side, a third of the memory of a list.
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Pre-tokens of the text."""
        if self.split_latin:
            try:
                text.encode("latin-1")
                return self.split_latin(text)
            except UnicodeEncodeError:
                pass
        return self.split_any(text)

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        """Ids of pre-tokens; one that is a token as a whole is that token."""
        data = [word.encode("utf-8", "replace") for word in words]
        merged = self.model.encode([_as_characters(x) for x in data], num_threads=1)
        return {
            word: array("i", [self.ranks[x]] if x in self.ranks else ids).tobytes()
            for word, x, ids in zip(words, data, merged)
        }

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text; new pre-tokens of all texts are merged together."""
        split = [self.split(text) for text in texts]
        parts = [list(map(self.known.get, words)) for words in split]
        new = {word for words, ids in zip(split, parts) if None in ids for word, known in zip(words, ids) if known is None}
        if new:
            found = self._encode_new(list(new))
            parts = [
                [found[word] if known is None else known for word, known in zip(words, ids)] if None in ids else ids
                for words, ids in zip(split, parts)
            ]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known.update((word, ids) for word, ids in found.items() if len(word) <= REMEMBERED_LETTERS)
        return [np.frombuffer(b"".join(ids), np.int32) for ids in parts]

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text."""
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each row's ids stand for, without a Python object per id."""
        ends = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.pieces.take(ids.flatten())), b"")


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    """Lists of ids as one Arrow column."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


@lru_cache(maxsize=2)
def _loaded(content: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(parse_ranks(content), pattern)


def shared_encoder(
    spark: SparkSession, rank_file: str | None = None, pattern: str = SPLIT_PATTERN
) -> Callable[[], ByteBpe]:
    """A function for tasks that returns the encoder; the rank file goes to every executor once."""
    with open(rank_file or default_rank_file(), "rb") as source:
        ranks = spark.sparkContext.broadcast(source.read())
    return lambda: _loaded(ranks.value, pattern)


def encode_texts(
    docs: DataFrame,
    rank_file: str | None = None,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, ids) for every row: the token ids of its whole text.

    No special tokens are added or recognised.  A null or empty text has no
    ids.  Other columns are ignored.
    """
    encoder = shared_encoder(docs.sparkSession, rank_file, pattern)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = bpe.encode_all([text or "" for text in part.column(1).to_pylist()])
                yield pa.record_batch([part.column(0), _id_lists(ids)], names=["doc_id", "ids"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """(doc_id, ids, data) for every row of (doc_id, ids): the bytes its ids stand for.

    Null ids are returned as none.
    """
    encoder = shared_encoder(encoded.sparkSession, rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                data = bpe.decode_all(part.column(1))
                yield pa.record_batch([*part.columns, data], names=["doc_id", "ids", "data"])

    ids = F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    return encoded.select("doc_id", ids).mapInArrow(decode, "doc_id long, ids array<int>, data binary")
