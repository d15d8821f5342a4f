"""Packing token ids into matrices for training.

Documents longer than a row are cut into pieces, none of whose tokens is lost.
The pieces go into rows by best fit in decreasing order: the longest first, each
into the fullest row that still has room.  A segment tree over the free room of
all open rows finds that row in logarithmic time.

Packing works on portions of a partition as they come, so no data is shuffled
and memory stays bounded; only the last rows of a portion can stay part empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.llm import bpe

ROW_TOKENS = 2048
MATRIX_ROWS = 64
#: Tokens packed together.
PORTION_TOKENS = 4_000_000

PACKED = (
    "rows int, row_tokens int, id_bytes int, ids binary, positions binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)


class RoomTree:
    """Open rows by their free room; finds the least room that suffices."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.filled = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _mark(self, room: int) -> None:
        node = self.size + room
        self.filled[node] = bool(self.rows[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] | self.filled[2 * node + 1]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        if len(self.rows[room]) == 1:
            self._mark(room)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``needed``, and its room."""
        node = self.size + needed
        while not self.filled[node]:
            # Up while this is a right half, then over to the right neighbour.
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self._mark(room)
        return row, room


def best_fit(lengths: list[int], most: int) -> list[list[int]]:
    """Rows of at most ``most`` tokens as lists of piece numbers, by best fit decreasing."""
    tree, rows = RoomTree(most), []
    for piece in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        found = tree.take(lengths[piece])
        if found is None:
            found = len(rows), most
            rows.append([])
        row, room = found
        rows[row].append(piece)
        if room > lengths[piece]:
            tree.put(row, room - lengths[piece])
    return rows


def _matrices(pieces: list, most: int, rows: int, pad: int, kind: np.dtype) -> Iterator[dict]:
    filled = best_fit([len(piece[2]) for piece in pieces], most)
    for first in range(0, len(filled), rows):
        part = filled[first : first + rows]
        ids = np.full((len(part), most), pad, kind)
        positions = np.empty((len(part), most), kind)
        ends, docs, starts = [0], [], []
        for line, (row, members) in enumerate(zip(ids, part)):
            at = 0
            for doc, start, tokens in (pieces[k] for k in members):
                row[at : at + len(tokens)] = tokens
                positions[line, at : at + len(tokens)] = np.arange(len(tokens))
                at += len(tokens)
                ends.append(line * most + at)
                docs.append(doc)
                starts.append(start)
            if at < most:
                positions[line, at:] = np.arange(most - at)
                ends.append((line + 1) * most)
                docs.append(None)
                starts.append(None)
        yield {
            "rows": len(part),
            "row_tokens": most,
            "id_bytes": kind.itemsize,
            "ids": ids.tobytes(),
            "positions": positions.tobytes(),
            "cu_seqlens": ends,
            "doc_ids": docs,
            "doc_starts": starts,
        }


def _pack(
    documents: Iterator[tuple[int | None, np.ndarray]], vocabulary: int, row_tokens: int, matrix_rows: int
) -> Iterator[pa.RecordBatch]:
    """Matrices of (document, tokens) pairs, packed in portions."""
    kind = np.dtype("<u2" if max(vocabulary, row_tokens) < 1 << 16 else "<u4")
    schema = pa.schema(
        [("rows", pa.int32()), ("row_tokens", pa.int32()), ("id_bytes", pa.int32()), ("ids", pa.binary())]
        + [("positions", pa.binary()), ("cu_seqlens", pa.list_(pa.int32()))]
        + [("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64()))]
    )
    held, size = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        for matrix in _matrices(held, row_tokens, matrix_rows, vocabulary, kind):
            yield pa.RecordBatch.from_pylist([matrix], schema)

    for doc, tokens in documents:
        tokens = tokens.astype(kind)
        for start in range(0, len(tokens), row_tokens):
            held.append((doc, start, tokens[start : start + row_tokens]))
        size += len(tokens)
        if size >= PORTION_TOKENS:
            yield from flush()
            held, size = [], 0
    yield from flush()


def pack_tokens(
    encoded: DataFrame,
    vocabulary: int,
    row_tokens: int = ROW_TOKENS,
    matrix_rows: int = MATRIX_ROWS,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Pack the token ids of every document into matrices.

    Each result row is one matrix of ``rows`` x ``row_tokens`` little-endian
    numbers of ``id_bytes`` bytes in ``ids``, and one of the same shape in
    ``positions``, which start from 0 at each segment.  ``cu_seqlens`` holds
    where the segments end in the flattened matrix, from 0 on.  ``doc_ids`` and
    ``doc_starts`` say which document a segment is from and at which of its
    tokens it starts; both are null for the padding that may end a row, whose id
    is ``vocabulary``.  Documents without tokens take no place.  A document
    without an id is told from padding by its ``doc_starts``.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            for doc, tokens in zip(batch.column(0).to_pylist(), batch.column(1)):
                if tokens.is_valid:
                    yield doc, tokens.values.to_numpy(zero_copy_only=False)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack(documents(batches), vocabulary, row_tokens, matrix_rows)

    chosen = encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return chosen.mapInArrow(pack, PACKED)


def pack_texts(
    docs: DataFrame,
    rank_file: str | None = None,
    row_tokens: int = ROW_TOKENS,
    matrix_rows: int = MATRIX_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts and pack their ids as ``pack_tokens`` does, in one pass.

    Null and empty texts have no tokens.
    """
    encoder = bpe.shared_encoder(docs.sparkSession, rank_file)

    def documents(own: bpe.ByteBpe, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            for at in range(0, len(batch), bpe.TEXTS_AT_ONCE):
                part = batch.slice(at, bpe.TEXTS_AT_ONCE)
                encoded = own.encode_all([text or "" for text in part.column(1).to_pylist()])
                yield from zip(part.column(0).to_pylist(), encoded)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        yield from _pack(documents(own, batches), len(own.tokens), row_tokens, matrix_rows)

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(pack, PACKED)


def unpack(matrix: dict) -> Iterator[tuple[int | None, int, list[int]]]:
    """(document, start, ids) for every segment of one result row but the padding."""
    ids = np.frombuffer(matrix["ids"], f"<u{matrix['id_bytes']}")
    ends = matrix["cu_seqlens"]
    for doc, start, a, b in zip(matrix["doc_ids"], matrix["doc_starts"], ends, ends[1:]):
        if start is not None:
            yield doc, start, ids[a:b].tolist()
