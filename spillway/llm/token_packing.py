"""Token ids of whole documents, packed into rows of one length for training.

Each task packs the documents that it has read, a few million tokens at a time:
longest pieces first, each into the fullest row that still takes it. Nothing is
shuffled, and no token is lost: a document longer than a row goes into several
pieces, each of which knows its place in the document.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm import words
from spillway.session import ship_package

#: The split of text before byte-pair merging that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that are packed together, and text chunks whose ids a worker keeps.
TOGETHER, CACHED = 4_000_000, 500_000
#: A chunk starts where white space follows another character, which the split never joins.
_CHUNK = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_OTHER_SPACE = re.compile("[\x85\xa0  -     　]")
SCHEMA = "input_ids binary, position_ids binary, segment_ends array<int>, doc_ids array<long>, doc_offsets array<long>"


class _Ids(dict):
    """Little-endian token ids of text chunks."""

    def __init__(self, ranks: bytes, dtype: str):
        super().__init__()
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.dtype = dtype

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), self.dtype).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        ids = self[chunk] = self.encode(chunk)
        return ids

    def of(self, text: str) -> bytes:
        return self.encode(text) if _OTHER_SPACE.search(text) else b"".join(map(self.__getitem__, _CHUNK.findall(text)))


class _Capacities:
    """Open rows by free places: a segment tree that finds the fullest row with room for a piece."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, free: int, change: int) -> None:
        at = free + self.leaves
        while at:
            self.open[at] += change
            at >>= 1

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._count(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least free places of ``size`` or more, and those places."""
        at = size + self.leaves
        if not self.open[at]:
            while at > 1 and (at & 1 or not self.open[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.open[2 * at] else 2 * at + 1
        free = at - self.leaves
        self._count(free, -1)
        return self.rows[free].pop(), free


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers whose sizes (1 to ``length``) add up to ``length`` at most."""
    rows: list[list[int]] = []
    capacities = _Capacities(length)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, free = capacities.take(sizes[piece]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if free > sizes[piece]:
            capacities.put(row, free - sizes[piece])
    return rows


def pack_tokens(docs: DataFrame, ranks_path: str, end_id: int, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per packed sequence of ``length`` ids.

    ``ranks_path`` names a file of byte-pair ranks. Every document's ids end in
    ``end_id``, which is also all there is of a null or empty text, and fills
    the rest of a row. ``input_ids`` and ``position_ids`` hold little-endian
    numbers of 2 bytes, or 4 if ids need them; positions start at 0 in each
    piece and in the filling. ``segment_ends`` are the cumulative lengths of the
    pieces; ``doc_ids`` and ``doc_offsets`` say which document each piece is from
    and how many of its ids stand before it. ``doc_id`` is an integer column;
    other columns are not carried.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    dtype = "<u2" if max(ranks.count(b"\n") + 1, end_id, length) < 1 << 16 else "<u4"
    width = np.dtype(dtype).itemsize

    def packed(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        end, ramp = np.array([end_id], dtype).tobytes(), np.arange(length, dtype=dtype).tobytes()
        rows = [[pieces[i] for i in row] for row in best_fit_decreasing([len(p[2]) // width for p in pieces], length)]
        ids, positions, ends = [], [], []
        for row in rows:
            joined = b"".join(p[2] for p in row)
            left = length * width - len(joined)
            ids.append(joined + end * (left // width))
            positions.append(b"".join(ramp[: len(p[2])] for p in row) + ramp[:left])
            ends.append(np.cumsum([len(p[2]) // width for p in row], dtype=np.int32))
        longs = pa.list_(pa.int64())
        return pa.record_batch({
            "input_ids": pa.array(ids, pa.binary()), "position_ids": pa.array(positions, pa.binary()), "segment_ends": pa.array(ends, pa.list_(pa.int32())),
            "doc_ids": pa.array([[p[0] for p in row] for row in rows], longs), "doc_offsets": pa.array([[p[1] for p in row] for row in rows], longs),
        })

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _Ids(shared.value, dtype).of
        end = np.array([end_id], dtype).tobytes()
        pieces, held = [], 0
        for part in words.slices(batches, "text"):
            for own, text in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                ids = encode(text or "") + end
                pieces += [(own, at // width, ids[at : at + length * width]) for at in range(0, len(ids), length * width)]
                held += len(ids) // width
            if held >= TOGETHER:
                yield packed(pieces)
                pieces, held = [], 0
        if pieces:
            yield packed(pieces)

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(pack, SCHEMA)
