"""Ask the whole corpus about hashes without a row per hash.

Texts are grouped into blocks of a few megabytes. A block sends its distinct
hashes, packed into one binary value per bucket of the hash range; a bucket
meets all blocks' hashes of its range, and sends each block a packed reply. A hash that occurs everywhere counts once per block, so no
bucket grows with one hot text, line or passage, and both sides stay bounded
while the numbers of blocks and buckets grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST = "bucket int, block int, keys binary, held binary"
REPLY = "bucket int, block int, keys binary, numbers binary"
BLOCK_BYTES, BUCKET_BYTES = 3 << 20, 6 << 20


class Layout(NamedTuple):
    blocks: int
    buckets: int


def per_group(work: Callable, *settings) -> Callable[[pa.Table], pa.Table]:
    """``work`` with its settings, as a function of one group's table for ``applyInArrow``."""

    def group(table: pa.Table) -> pa.Table:
        return work(*settings, table)

    return group


def per_pair(work: Callable, *settings) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The same for cogrouped tables."""

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        return work(*settings, left, right)

    return pair


def layout(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> Layout:
    """Numbers of blocks and buckets for the bytes of text that ``docs`` holds."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return Layout(size // block_bytes + 8, size // BUCKET_BYTES + 8)


def block_of(blocks: int, *columns: Column | str) -> Column:
    """A row's block. The columns must tell rows apart, or rows without id would share one block."""
    return F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int")


def packed(parts: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for the numbers between each two ``cuts``."""
    offsets = (cuts * parts.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(parts))])


def unpacked(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The packed numbers of all rows end to end, and where each row starts."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    size = np.dtype(dtype).itemsize
    return np.frombuffer(column.buffers()[2], dtype, int(offsets[-1] - offsets[0]) // size, int(offsets[0])), (offsets - offsets[0]) // size


def request(block: int, keys: np.ndarray, held: np.ndarray, buckets: int) -> pa.Table:
    """Rows that ask about ``keys`` (uint64, sorted, distinct), with a number that the block holds for each."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(keys)]]) if len(keys) else np.zeros(1, np.int64)
    return pa.table({
        "bucket": pa.array(bucket[cuts[:-1]].astype(np.int32)),
        "block": pa.array(np.full(len(cuts) - 1, block, np.int32)),
        "keys": packed(keys, cuts),
        "held": packed(held, cuts),
    })


def total(which: np.ndarray, held: np.ndarray, least: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The sum of what all blocks hold for a key; told where it is ``least`` or more."""
    sums = np.bincount(which, held).astype(np.int64)[which]
    return sums, sums >= least


def lowest(which: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest number that any block holds for a key; told to blocks that hold a larger one."""
    least = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, which, held)
    return least[which], least[which] < held


def _answer(fold: Callable, table: pa.Table) -> pa.Table:
    keys, cuts = unpacked(table["keys"], np.uint64)
    held, _ = unpacked(table["held"], np.int64)
    numbers, told = fold(np.unique(keys, return_inverse=True)[1], held)
    cuts = np.concatenate([[0], np.cumsum(told)])[cuts]
    return pa.table({"bucket": table["bucket"], "block": table["block"], "keys": packed(keys[told], cuts), "numbers": packed(numbers[told], cuts)})


def replies(requests: DataFrame, fold: Callable) -> DataFrame:
    """One packed reply per request: the keys that ``fold`` tells about, and its numbers for them."""
    return requests.groupBy("bucket").applyInArrow(per_group(_answer, fold), REPLY)


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All replies to a block: its keys, sorted, and their numbers."""
    table = table.sort_by("bucket")
    return unpacked(table["keys"], np.uint64)[0], unpacked(table["numbers"], np.int64)[0]


def look_up(keys: np.ndarray, numbers: np.ndarray, wanted: np.ndarray, default: int = 0) -> np.ndarray:
    """The number of each wanted key, or ``default`` where ``keys`` lacks it."""
    if not len(keys):
        return np.full(len(wanted), default, np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, numbers[at], default)
