"""Sums of long vectors that tasks have filled, each cut into pieces so that no task adds up whole ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE = 1 << 14
PIECES = "name string, piece int, numbers binary"


def pieces(vectors: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Rows that hold the vectors (float64) piece by piece; pieces of zeros are left out."""
    cut = [(name, k, v[k * PIECE : (k + 1) * PIECE]) for name, v in vectors.items() for k in range(-(-len(v) // PIECE))]
    cut = [(name, k, v.astype(np.float64).tobytes()) for name, k, v in cut if v.any()]
    names, at, numbers = zip(*cut) if cut else ((), (), ())
    return pa.record_batch({"name": pa.array(names, pa.string()), "piece": pa.array(at, pa.int32()), "numbers": pa.array(numbers, pa.binary())})


def _add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        for numbers in batch["numbers"]:
            total = total + np.frombuffer(numbers.as_buffer(), np.float64)
    yield pa.record_batch({"name": pa.array([key[0].as_py()], pa.string()), "piece": pa.array([key[1].as_py()], pa.int32()), "numbers": pa.array([total.tobytes()], pa.binary())})


def add_up(filled: DataFrame, length: int) -> dict[str, np.ndarray]:
    """The sum of all vectors of each name, on the driver: as many numbers as one task has filled."""
    out: dict[str, np.ndarray] = {}
    for row in filled.groupBy("name", "piece").applyInArrow(_add, PIECES).toLocalIterator():
        total = out.setdefault(row.name, np.zeros(length))
        own = np.frombuffer(row.numbers, np.float64)
        total[row.piece * PIECE : row.piece * PIECE + len(own)] = own
    return out
