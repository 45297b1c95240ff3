"""A learned measure of text quality: an additive model over a few figures of each text.

Labelled rows are dealt into bags of bounded size. Every bag fits a model of its
own, and the average of their tables is the model that scores all texts, so
learning uses every label and spreads over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from spillway.llm import exchange, gam, sums, words
from spillway.session import ship_package

#: What is measured of a text, in this order.
FIGURES = ["words", "word_length", "capitals", "digits", "symbols", "punctuation", "shouts", "distinct_words", "distinct_pairs", "distinct_lines", "line_length"]
#: Labelled rows that one task learns from.
BAG_ROWS = 50_000
_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "punctuation": b"\"'(),-.:;", "shouts": b"!?"}


class QualityModel(NamedTuple):
    """For each figure the bounds between its bins, and the additive model's tables."""

    bounds: np.ndarray
    vector: np.ndarray


def _distinct(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many distinct hashes each text has."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[first] >> np.uint64(40)).astype(np.int64), minlength=n)


def figures(column) -> np.ndarray:
    """A row per text and a column per figure; a null text is empty."""
    data, offsets = words.utf8(column)
    n = len(offsets) - 1
    hashes, first = words.word_hashes(column, fold_case=True)
    lines, first_line = words.word_hashes(column, gaps=words.NEWLINE)
    n_words, n_lines = np.diff(first), np.diff(first_line)
    text, line_text = np.repeat(np.arange(n), n_words), np.repeat(np.arange(n), n_lines)
    inside = text[:-1] == text[1:]
    pairs = words.run_hashes(hashes, 2)[: len(inside)][inside] if len(inside) else hashes[:0]
    size = np.diff(offsets)
    found = {
        "words": np.log1p(n_words),
        "word_length": size / np.maximum(n_words, 1),
        "distinct_words": _distinct(hashes, text, n) / np.maximum(n_words, 1),
        "distinct_pairs": _distinct(pairs, text[:-1][inside], n) / np.maximum(n_words - 1, 1),
        "distinct_lines": _distinct(lines, line_text, n) / np.maximum(n_lines, 1),
        "line_length": n_words / np.maximum(n_lines, 1),
    }
    for name, members in _CLASSES.items():
        member = np.zeros(256, np.int64)
        member[list(members)] = 1
        found[name] = np.diff(np.concatenate([[0], np.cumsum(member[data])])[offsets]) / np.maximum(size, 1)
    return np.stack([found[name] for name in FIGURES], axis=1)


def measure_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id and its figures. Other columns are not carried."""
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text", 1 << 20):
            found = figures(part["text"])
            starts = np.arange(len(found) + 1, dtype=np.int32) * len(FIGURES)
            yield pa.record_batch({doc_id: part["id"], "figures": pa.ListArray.from_arrays(starts, found.ravel())})

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(measure, StructType([docs.schema[doc_id], StructField("figures", ArrayType(DoubleType()))]))


def _bins(bounds: np.ndarray, column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = column.flatten().to_numpy().reshape(-1, len(FIGURES))
    return np.stack([np.searchsorted(own, values, "right") for own, values in zip(bounds, found.T)], axis=1)


def _learn(bounds: np.ndarray, rows: pa.Table) -> pa.Table:
    vector = gam.learn(_bins(bounds, rows["figures"]), rows["label"].to_numpy())
    return pa.Table.from_batches([sums.pieces({"model": np.append(vector, 1.0) * len(rows)})])


def learn_quality(rated: DataFrame, label: str = "label") -> QualityModel:
    """Learn from every row of ``rated`` (figures and a label of 0 or 1); rows without label teach nothing.

    Without any label, the model gives every text the chance of one half.
    """
    ship_package(rated.sparkSession)
    rated = rated.select("figures", F.col(label).cast("double").alias("label")).where("label IS NOT NULL AND figures IS NOT NULL").checkpoint()
    at = [k / gam.BINS for k in range(1, gam.BINS)]
    found = rated.agg(F.count("*"), *(F.percentile_approx(F.col("figures")[k], at, 10_000) for k in range(len(FIGURES)))).first()
    if not found[0]:
        return QualityModel(np.zeros((len(FIGURES), gam.BINS - 1)), np.zeros(gam.length(len(FIGURES))))
    bounds, bags = np.array(found[1:]), 1 + found[0] // BAG_ROWS
    dealt = rated.withColumn("bag", F.pmod(F.xxhash64("figures", F.monotonically_increasing_id()), F.lit(bags)))
    learned = dealt.groupBy("bag").applyInArrow(exchange.per_group(_learn, bounds), sums.PIECES)
    total = sums.add_up(learned, gam.length(len(FIGURES)) + 1)["model"]
    return QualityModel(bounds, total[:-1] / total[-1])


def score_quality(measured: DataFrame, model: QualityModel, doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``measured``: doc_id and score, the chance that its label is 1."""
    ship_package(measured.sparkSession)
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, vector = shared.value
        for batch in batches:
            yield pa.record_batch({doc_id: batch[doc_id], "score": pa.array(gam.score(vector, _bins(bounds, batch["figures"])))})

    return measured.select(doc_id, "figures").mapInArrow(score, StructType([measured.schema[doc_id], StructField("score", DoubleType())]))
