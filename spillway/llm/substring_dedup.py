"""Removal of long passages that occur more than once in a corpus.

Every run of ``window`` words that also starts anywhere else, in another
document or in the same one, is removed wherever it stands; runs are judged on
the input. Hashing each run of a corpus would move several times its size, so
only anchors travel at first: shorter runs that start at positions of a
difference cover. For any two positions a difference cover has a common shift,
below its period, that takes both to covered positions, so two equal windows
always hold an equal anchor. Windows around repeated anchors are then extended
to full length and compared over the whole corpus.

Windows are compared by 64-bit hashes: at 10^12 compared windows about one in
ten million is taken for repeated by chance.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm import exchange, words
from spillway.session import ship_package

#: Perfect difference sets: every shift modulo the period is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
RESULT = "n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string"


def _cover(window: int) -> tuple[int, int]:
    """Period of the cover and words of an anchor for a window."""
    period = max(p for p in COVERS if 5 * p <= 3 * window or p == 1)
    return period, window - period + 1


def _starts(first: np.ndarray, width: int) -> np.ndarray:
    """Every position at which ``width`` words of one text start."""
    return words.ranges(first[:-1], np.maximum(np.diff(first) - width + 1, 0))


def _anchors(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    period, width = _cover(window)
    counts = np.maximum(np.diff(first) - width + 1, 0)
    at = words.ranges(first[:-1], counts)
    covered = np.isin(np.arange(period), COVERS[period])
    at = at[covered[words.ranges(np.zeros(len(counts), np.int64), counts) % period]]
    return at, words.run_hashes(hashes, width)[at]


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in any of the given ranges."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def _ask_anchors(window: int, buckets: int, docs: pa.Table) -> pa.Table:
    hashes, first = words.word_hashes(docs["text"])
    keys, counts = np.unique(_anchors(hashes, first, window)[1], return_counts=True)
    return exchange.request(docs["block"][0].as_py(), keys, counts, buckets)


def _ask_windows(window: int, buckets: int, docs: pa.Table, known: pa.Table) -> pa.Table:
    """Ask about all windows that hold a repeated anchor."""
    if not len(docs) or not len(known):
        return exchange.request(0, np.empty(0, np.uint64), np.empty(0, np.int64), buckets)
    hashes, first = words.word_hashes(docs["text"])
    at, anchors = _anchors(hashes, first, window)
    at = at[exchange.look_up(*exchange.received(known), anchors) > 1]
    slack = window - _cover(window)[1]
    near = _covered(len(hashes), np.maximum(at - slack, 0), at + 1)
    starts = _starts(first, window)
    keys, counts = np.unique(words.run_hashes(hashes, window)[starts[near[starts]]], return_counts=True)
    return exchange.request(docs["block"][0].as_py(), keys, counts, buckets)


def _remove(window: int, docs: pa.Table, known: pa.Table) -> pa.Table:
    texts = docs["text"].to_pylist()
    hashes, first = words.word_hashes(docs["text"])
    gone = np.zeros(len(hashes), bool)
    if len(known):
        starts = _starts(first, window)
        starts = starts[exchange.look_up(*exchange.received(known), words.run_hashes(hashes, window)[starts]) > 1]
        gone = _covered(len(hashes), starts, starts + window)
    removed, spans, kept = [], [], []
    for text, a, b in zip(texts, first[:-1], first[1:]):
        own = gone[a:b]
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
        removed.append(int(own.sum()))
        spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
        kept.append(b" ".join(compress((text or "").encode().split(), ~own)).decode())
    return pa.table({
        "id": docs["id"],
        "n_words": pa.array(np.diff(first)),
        "n_removed": pa.array(removed, pa.int64()),
        "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        "kept_text": pa.array(kept, pa.string()),
    })


def remove_repeated_passages(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_words, n_removed, removed (word ranges, end excluded), kept_text.

    ``kept_text`` joins the words that stay by one space. A null or empty text
    has no words; texts shorter than the window keep all. Rows with equal or
    null ids are separate documents, so a repeated row removes its own text.
    Other columns of ``docs``, whatever their names, are not carried.
    """
    ship_package(docs.sparkSession)
    size = exchange.layout(docs, text)
    blocks = docs.select(exchange.block_of(size.blocks, doc_id, text).alias("block"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    grouped = blocks.groupBy("block")
    anchors = exchange.replies(grouped.applyInArrow(exchange.per_group(_ask_anchors, window, size.buckets), exchange.REQUEST), exchange.total)
    windows = grouped.cogroup(anchors.groupBy("block")).applyInArrow(exchange.per_pair(_ask_windows, window, size.buckets), exchange.REQUEST)
    repeated = exchange.replies(windows, exchange.total)
    id_type = docs.schema[doc_id].dataType.simpleString()
    result = grouped.cogroup(repeated.groupBy("block")).applyInArrow(exchange.per_pair(_remove, window), f"id {id_type}, {RESULT}")
    return result.withColumnRenamed("id", doc_id)
