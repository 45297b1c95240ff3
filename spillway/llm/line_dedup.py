"""Removal of repeated lines, judged in runs of three.

Single lines repeat for good reasons; a run of three equal lines is a copied
block. Every run of consecutive lines is hashed, and of the places in the
corpus where a run stands, all but the first lose the lines that it covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm import exchange, words
from spillway.session import ship_package

_LAST = np.iinfo(np.int64).max
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _runs(window: int, docs: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block in a fixed order; each text's first line, and start, hash and document's place of its runs."""
    docs = docs.sort_by([("place", "ascending"), ("text", "ascending")])
    hashes, first = words.word_hashes(docs["text"], gaps=words.NEWLINE)
    counts = np.maximum(np.diff(first) - window + 1, 0)
    at = words.ranges(first[:-1], counts)
    places = docs["place"].to_numpy()
    return docs, first, at, words.run_hashes(hashes, window)[at], np.repeat(places, counts)


def _ask(window: int, buckets: int, docs: pa.Table) -> pa.Table:
    _, _, _, hashes, places = _runs(window, docs)
    keys, earliest = np.unique(hashes, return_index=True)
    return exchange.request(docs["block"][0].as_py(), keys, places[earliest], buckets)


def _remove(window: int, docs: pa.Table, known: pa.Table) -> pa.Table:
    docs, first, at, hashes, places = _runs(window, docs)
    _, earliest, which = np.unique(hashes, return_index=True, return_inverse=True)
    later = earliest[which] != np.arange(len(hashes))
    if len(known):
        later |= exchange.look_up(*exchange.received(known), hashes, _LAST) < places
    steps = np.zeros(first[-1] + 1, np.int64)
    np.add.at(steps, at[later], 1)
    np.add.at(steps, at[later] + window, -1)
    gone = np.cumsum(steps)[:-1] > 0
    removed, spans, kept = [], [], []
    for text, a, b in zip(docs["text"].to_pylist(), first[:-1], first[1:]):
        own = gone[a:b]
        removed.append(int(own.sum()))
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
        spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
        if removed[-1]:
            flags = iter(own.tolist())
            text = "\n".join(line for line in text.split("\n") if not (line and next(flags)))
        kept.append(text)
    return pa.table({"id": docs["id"], "n_lines": pa.array(np.diff(first)), "n_removed": pa.array(removed, pa.int64()), "removed": pa.array(spans, _SPAN), "kept_text": pa.array(kept, pa.string())})


def remove_repeated_lines(docs: DataFrame, window: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_lines, n_removed, removed (line ranges, end excluded), kept_text.

    Lines are split at line feeds and compared as they are; empty lines are not
    counted, do not interrupt a run and always stay. The first place of a run is
    the one in the document with the smallest id, null ids last and in the order
    of a hash of their texts, and there the one nearest the start; all others lose every line that the run covers. A
    text with fewer lines than ``window`` and a null text stay as they are.
    ``doc_id`` is an integer column; other columns are not carried.
    """
    ship_package(docs.sparkSession)
    size = exchange.layout(docs, text)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    place = F.coalesce("id", F.lit(int(_LAST)) - F.pmod(F.xxhash64("text"), F.lit(1 << 48)))
    grouped = rows.withColumn("place", place).withColumn("block", exchange.block_of(size.blocks, "place")).groupBy("block")
    firsts = exchange.replies(grouped.applyInArrow(exchange.per_group(_ask, window, size.buckets), exchange.REQUEST), exchange.lowest)
    schema = "id long, n_lines long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string"
    return grouped.cogroup(firsts.groupBy("block")).applyInArrow(exchange.per_pair(_remove, window), schema).withColumnRenamed("id", doc_id)
