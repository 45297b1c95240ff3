"""Log-probability of whole documents under a recurrent language model and a smoothed unigram model.

Word counts come from every training document. The most frequent words get
their own place in the recurrent model; the others share classes by their
endings, and their part of a class is their share of its counts. The recurrent
weights learn from every token of each training document, in every task on its
own, and are averaged between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm import exchange, gru, sums, words
from spillway.session import ship_package

#: Passes of the recurrent weights over the training documents.
ROUNDS = 2
BLOCK_BYTES = 12 << 20
_END = np.uint64(0xFFFFFFFFFFFFFFE0)
_PRIOR = 0.1


def _tokens(column) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words with one end after each text, and each text's first token.

    A key's low bits are the word's tail class, which its last letters decide.
    """
    data, offsets = words.utf8(column)
    starts, ends, _ = words.spans(data, offsets)
    hashes, first = words.word_hashes(column, fold_case=True)
    last = data[ends - 1].astype(np.uint32) | 32
    before = np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)].astype(np.uint32) | 32, 0)
    tail = ((last * 31 + before * 1009) * np.uint32(0x9E3779B1)) >> np.uint32(27)
    keys = (hashes & np.uint64(~np.uint64(gru.TAIL - 1))) | tail.astype(np.uint64)
    return np.insert(keys, first[1:], _END), first + np.arange(len(first))


def _count(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text", BLOCK_BYTES):
            yield from exchange.request(0, *np.unique(_tokens(part["text"])[0], return_counts=True), buckets).to_batches()

    return count


def _merge(counted: pa.Table) -> pa.Table:
    keys, _ = exchange.unpacked(counted["keys"], np.uint64)
    held, _ = exchange.unpacked(counted["held"], np.int64)
    keys, which = np.unique(keys, return_inverse=True)
    cuts = np.array([0, len(keys)])
    return pa.table({"bucket": counted["bucket"][:1], "keys": exchange.packed(keys, cuts), "numbers": exchange.packed(np.bincount(which, held).astype(np.int64), cuts)})


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each bucket: tokens, distinct ones, counts by tail class, and the most frequent keys."""
    for batch in batches:
        for row in batch.to_pylist():
            keys, counts = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["numbers"], np.int64)
            by_class = np.bincount((keys % np.uint64(gru.TAIL)).astype(int), counts + _PRIOR, gru.TAIL)
            top = np.argsort(-counts, kind="stable")[: gru.HEAD]
            yield pa.RecordBatch.from_pylist([{"n": int(counts.sum()), "distinct": len(keys), "classes": by_class.tolist(), "top": [{"key": k, "n": n} for k, n in zip(keys[top].view(np.int64).tolist(), counts[top].tolist())]}])


def _tell(asked: pa.Table, counted: pa.Table) -> pa.Table:
    """The count of each key that a block asks for."""
    keys, cuts = exchange.unpacked(asked["keys"], np.uint64)
    known = [exchange.unpacked(counted[c], t)[0] for c, t in (("keys", np.uint64), ("numbers", np.int64))]
    return pa.table({"bucket": asked["bucket"], "block": asked["block"], "keys": exchange.packed(keys, cuts), "numbers": exchange.packed(exchange.look_up(*known, keys), cuts)})


def _ask(buckets: int, docs: pa.Table) -> pa.Table:
    keys = np.unique(_tokens(docs["text"])[0])
    return exchange.request(docs["block"][0].as_py(), keys, np.zeros(len(keys), np.int64), buckets)


def _model_tokens(head: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The model's number for each key; ``head`` has the frequent keys, sorted, and their numbers."""
    number = exchange.look_up(head[0], head[1].view(np.int64), keys, -1)
    return np.where(number < 0, gru.HEAD + (keys % np.uint64(gru.TAIL)).astype(np.int64), number)


def _numbered(head: np.ndarray):
    """The model's numbers for all tokens of each text."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            keys, first = _tokens(part["text"])
            yield pa.record_batch({"tokens": exchange.packed(_model_tokens(head, keys).astype(np.int16), first)})

    return number


def _train(numbered: DataFrame, vector: np.ndarray, start: int) -> np.ndarray:
    """Rounds of learning in every task and averaging by the number of tokens."""
    for k in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch], vector=vector, rate=0.01 / (k + 1)) -> Iterator[pa.RecordBatch]:
            texts = (np.frombuffer(t.as_buffer(), np.int16) for batch in batches for t in batch["tokens"])
            own, n = gru.learn(vector, texts, start, rate=rate)
            if n:
                yield sums.pieces({"model": np.append(own, 1.0) * n})

        total = sums.add_up(numbered.mapInArrow(learn, sums.PIECES), gru.SIZE + 1).get("model")
        if total is not None:
            vector = (total[:-1] / total[-1]).astype(np.float32)
    return vector


def _score(shared, docs: pa.Table, known: pa.Table) -> pa.Table:
    vector, head, class_sums, start = shared.value
    keys, first = _tokens(docs["text"])
    counts = exchange.look_up(*exchange.received(known), keys)
    tokens = _model_tokens(head, keys)
    tail = tokens >= gru.HEAD
    own = np.log10(counts + _PRIOR)
    share = np.where(tail, own - np.log10(class_sums)[np.maximum(tokens - gru.HEAD, 0)], 0.0)
    return pa.table({
        "id": docs["id"],
        "n_tokens": pa.array(np.diff(first)),
        "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64), first[:-1])),
        "base": pa.array(np.add.reduceat(own, first[:-1])),
        "score": pa.array(gru.score(vector, tokens, first, start) / np.log(10) + np.add.reduceat(share, first[:-1])),
    })


def score_documents(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words with A-Z read as a-z, and one end after each text, which is
    all that a null or empty text has. ``training`` says which rows the models
    learn from; null means no. ``base_score`` is the base-10 log-probability by
    word counts plus 0.1, ``score`` that of the recurrent model; both give one
    word never seen the weight of 0.1. Without training rows both know nothing
    but still score. Other columns are not carried.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = exchange.layout(docs, text, BLOCK_BYTES)
    learned = docs.where(training).select(F.col(text).alias("text"))
    counted = learned.mapInArrow(_count(size.buckets), exchange.REQUEST).groupBy("bucket").applyInArrow(exchange.per_group(_merge), "bucket int, keys binary, numbers binary").checkpoint()

    n, distinct, class_sums, top = 0, 0, np.full(gru.TAIL, _PRIOR), [(int(_END.view(np.int64)), 0)]
    for row in counted.mapInArrow(_summarise, "n long, distinct long, classes array<double>, top array<struct<key:long,n:long>>").toLocalIterator():
        n, distinct, class_sums = n + row.n, distinct + row.distinct, class_sums + row.classes
        top = sorted(dict([*top, *map(tuple, row.top)]).items(), key=lambda t: (t[0] != int(_END.view(np.int64)), -t[1], t[0]))[: gru.HEAD]
    keys, counts = np.array([k for k, _ in top]).view(np.uint64), np.array([c for _, c in top], float)
    np.subtract.at(class_sums, (keys % np.uint64(gru.TAIL)).astype(int), np.where(counts > 0, counts + _PRIOR, 0))
    head = np.stack([np.sort(keys), np.argsort(keys).astype(np.uint64)])
    start = 0

    first = gru.initial(np.concatenate([counts, np.zeros(gru.HEAD - len(counts)), class_sums]))
    numbered = learned.mapInArrow(_numbered(head), "tokens binary").checkpoint()
    shared = spark.sparkContext.broadcast((_train(numbered, first, start), head, np.maximum(class_sums, _PRIOR), start))

    grouped = docs.select(exchange.block_of(size.blocks, doc_id, text).alias("block"), F.col(doc_id).alias("id"), F.col(text).alias("text")).groupBy("block")
    asked = grouped.applyInArrow(exchange.per_group(_ask, size.buckets), exchange.REQUEST)
    told = asked.groupBy("bucket").cogroup(counted.groupBy("bucket")).applyInArrow(exchange.per_pair(_tell), exchange.REPLY)
    schema = f"id {docs.schema[doc_id].dataType.simpleString()}, n_tokens long, n_known long, base double, score double"
    scored = grouped.cogroup(told.groupBy("block")).applyInArrow(exchange.per_pair(_score, shared), schema)
    base = F.col("base") - F.col("n_tokens") * float(np.log10(n + _PRIOR * (distinct + 1)))
    return scored.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
