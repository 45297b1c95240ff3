"""Exact token counts without a shuffle of pre-tokens.

The tokenizer drops white space and never joins two words over it, so a text's
count is the sum over its words. Words are looked up in two tiers: a broadcast
table of the corpus's most frequent words, then a cache that each Python worker
fills by encoding the words that it misses.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spillway.llm import words
from spillway.session import ship_package

#: Words in the broadcast table, and candidates for it that one slice of text may name.
FREQUENT, NAMED = 50_000, 5_000
#: Words that a worker keeps beyond the table before it starts its cache anew.
CACHED = 500_000


class _Lengths(dict):
    """Tokens per word (UTF-8); encodes a word when it is first seen."""

    def __init__(self, tokenizer: str, known: dict[bytes, int]):
        super().__init__(known)
        self.known, self.tokenizer = known, Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: bytes) -> int:
        if len(self) >= len(self.known) + CACHED:
            self.clear()
            self.update(self.known)
        n = self[word] = len(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        return n


def _text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _frequent_words(docs: DataFrame, text: str) -> list[str]:
    """The words that most slices of the corpus name among their own most frequent ones."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, text):
            counts = Counter(w for t in part[text].to_pylist() for w in _text_words(t)).most_common(NAMED)
            yield pa.record_batch({"word": pa.array([w.decode() for w, _ in counts], pa.string()), "n": pa.array([n for _, n in counts], pa.int64())})

    named = docs.select(text).mapInArrow(name, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in named.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``tokenizer_path`` names a tokenizers file whose normalizer and split drop
    white space. Counts hold no begin, end or other added tokens; special
    strings inside a text count as the library reads them. A null text is
    empty. Other columns of ``docs`` are not carried.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    lengths = _Lengths(tokenizer, {})
    known = {w.encode(): lengths[w.encode()] for w in _frequent_words(docs, text)}
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, known))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _Lengths(*shared.value)
        for part in words.slices(batches, "text"):
            n = [sum(map(lengths.__getitem__, _text_words(t))) for t in part["text"].to_pylist()]
            yield pa.record_batch({"id": part["id"], "n_bytes": pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64()), "n_tokens": pa.array(n, pa.int64())})

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    counted = rows.mapInArrow(count, f"id {docs.schema[doc_id].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(doc_id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
