"""Spelling variants of the words of a corpus, by products of letter-count matrices.

One inserted, deleted or replaced letter moves a word's vector of letter counts
by a squared distance of 2 at most. Words are dealt into blocks by length and by
how many letters of each of a few groups they have, so that near words lie in
one block or in two adjacent ones. The product of two blocks' count matrices
gives all distances between them at once; only pairs at 2 or less are compared
letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm import words
from spillway.session import ship_package

#: A word in UTF-8: letters from A to Z and from U+00C0 to U+00FF.
WORD = re.compile(rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])+")
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 400_000
#: Bytes of a block's words that one task compares with another block's.
PART_BYTES = 16 << 10
#: Letters as columns of a count matrix.
_COLUMN = np.zeros(256, np.uint8)
_COLUMN[97:123] = np.arange(26)
_COLUMN[0xC0:] = np.arange(26, 90)
_LETTERS = 90
_NEAR = "word string, n_near long, near_n long, near string"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(list(counts), pa.binary()).cast(pa.string()), "n": pa.array(counts.values(), pa.int64())})

    for part in words.slices(batches, "text"):
        for text in part["text"].to_pylist():
            counts.update(WORD.findall((text or "").encode().lower()))
        if len(counts) > COUNTED:
            yield rows()
            counts.clear()
    yield rows()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) for every distinct word of the texts, A-Z read as a-z."""
    return docs.select(F.col(text).alias("text")).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _weights(groups: int) -> np.ndarray:
    """A number per letter group; a block's key is the sum over its words' letters, modulo 2^64."""
    return np.random.default_rng(7).integers(1, 2**63, groups, dtype=np.uint64)


def _keyed(groups: int):
    """Each word's letters as bytes, their number, and the key of its block."""
    weight = _weights(groups)[np.arange(256) % groups]

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = [w.encode("latin-1") for w in batch["word"].to_pylist()]
            size = np.array([len(w) for w in letters], np.int64)
            ends = np.cumsum(size)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weight[np.frombuffer(b"".join(letters), np.uint8)])])
            keys = (sums[ends] - sums[ends - size]).view(np.int64)
            yield pa.record_batch({"letters": pa.array(letters, pa.binary()), "n": batch["n"], "size": pa.array(size), "block": pa.array(keys)})

    return key


def _pack(groups: int):
    """One row for a part of a block: its words in order, and the blocks that it is compared with."""
    more = _weights(groups)
    i, j = np.tril_indices(groups, -1)
    replaced = more[i] - more[j]

    def pack(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        size, block, at = (k.as_py() for k in key)
        part = part.sort_by("letters")
        own = np.array([block]).view(np.uint64)
        near = np.concatenate([own, own + replaced, own + more]).view(np.int64)
        meets = [{"size": size + (k > len(replaced)), "block": b} for k, b in enumerate(near.tolist())]
        return pa.table({
            "size": [size], "block": [block], "part": [at],
            "letters": pa.array([b"".join(part["letters"].to_pylist())], pa.binary()),
            "n": pa.array([part["n"].to_pylist()], pa.list_(pa.int64())),
            "meets": pa.array([meets], pa.list_(pa.struct([("size", pa.int64()), ("block", pa.int64())]))),
        })

    return pack


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    at = _COLUMN[letters] + np.arange(len(letters))[:, None] * _LETTERS
    return np.bincount(at.ravel(), minlength=len(letters) * _LETTERS).reshape(-1, _LETTERS).astype(np.float32)


def near_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` that are one edit apart.

    Both hold a word per row and a letter per column (uint8); the words of
    ``right`` are as long or one letter longer.
    """
    a, b = _letter_counts(left), _letter_counts(right)
    shared = a.any(axis=0) & b.any(axis=0)
    ones = np.ones((len(a), 1), np.float32), np.ones((len(b), 1), np.float32)
    squares = (a * a).sum(axis=1, keepdims=True), (b * b).sum(axis=1, keepdims=True)
    distance = np.hstack([a[:, shared], squares[0], ones[0]]) @ np.hstack([-2 * b[:, shared], ones[1], squares[1]]).T
    i, j = np.divmod(np.flatnonzero(distance.ravel() < 2.5), len(b))
    x, y = left[i], right[j]
    if x.shape[1] == y.shape[1]:
        near = (x != y).sum(axis=1) == 1
    else:
        # The longer word is near if what both have in common at the start and at the end covers the shorter one.
        start = np.minimum.accumulate(x == y[:, :-1], axis=1).sum(axis=1)
        end = np.minimum.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(axis=1)
        near = start + end >= x.shape[1]
    return i[near], j[near]


def _best(own: np.ndarray, other: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct word in ``own``: itself, how many near words it has, and the most frequent one, the first of equal ones."""
    order = np.lexsort((other, -n[other], own))
    found, first, count = np.unique(own[order], return_index=True, return_counts=True)
    return found, count, other[order][first]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [([], [], [], [])]
        for row in range(len(batch)):
            sides = []
            for side in ("a", "b"):
                size, n = batch[f"{side}_size"][row].as_py(), batch[f"{side}_n"][row].values.to_numpy()
                raw = batch[f"{side}_letters"][row].as_buffer()
                sides.append((size, np.frombuffer(raw, np.uint8).reshape(-1, size), n, str(raw, "latin-1")))
            (_, left, _, _), (_, right, _, _) = sides
            i, j = near_pairs(left, right)
            if batch["same"][row].as_py():
                i, j = i[i < j], j[i < j]
            if not len(i):
                continue
            for own, other, (size, _, _, text), (other_size, _, n, other_text) in ((i, j, *sides), (j, i, *reversed(sides))):
                found, count, best = _best(own, other, n)
                out.append((
                    [text[k * size : (k + 1) * size] for k in found.tolist()], count.tolist(), n[best].tolist(),
                    [other_text[k * other_size : (k + 1) * other_size] for k in best.tolist()],
                ))
        columns = [[v for part in column for v in part] for column in zip(*out)]
        types = pa.string(), pa.int64(), pa.int64(), pa.string()
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "near_n", "near"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for each word of ``vocabulary`` (word, n) that has a near word; ``near`` is the most frequent."""
    ship_package(vocabulary.sparkSession)
    # More words get more letter groups, so that blocks stay small, and more tasks.
    n = vocabulary.count()
    groups, tasks = max(3, n.bit_length() - 15), 8 + n // 10_000
    keyed = vocabulary.mapInArrow(_keyed(groups), "letters binary, n long, size long, block long")
    sizes = keyed.groupBy("size", "block").agg(F.ceil(F.count("*") * (F.col("size") + 8) / PART_BYTES).alias("parts"))
    dealt = keyed.join(sizes, ["size", "block"]).withColumn("part", F.pmod(F.xxhash64("letters"), F.col("parts")))
    meets = "array<struct<size:long,block:long>>"
    blocks = dealt.select("size", "block", "part", "letters", "n").groupBy("size", "block", "part").applyInArrow(_pack(groups), f"size long, block long, part long, letters binary, n array<long>, meets {meets}").checkpoint()

    side = lambda name: [F.col(c).alias(f"{name}_{c}") for c in ("size", "block", "part", "letters", "n")]
    left = blocks.select(*side("a"), F.inline("meets").alias("size", "block")).repartition(tasks, "size", "block")
    right = blocks.select(*side("b"), F.col("b_size").alias("size"), F.col("b_block").alias("block")).repartition(tasks, "size", "block")
    in_one = F.expr("a_size = b_size AND a_block = b_block")
    pairs = left.join(right, ["size", "block"]).where(~in_one | F.expr("a_part <= b_part"))
    compared = pairs.select("a_size", "a_letters", "a_n", "b_size", "b_letters", "b_n", (in_one & F.expr("a_part = b_part")).alias("same"))
    found = compared.mapInArrow(_compare, _NEAR).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    return found.select("word", "n_near", (-F.col("best.col1")).alias("near_n"), F.col("best.near").alias("near"))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): the end of each word's chain of forms, which has at most 2^``steps`` links."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(steps):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")).checkpoint()
    return roots


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text: str = "text") -> DataFrame:
    """One row per word that is long and frequent enough: word, form, root, n, n_near, form_n.

    Words are runs of letters from A to Z and from U+00C0 to U+00FF, with A-Z read
    as a-z; a null text has none. ``n_near`` counts words at one inserted, deleted
    or replaced letter. The most frequent of them (the first in code-point order of
    equal ones) is the word's ``form`` if it occurs at least twice as often, else
    form and form_n are null. ``root`` follows forms to the last one. Other columns
    of ``docs`` are not read. A table without such words gives no row.
    """
    ship_package(docs.sparkSession)
    vocabulary = count_words(docs, text).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).checkpoint()
    most = vocabulary.agg(F.max("n")).first()[0] or 0
    has_form = F.expr("near_n >= 2 * n")
    found = vocabulary.join(near_words(vocabulary), "word", "left")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("near")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n")).checkpoint()
    # Counts double along a chain of forms, which bounds its length.
    roots = _roots(found.where("form IS NOT NULL"), int(most).bit_length().bit_length())
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
