"""Documents that hold benchmark items, word for word or paraphrased.

Passages are compared in a latent space: TF-IDF vectors over hashed words,
projected on the corpus's leading singular vectors, which a randomised
(Nystrom) decomposition gets from one sum over all passages. Windows of an
item's length that point its way are candidates; an item counts as found if a
long common subsequence is there too, and the words of its answer if it has one.

Words are runs without white space or punctuation, read in lower case, and known
by 16-bit hashes from the first pass on, so texts are read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm import exchange, sums, words
from spillway.session import ship_package

GAPS = words.SPACE + b".,;:!?\"()[]{}"
WORDS, FEATURE_BITS, RANK, PASSAGE = 1 << 16, 12, 16, 64
_SLICE = 1 << 14
FOUND = "id long, item_id long, cosine double, common_share double, answer_share double, start long, end long"


class Latent(NamedTuple):
    """Word weights and, for each word, its weighted place in the latent space."""

    weights: np.ndarray
    places: np.ndarray


class Item(NamedTuple):
    item_id: int
    words: np.ndarray
    answer: np.ndarray


def _codes(column) -> tuple[np.ndarray, np.ndarray]:
    hashes, first = words.word_hashes(pc.utf8_lower(column), gaps=GAPS)
    return (hashes >> np.uint64(48)).astype(np.uint16), first


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches, "text"):
        codes, first = _codes(part["text"])
        yield pa.record_batch({"id": part["id"], "words": exchange.packed(codes, first)})


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, words and first words of some documents at a time, so that their vectors fit in memory."""
    for batch in batches:
        codes, first = exchange.unpacked(batch["words"], np.uint16)
        ids, a = batch["id"].to_pylist(), 0
        while a < len(ids):
            b = max(a + 1, int(np.searchsorted(first, first[a] + _SLICE, "right")) - 1)
            yield ids[a:b], codes[first[a] : first[b]], first[a : b + 1] - first[a]
            a = b


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(WORDS + 1)
    for ids, codes, first in _parts(batches):
        pairs = np.unique(np.repeat(np.arange(len(ids)), np.diff(first)) * WORDS + codes)
        held[:-1] += np.bincount(pairs % WORDS, minlength=WORDS)
        held[-1] += len(ids)
    yield sums.pieces({"documents": held})


def _features(codes: np.ndarray) -> np.ndarray:
    return codes >> np.uint16(16 - FEATURE_BITS)


def _range_of_corpus(weights: np.ndarray, probe: np.ndarray):
    """Each task's part of A'A times ``probe``, where A has the TF-IDF vector of every passage."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(probe.shape)
        for _, codes, first in _parts(batches):
            starts = np.concatenate([np.arange(a, b, PASSAGE) for a, b in zip(first[:-1], first[1:])])
            if not len(starts):
                continue
            own, feature = weights[codes].astype(np.float64), _features(codes).astype(np.intp)
            of = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(codes)))
            for axis, seen in zip(total, probe):
                passages = np.add.reduceat(seen[feature] * own, starts)
                axis += np.bincount(feature, passages[of] * own, len(axis))
        yield sums.pieces({"range": total.ravel()})

    return multiply


def learn_latent(encoded: DataFrame) -> Latent:
    """Word weights and leading singular vectors of all passages of ``encoded`` documents."""
    held = sums.add_up(encoded.mapInArrow(_count_documents, sums.PIECES), WORDS + 1).get("documents", np.zeros(WORDS + 1))
    weights = np.log((held[-1] + 2) / (held[:-1] + 1)).astype(np.float32)
    probe = np.random.default_rng(7).standard_normal((RANK, 1 << FEATURE_BITS))
    image = sums.add_up(encoded.mapInArrow(_range_of_corpus(weights, probe), sums.PIECES), probe.size).get("range", np.zeros(probe.size)).reshape(probe.shape).T
    core = probe @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > 1e-9 * max(values.max(), 1e-300)
    left, singular, _ = np.linalg.svd(image @ vectors[:, kept] / np.sqrt(values[kept]), full_matrices=False)
    axes = left / np.maximum(singular, 1e-12) * singular.max(initial=1)
    return Latent(weights, (axes[_features(np.arange(WORDS, dtype=np.uint16))] * weights[:, None]).astype(np.float32))


def common_subsequence(item: np.ndarray, window: np.ndarray) -> int:
    """Length of the longest common subsequence, all places of ``item`` in one number's bits."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for w in window.tolist():
        if hit := free & places.get(w, 0):
            free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _windows(n: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of overlapping windows over ``n`` words, the last one at their end."""
    starts = np.append(np.arange(0, max(n - length, 0), max(1, length // 4)), max(n - length, 0))
    return starts, np.minimum(starts + length, n)


def _search(latent: Latent, items: list[Item], cosine: float, common: float, answer: float):
    directions = [_unit(latent.places[i.words].sum(axis=0)) for i in items]
    asked = np.concatenate([i.words for i in items]) if items else np.empty(0, np.uint16)
    heads = np.cumsum([0, *(len(i.words) for i in items)])

    def match(codes: np.ndarray, run: np.ndarray, item: Item, direction: np.ndarray) -> tuple | None:
        """The candidate window that shares most with the item, if it shares enough."""
        starts, ends = _windows(len(codes), len(item.words))
        near, slack, best = _unit(run[ends] - run[starts]) @ direction, len(item.words) // 4, None
        starts, ends = np.maximum(starts - slack, 0), np.minimum(ends + slack, len(codes))
        # A common subsequence is no longer than the number of the window's words that the item has.
        own = np.zeros(WORDS, bool)
        own[item.words] = True
        held = np.concatenate([[0], np.cumsum(own[codes])])
        for w in np.flatnonzero((near >= cosine) & ((held[ends] - held[starts]) / len(item.words) >= common)).tolist():
            window = codes[starts[w] : ends[w]]
            share = common_subsequence(item.words, window) / len(item.words)
            if share >= max(common, best[1] if best else 0):
                answered = float(np.isin(item.answer, window).mean()) if len(item.answer) else 1.0
                if answered >= answer:
                    best = (float(near[w]), share, answered, int(starts[w]), int(ends[w]))
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.zeros(WORDS, bool)
        for ids, codes, first in _parts(batches):
            rows = []
            for own, a, b in zip(ids, first[:-1], first[1:]):
                # Nor is it longer than the number of the item's words that the document has.
                present[codes[a:b]] = True
                held = np.diff(np.concatenate([[0], np.cumsum(present[asked])])[heads])
                present[codes[a:b]] = False
                likely = np.flatnonzero(held / np.diff(heads) >= common) if b > a else []
                if len(likely):
                    run = np.concatenate([np.zeros((1, latent.places.shape[1])), np.cumsum(latent.places[codes[a:b]], axis=0, dtype=np.float64)])
                for i in likely:
                    if found := match(codes[a:b], run, items[i], directions[i]):
                        rows.append((own, items[i].item_id, *found))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["id", "item_id", "cosine", "common_share", "answer_share", "start", "end"])

    return search


def find_contaminated(
    docs: DataFrame, benchmark: DataFrame, cosine: float = 0.35, common: float = 0.6, answer: float = 0.5,
    answer_column: str | None = None, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it, and none for clean documents.

    ``cosine`` is the least similarity of a candidate window, ``common`` the
    least share of the item's words in a common subsequence, ``answer`` the
    least share of the answer's words in the window. Without ``answer_column``
    no answer is asked for, as with a null one: a paraphrase may replace any word.
    ``start`` and ``end`` are word positions around the best match. Null texts
    and items without words match nothing; rows of one id are searched each on
    its own. Ids are integer columns; other columns are not carried. The benchmark is the query set: it is collected and
    broadcast.
    """
    ship_package(docs.sparkSession)
    encoded = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(_encode, "id long, words binary").checkpoint()
    latent = learn_latent(encoded)
    answers = F.col(answer_column) if answer_column else F.lit(None)
    items = []
    for own, asked, told in benchmark.select(F.col(item_id).cast("long"), item_text, answers.cast("string")).collect():
        codes = _codes(pa.array([asked], pa.string()))[0]
        if len(codes):
            items.append(Item(own, codes, _codes(pa.array([told], pa.string()))[0]))
    return encoded.mapInArrow(_search(latent, items, cosine, common, answer), FOUND).withColumnRenamed("id", doc_id)
