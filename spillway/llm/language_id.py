"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from spillway.llm import sums, words
from spillway.session import ship_package

UNKNOWN = "und"
BUCKET_BITS = 16
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_SLICE = 1 << 20


class LanguageModel(NamedTuple):
    """Learned languages, and for each the log-probability of every n-gram bucket and of the language."""

    languages: list[str]
    grams: np.ndarray
    priors: np.ndarray


def _grams(column) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 2- and 3-grams that start at each character (two rows), and where each text starts.

    Texts are read in lower case and end in two line feeds, so n-grams never join two texts.
    """
    texts = [f"{(t or '').lower()}\n\n" for t in column.to_pylist()]
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    a, b, c = (chars * m for m in _MULTIPLIERS)
    pairs = a.copy()
    pairs[:-1] += b[1:]
    triples = pairs.copy()
    triples[:-2] += c[2:]
    shift = np.uint32(32 - BUCKET_BITS)
    mixed = [((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> shift for h in (pairs, triples)]
    return np.stack(mixed), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of every labelled text; rows without text or label teach nothing.

    The model has one vector per distinct label, so labels must be languages,
    not free text.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in words.slices(batches, "text", _SLICE):
            grams, starts = _grams(part["text"])
            for own in set(part["lang"].to_pylist()):
                of = np.repeat(pc.equal(part["lang"], own).to_numpy(zero_copy_only=False), np.diff(starts))
                total = counts.setdefault(own, np.zeros((1 << BUCKET_BITS) + 1))
                total[:-1] += np.bincount(grams[:, of].ravel(), minlength=1 << BUCKET_BITS)
                total[-1] += pc.sum(pc.equal(part["lang"], own)).as_py()
        yield sums.pieces(counts)

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = sums.add_up(rows.mapInArrow(count, sums.PIECES), (1 << BUCKET_BITS) + 1)
    languages = sorted(counts)
    table = np.array([counts[own] for own in languages]).reshape(len(languages), (1 << BUCKET_BITS) + 1)
    grams = np.log(table[:, :-1] + smoothing)
    grams -= np.log((table[:, :-1] + smoothing).sum(axis=1, keepdims=True))
    return LanguageModel(languages, grams, np.log(table[:, -1]) - np.log(table[:, -1].sum()))


def identify_language(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """One row per input row: doc_id, lang_pred, score (the language's posterior probability).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has learned no language. With ``carry``, the whole input row
    comes as one struct ``row`` in place of doc_id; otherwise other columns are
    not carried.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    first = "row" if carry else doc_id

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, grams, priors = shared.value
        for part in words.slices(batches, "text", _SLICE):
            lettered = pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False)
            best, sure = np.zeros(len(part), np.int64), np.zeros(len(part))
            if languages:
                buckets, starts = _grams(part["text"])
                fit = np.array([np.add.reduceat(own[buckets[0]] + own[buckets[1]], starts[:-1]) + prior for own, prior in zip(grams, priors)])
                best = fit.argmax(axis=0)
                sure = 1 / np.exp(fit - fit.max(axis=0)).sum(axis=0)
            known = lettered.to_numpy(zero_copy_only=False) & bool(languages)
            named = pa.array([*languages, UNKNOWN]).take(pa.array(np.where(known, best, len(languages))))
            yield pa.record_batch({first: part[first], "lang_pred": named, "score": pa.array(np.where(known, sure, 0.0))})

    rows = docs.select((F.struct("*") if carry else F.col(doc_id)).alias(first), F.col(text).alias("text"))
    schema = StructType([rows.schema[first], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(score, schema)
