"""How the tokens of two tokenizers line up in every text of a corpus.

Both tokenizers cut the same bytes, so a token is known by where it ends. An
outer join of both lists of ends gives the stretches that lie in one token of
each: every stretch is a link between the two. Columns stay in Arrow from the
token lists to the partial counts that Spark adds up.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spillway import storage
from spillway.llm import exchange, words
from spillway.llm.token_packing import PATTERN
from spillway.session import ship_package

#: The most frequent id pairs, whose counts every task holds; the counts of others are joined.
KNOWN = 1 << 20
_FIGURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _joined(values: pa.Array, cuts: np.ndarray) -> list[memoryview]:
    """What the values between each two ``cuts`` give end to end."""
    if not len(values):
        return [memoryview(b"")] * (len(cuts) - 1)
    at = np.frombuffer(values.buffers()[1], np.int64)[cuts].tolist()
    raw = np.frombuffer(values.buffers()[2], np.uint8).data
    return [raw[s:e] for s, e in zip(at, at[1:])]


class _Cutters:
    """Two tokenizers, and the bytes of their tokens by id."""

    def __init__(self, ranks: bytes, pieces: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        by_id = dict(zip(merges.values(), merges))
        self.a_bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        self.b_bytes = pa.array([self._piece(i) for i in range(self.b.get_piece_size())], pa.large_binary())
        numbers = pa.array(range(max(len(self.a_bytes), len(self.b_bytes)))).cast(pa.string())
        #: Every id with each mark that can follow it: another token, the other side, the next group.
        self.written = pa.concat_arrays([pc.binary_join_element_wise(numbers, mark, "") for mark in ",|;"]).cast(pa.large_string())

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    @property
    def pair_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.a_bytes) * len(self.b_bytes))

    def cut(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
        """Both lists of token ids of each text after a space; none where tokens don't give back its bytes."""
        spaced = [" " + t if t else "" for t in texts]
        a = pa.array([self.a.encode_ordinary(t) for t in spaced], pa.large_list(pa.int32()))
        b = pa.array(self.b.encode([t[1:] for t in spaced], num_threads=1), pa.large_list(pa.int32()))
        raw = [t.encode() for t in spaced]
        same = np.ones(len(raw), bool)
        for ids, known in ((a, self.a_bytes), (b, self.b_bytes)):
            joined = _joined(pc.take(known, ids.flatten()), ids.offsets.to_numpy())
            same &= [own == other for own, other in zip(raw, joined)]
        return tuple(pc.if_else(pa.array(same), ids, pa.scalar([], ids.type)) for ids in (a, b))


def _tokens(ids: pa.Array, known: pa.Array, side: str) -> pa.Table:
    """A row per token: its id, its text's number, and where it ends, counted through all texts."""
    flat = pc.list_flatten(ids)
    ends = pc.cumulative_sum(pc.take(pc.binary_length(known), flat))
    return pa.table({"end": ends, side: flat, f"{side}_text": pc.list_parent_indices(ids)})


def link(a: pa.Table, b: pa.Table) -> pa.Table:
    """A row per link, in order: ids a and b, text, and whether a token of a, of b, or of both ends there."""
    joined = a.join(b, "end", join_type="full outer", use_threads=False)
    joined = joined.take(pc.sort_indices(joined["end"]))
    ends_a, ends_b = pc.is_valid(joined["a"]), pc.is_valid(joined["b"])
    return pa.table({
        "a": pc.fill_null_backward(joined["a"]), "b": pc.fill_null_backward(joined["b"]),
        "text": pc.coalesce(joined["a_text"], joined["b_text"]), "ends_a": ends_a, "ends_b": ends_b,
    })


def _written(cutters: _Cutters, links: pa.Table) -> pa.Array:
    """Every token id with the mark after it, group by group: those of a, then those of b."""
    ends = [links[c].to_numpy() for c in ("ends_a", "ends_b")]
    both, n = ends[0] & ends[1], len(cutters.written) // 3
    last = [both[own] for own in ends]
    first = [np.concatenate([[0], np.flatnonzero(own) + 1]) for own in last]
    group = [np.cumsum(own) - own for own in last]
    order = np.empty(len(last[0]) + len(last[1]), np.int64)
    for side, (name, after) in enumerate((("a", first[1]), ("b", first[0][1:]))):
        ids = links[name].to_numpy()[ends[side]]
        order[np.arange(len(ids)) + after[group[side]]] = ids + n * (side + 1) * last[side]
    return pc.take(cutters.written, pa.array(order))


def _align(shared):
    """Figures of each text, a digest of its groups, and its links as packed id pairs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutters = _Cutters(*shared.value)
        for part in words.slices(batches, "text", 1 << 20):
            a, b = cutters.cut(part["text"].to_pylist())
            links = link(_tokens(a, cutters.a_bytes, "a"), _tokens(b, cutters.b_bytes, "b"))
            n_a, n_b = (pc.list_value_length(ids).to_numpy().astype(np.int64) for ids in (a, b))
            text = links["text"].to_numpy()
            cuts = np.searchsorted(text, np.arange(len(part) + 1))
            ends = np.concatenate([[0], np.cumsum((links["ends_a"].to_numpy() & links["ends_b"].to_numpy()))])[cuts]
            written = _joined(_written(cutters, links), np.concatenate([[0], np.cumsum(n_a + n_b)]))
            pairs = links["a"].to_numpy().astype(cutters.pair_type) * cutters.pair_type.type(len(cutters.b_bytes)) + links["b"].to_numpy().astype(cutters.pair_type)
            yield pa.record_batch({
                "row": part["row"], "id": part["id"], "n_a": pa.array(n_a), "n_b": pa.array(n_b),
                "n_groups": pa.array(np.diff(ends)), "n_links": pa.array(np.diff(cuts)),
                "groups_sha256": pa.array([hashlib.sha256(t[:-1]).hexdigest() if t else "" for t in written], pa.string()),
                "pairs": exchange.packed(pairs, cuts),
            })

    return align


def _count(dtype: np.dtype):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "pairs", 16 << 20):
            pairs = pa.table({"pair": exchange.unpacked(part["pairs"], dtype)[0].astype(np.int64)})
            counted = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counted.rename_columns(["pair", "n"]).to_batches()

    return count


def _add_up(shared, dtype: np.dtype):
    """Sums over each text's links as far as the shared counts know them, and the other pairs."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for part in words.slices(batches, "pairs", 4 << 20):
            flat, cuts = exchange.unpacked(part["pairs"], dtype)
            distinct, which = np.unique(flat, return_inverse=True)
            n = exchange.look_up(pairs, counts, distinct)
            is_best = exchange.look_up(pairs, best, distinct)
            sums = [np.diff(np.concatenate([[0], np.cumsum(own[which])])[cuts]) for own in (is_best, n)]
            other = (n == 0)[which]
            rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(other)])[cuts].astype(np.int32), flat[other].astype(np.int64))
            yield pa.record_batch({"row": part["row"], "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1]), "rare": rare})

    return add_up


def align_tokenizers(docs: DataFrame, ranks_path: str, pieces_path: str, doc_id: str = "doc_id", text: str = "text", known: int = KNOWN) -> DataFrame:
    """One row per input row: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``ranks_path`` names a file of byte-pair ranks (a), ``pieces_path`` a
    sentencepiece model that puts a space before each text (b); a reads the text
    with that space too. Special tokens in a text are plain text. Groups are the
    shortest stretches at whose end a token of both ends. A link is a pair of
    tokens that share bytes, and its count is how often their ids are linked in
    all texts. ``n_best`` counts links that no other link of the same id of b
    beats, ``count_sum`` adds up counts, and the digest is that of all groups
    written as ``a1,a2|b1;a3|b2,b3``. A null or empty text, and one whose tokens
    don't give back its bytes, has no tokens: zeros and an empty digest. Other
    columns are not carried. Counts beyond the ``known`` most frequent pairs are
    joined, not held in memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as ranks, open(pieces_path, "rb") as pieces:
        files = ranks.read(), pieces.read()
    cutters = _Cutters(*files)
    dtype, n_b = cutters.pair_type, len(cutters.b_bytes)

    id_type = docs.schema[doc_id].dataType
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = StructType([StructField("row", rows.schema["row"].dataType), StructField("id", id_type), *StructType.fromDDL(f"{_FIGURES}, pairs binary").fields])
    path = storage.work_dir(spark, "aligned")
    rows.mapInArrow(_align(spark.sparkContext.broadcast(files)), schema).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(schema).parquet(path)

    pairs = aligned.select("pairs").mapInArrow(_count(dtype), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair") % n_b))
    counts = pairs.select("pair", "n", (F.col("n") == most).cast("long").alias("best")).checkpoint()
    frequent = counts.orderBy(F.desc("n"), "pair").limit(known).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((frequent["pair"].to_numpy().astype(dtype), frequent["n"].to_numpy(), frequent["best"].to_numpy()))

    found = aligned.select("row", "pairs").mapInArrow(_add_up(shared, dtype), "row long, n_best long, count_sum long, rare array<long>").checkpoint()
    others = found.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("links")).join(counts, "pair")
    others = others.groupBy("row").agg(F.sum(F.expr("links * best")).alias("more_best"), F.sum(F.expr("links * n")).alias("more_sum"))
    found = found.join(others, "row", "left").select("row", *(F.expr(f"{c} + coalesce({more}, 0)").alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more_sum"))))
    return aligned.drop("pairs").join(found, "row").select(F.col("id").alias(doc_id), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
