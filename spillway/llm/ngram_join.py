"""Self-join of documents whose sets of word n-grams overlap by a given share.

A document of n shingles links only with documents that hold ``T = 80 %`` of
them or more, so the join asks the corpus first how many documents hold each
shingle. Documents with too many shingles of their own leave at once. The rest
meet by the rarest shingles that they share, which gathers each family of
similar texts, and there a T-occurrence search finds the links: the short
inverted lists of a document's shingles are merged, the long ones are only
probed by binary search for the documents that the short ones leave (DivideSkip).

Equal texts count as one from the start. In a large family, members that link
with its most typical member are connected already, and only the others search.
A family too large for one task is dealt out in parts, those that search as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm import exchange, words
from spillway.llm.components import components
from spillway.session import ship_package

#: Documents, and bytes of their shingles, in one part of a family; a task compares two parts.
FAMILY_PART, FAMILY_BYTES = 4096, 32 << 20
#: Members from which a family is first compared with its most typical one.
PIVOT_FROM = 512
#: Weight of a binary probe against a merged entry when lists are divided into short and long.
_PROBE = 0.0085


def _shingle_sets(column, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; a shorter text is one shingle as a whole."""
    hashes, first = words.word_hashes(column, fold_case=True)
    runs = words.run_hashes(hashes, size)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        own = runs[a : b - size + 1] if b - a >= size else words.run_hashes(hashes[a:b], int(b - a)) if b > a else runs[:0]
        own = np.sort(own)
        sets.append(own[np.diff(own, prepend=~own[:1]) != 0])
    return sets


def _representatives(docs: pa.Table, notes: pa.Table) -> pa.Table:
    """The block's texts without copies: ``notes`` has the key of each text's first document."""
    keys = notes.filter(pc.equal(notes["bucket"], -1))["keys"]
    docs = docs.filter(pc.is_in(docs["key"], value_set=keys.combine_chunks()))
    once = {k: i for i, k in enumerate(docs["key"].to_pylist())}
    return docs.take(pa.array(sorted(once.values()), pa.int64()))


def _ask(size: int, buckets: int, docs: pa.Table, notes: pa.Table) -> pa.Table:
    docs = _representatives(docs, notes)
    sets = _shingle_sets(docs["text"], size) if len(docs) else []
    keys, counts = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
    return exchange.request(docs["block"][0].as_py() if len(docs) else 0, keys, counts, buckets)


def _describe(size: int, percent: int, docs: pa.Table, notes: pa.Table) -> pa.Table:
    """Size of each text's set; for texts that may have links, also the set and the shingles to meet by."""
    docs = _representatives(docs, notes)
    sets = _shingle_sets(docs["text"], size) if len(docs) else []
    keys, numbers = exchange.received(notes.filter(pc.greater_equal(notes["bucket"], 0)))
    shared, meet, typical = [], [], []
    for own in sets:
        holders = exchange.look_up(keys, numbers, own, 1)
        least = -(-percent * len(own) // 100)
        rare = np.lexsort((own, holders))[: len(own) - least + 1]
        rare = rare[holders[rare] > 1]
        shared.append(own.tobytes() if len(rare) else None)
        meet.append(own[rare].view(np.int64) if len(rare) else None)
        typical.append(float(holders.mean()) if len(own) else 0.0)
    return pa.table({
        "node": docs["id"],
        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
        "shingles": pa.array(shared, pa.binary()),
        "meet": pa.array(meet, pa.list_(pa.int64())),
        "typical": pa.array(typical, pa.float64()),
    })


def _linked(common, n, m, percent: int):
    return 100 * common >= percent * (n + m - common)


class _Lists:
    """Inverted lists over shingle sets, searched for sets that share at least T entries with one of them."""

    def __init__(self, sets: list[np.ndarray], indexed: np.ndarray):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        first = np.concatenate([[0], np.cumsum(self.sizes)])
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        held = indexed[owners]
        self.codes = [codes[a:b] for a, b in zip(first[:-1], first[1:])]
        self.entries = np.sort(codes[held] * len(sets) + owners[held])
        self.heads = np.searchsorted(self.entries, np.arange(len(shingles) + 1) * len(sets))

    def search(self, i: int, percent: int) -> np.ndarray:
        codes, n = self.codes[i], len(self.sizes)
        lengths = self.heads[codes + 1] - self.heads[codes]
        least = -(-percent * len(codes) // 100)
        aside = min(least - 1, int(least / (_PROBE * np.log2(lengths.max() + 1) + 1)))
        order = np.argsort(lengths)
        short, long = codes[order[: len(codes) - aside]], codes[order[len(codes) - aside :]]
        merged = self.entries[words.ranges(self.heads[short], self.heads[short + 1] - self.heads[short])] % n
        found, common = np.unique(merged, return_counts=True)
        enough = common >= least - aside
        found, common = found[enough], common[enough]
        if aside and len(found):
            probes = long[None, :] * n + found[:, None]
            at = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            common = common + (self.entries[at] == probes).sum(axis=1)
        return found[_linked(common, len(codes), self.sizes[found], percent)]


def _connect(percent: int, family: pa.Table) -> pa.Table:
    """Links of the searching documents with the indexed ones, as one edge from each document to its group's smallest."""
    nodes = family["node"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in family["shingles"].to_pylist()]
    lists = _Lists(sets, family["indexed"].to_numpy())
    group = np.arange(len(nodes))
    for i in np.flatnonzero(family["searches"].to_numpy()):
        met = np.unique(group[np.append(lists.search(i, percent), i)])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    smallest = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, nodes)
    return pa.table({"a": nodes, "b": smallest[group]})


def _near_pivot(percent: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["shingles"].to_pylist(), batch["pivot_shingles"].to_pylist())
            near = []
            for own, pivot in pairs:
                own, pivot = np.frombuffer(own, np.uint64), np.frombuffer(pivot, np.uint64)
                near.append(bool(_linked(len(np.intersect1d(own, pivot, assume_unique=True)), len(own), len(pivot), percent)))
            yield pa.record_batch({"node": batch["node"], "near": pa.array(near, pa.bool_())})

    return mark


def _links(texts: DataFrame, percent: int) -> DataFrame:
    """(node, root) of all documents that have a link and are not the smallest of their component."""
    texts = texts.where("shingles IS NOT NULL")
    meet = texts.select("node", F.explode("meet").alias("key"))
    hubs = meet.groupBy("key").agg(F.min("node").alias("hub"), F.count("node").alias("n")).where("n > 1")
    families = components(meet.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    families = families.union(families.select(F.col("root").alias("node"), "root").distinct())
    members = texts.join(families, "node").select("node", "shingles", "typical", F.length("shingles").alias("bytes"), F.col("root").alias("family")).checkpoint()
    parts = lambda: F.ceil(F.greatest(F.count("node") / FAMILY_PART, F.sum("bytes") / FAMILY_BYTES)).cast("int")
    sizes = members.groupBy("family").agg(parts().alias("parts"), F.count("node").alias("members"), F.max_by("node", F.struct("typical", "node")).alias("pivot"))
    placed = members.select("node", "family", "bytes").join(sizes, "family")

    pivots = placed.where(f"(parts > 1 OR members >= {PIVOT_FROM}) AND node = pivot").join(members.select("node", F.col("shingles").alias("pivot_shingles")), "node").select("family", "pivot", "pivot_shingles")
    near = members.join(pivots, "family").select("node", "shingles", "pivot_shingles").mapInArrow(_near_pivot(percent), "node long, near boolean").where("near").select("node", "near")
    placed = placed.join(near, "node", "left").withColumn("near", F.coalesce("near", F.lit(False))).checkpoint()

    # A task compares one part of the family with one part of its members that still search.
    searching = placed.where("NOT near").groupBy("family").agg(parts().alias("turns"))
    home, turn = (F.pmod(F.xxhash64("node", F.lit(k)), F.col(n)).cast("int") for k, n in enumerate(("parts", "turns")))
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    held = F.transform(upto("turns"), lambda t: F.struct(F.col("home").alias("part"), t.alias("turn")))
    asked = F.transform(upto("parts"), lambda p: F.struct(p.alias("part"), F.col("own_turn").alias("turn")))
    cells = F.when(F.col("near"), held).otherwise(F.array_union(held, asked))
    dealt = placed.join(searching, "family").withColumns({"home": home, "own_turn": turn}).withColumn("cell", F.explode(cells))
    dealt = dealt.select("node", "bytes", "family", "cell", (F.col("cell.part") == F.col("home")).alias("indexed"), (~F.col("near") & (F.col("cell.turn") == F.col("own_turn"))).alias("searches"))
    size = dealt.agg(F.sum("bytes")).first()[0] or 0
    task = F.pmod(F.xxhash64("family", "cell"), F.lit(size // (4 << 20) + 8)).cast("int")
    found = members.select("node", "shingles").join(dealt, "node").select(task.alias("task"), "node", "shingles", "indexed", "searches")
    edges = found.groupBy("task").applyInArrow(exchange.per_group(_connect, percent), "a long, b long")
    return components(edges.union(placed.where("near").select("node", "pivot")))


def join_similar(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles (size of its set), component_id.

    Two documents link when their sets of ``shingle``-word runs, read with A-Z
    as a-z, share ``percent`` of their union or more. ``component_id`` is the
    smallest id that links lead to, the document's own included. A text of fewer
    words is one shingle as a whole; one without words, or null, has none and
    links with nothing. Rows with the same id are one document in links; rows
    without id link with nothing and have a null ``component_id``. ``doc_id`` is
    an integer column; other columns are not carried.
    """
    ship_package(docs.sparkSession)
    size = exchange.layout(docs, text)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.unhex(F.md5(F.col(text))).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("id").alias("node"))
    key = lambda id_: F.concat("digest", F.col(id_).cast("string").cast("binary"))
    grouped = rows.where("id IS NOT NULL AND text IS NOT NULL").select(exchange.block_of(size.blocks, key("id")).alias("block"), "id", "text", key("id").alias("key")).groupBy("block")
    notes = firsts.where("node IS NOT NULL AND digest IS NOT NULL").select(F.lit(-1).alias("bucket"), exchange.block_of(size.blocks, key("node")).alias("block"), key("node").alias("keys"), F.lit(None).cast("binary").alias("numbers"))
    holders = exchange.replies(grouped.cogroup(notes.groupBy("block")).applyInArrow(exchange.per_pair(_ask, shingle, size.buckets), exchange.REQUEST), exchange.total)
    schema = "node long, n_shingles long, shingles binary, meet array<long>, typical double"
    texts = grouped.cogroup(notes.union(holders).groupBy("block")).applyInArrow(exchange.per_pair(_describe, shingle, percent), schema).checkpoint()

    roots = _links(texts, percent)
    found = texts.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")).join(roots, "node", "left")
    by_text = firsts.join(found, "node", "left")
    result = rows.select("id", "digest").join(by_text, "digest", "left")
    n = F.coalesce("n_shingles", F.lit(0))
    return result.select(F.col("id").alias(doc_id), n.alias("n_shingles"), F.when(n == 0, F.col("id")).when(F.col("id").isNotNull(), F.coalesce("root", "node")).alias("component_id"))
