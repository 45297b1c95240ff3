"""Repeated passages, repeated lines and similar documents against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from spillway.llm import ngram_join
from spillway.llm.components import components
from spillway.llm.line_dedup import remove_repeated_lines
from spillway.llm.ngram_join import join_similar
from spillway.llm.substring_dedup import COVERS, remove_repeated_passages


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_covers_hold_every_shift():
    for period, members in COVERS.items():
        assert {(a - b) % period for a in members for b in members} == set(range(period))


@pytest.mark.parametrize("window", [1, 4, 12, 35])
def test_repeated_passages(docs, rows, window):
    seen = Counter(tuple(w[k : k + window]) for _, t in rows for w in [words(t)] for k in range(len(w) - window + 1))
    want = Counter()
    for i, text in rows:
        own = words(text)
        gone = [False] * len(own)
        for k in range(len(own) - window + 1):
            if seen[tuple(own[k : k + window])] > 1:
                gone[k : k + window] = [True] * window
        want[i, len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g)] += 1
    found = remove_repeated_passages(docs, window).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found) == want
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in found)


def test_repeated_lines(docs, rows):
    seen, want = set(), Counter()
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        lines = [line for line in (text or "").split("\n") if line]
        gone = [False] * len(lines)
        for k in range(len(lines) - 2):
            if tuple(lines[k : k + 3]) in seen:
                gone[k : k + 3] = [True] * 3
            seen.add(tuple(lines[k : k + 3]))
        want[i, len(lines), sum(gone)] += 1
    found = remove_repeated_lines(docs).collect()
    assert Counter((r.doc_id, r.n_lines, r.n_removed) for r in found) == want
    assert sum(r.n_removed for r in found) >= 8


def brute_components(rows):
    sets = []
    for i, text in rows:
        own = (text or "").encode().lower().split()
        sets.append((i, {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()))
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and None not in (i, j) and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return Counter((i, len(s) if i is not None else None, find(i)) for i, s in sets)


@pytest.mark.parametrize("part, pivot_from", [(2, 512), (4096, 512), (4096, 3)])
def test_similar_documents(docs, rows, part, pivot_from, monkeypatch):
    monkeypatch.setattr(ngram_join, "FAMILY_PART", part)
    monkeypatch.setattr(ngram_join, "PIVOT_FROM", pivot_from)
    found = Counter((r.doc_id, r.n_shingles if r.doc_id is not None else None, r.component_id) for r in join_similar(docs).collect())
    assert found == brute_components(rows)


def test_empty_tables(no_docs):
    assert remove_repeated_passages(no_docs).count() == remove_repeated_lines(no_docs).count() == join_similar(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    draw, edges = random.Random(2), [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    draw.shuffle(edges)
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 140)}, 201: 200}


def test_search_finds_what_set_overlap_finds():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 40, n, dtype=np.uint64)) for n in draw.integers(5, 60, 60)]
    lists = ngram_join._Lists(sets, np.ones(60, bool))
    for i, a in enumerate(sets):
        want = [j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
        assert lists.search(i, 80).tolist() == want
