"""Spelling variants against a search through all words."""

import re
from collections import Counter, defaultdict

import numpy as np

from spillway.llm.spelling_groups import group_spellings, near_pairs

SCHEMA = "word string, text string, n long"


def brute_force(texts, least_letters, least_count):
    fold = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(fold) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = defaultdict(set)
    for w in counts:
        for i in range(len(w)):
            near[w[:i], w[i + 1 :]].add(w)
            if w[:i] + w[i + 1 :] in counts:
                near[w].add(w[:i] + w[i + 1 :])
                near[w[:i] + w[i + 1 :]].add(w)
    for (group, members) in [(k, v) for k, v in near.items() if isinstance(k, tuple)]:
        for w in members:
            near[w] |= members - {w}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return Counter((w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items())


def test_groups_equal_a_search_through_all_words(spark, docs, texts, rows, no_docs):
    found = group_spellings(docs, least_letters=2, least_count=2)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, found.collect())) == brute_force([t for _, t in rows], 2, 2)
    assert group_spellings(no_docs).count() == 0


def test_chains_ties_and_odd_words(spark):
    # Made up for the test: a chain of ever rarer spellings, two equally frequent neighbours, repeated letters and one very long word.
    words = {"colour": 40, "colours": 12, "coloursx": 3, "beach": 8, "teach": 8, "reach": 3, "aaaaa": 9, "aaaa": 3, "aaaaaa": 4, "étés×": 6, "étés": 3, "x" * 70_000: 3, "x" * 69_999 + "y": 7}
    table = spark.createDataFrame([("row", w.upper() if w.isascii() else w, 0) for w, n in words.items() for _ in range(n)] + [(None, None, None), ("", "", 1)], SCHEMA)
    found = {r.word: r for r in group_spellings(table, least_letters=4, least_count=3).collect()}
    assert Counter(map(tuple, found.values())) == brute_force([r.text for r in table.collect()], 4, 3)
    assert found["coloursx"].root == "colour" and found["reach"].form == "beach"


def test_near_pairs_of_any_letters():
    draw = np.random.default_rng(1)
    for longer in (0, 1):
        left, right = (draw.integers(97, 100, (80, 5 + k)).astype(np.uint8) for k in (0, longer))

        def near(x, y):
            x, y = x.tolist(), y.tolist()
            return sum(a != b for a, b in zip(x, y)) == 1 if not longer else any(y[:i] + y[i + 1 :] == x for i in range(len(y)))

        assert set(zip(*map(np.ndarray.tolist, near_pairs(left, right)))) == {(i, j) for i, x in enumerate(left) for j, y in enumerate(right) if near(x, y)}
