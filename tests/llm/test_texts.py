"""Counting, judging, scoring, packing and mixing texts."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spillway.llm import gru
from spillway.llm.decontamination import common_subsequence, find_contaminated
from spillway.llm.language_id import identify_language, learn_languages
from spillway.llm.lm_scoring import score_documents
from spillway.llm.quality_rules import judge_quality
from spillway.llm.source_mixing import calibrate, rake, sample
from spillway.llm.token_counts import count_tokens
from spillway.llm.token_packing import PATTERN, _Ids, best_fit_decreasing, pack_tokens

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
WORD_FILE, RANK_FILE = os.path.join(TOKENIZERS, "word_bpe_49k.json"), os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


@needs_tokenizers
def test_token_counts(spark, docs, rows, no_docs):
    tokenizer = Tokenizer.from_file(WORD_FILE)
    count = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    found = count_tokens(docs, WORD_FILE, limit=100).collect()
    assert Counter(map(tuple, found)) == Counter((i, len((t or "").encode()), count(t), count(t) > 100) for i, t in rows)
    odd = ["a<|endoftext|>b", " x y", "é É", "don't\vSTOP"]
    table = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    assert [r.n_tokens for r in count_tokens(table, WORD_FILE).orderBy("doc_id").collect()] == [count(t) for t in odd]
    assert count_tokens(no_docs, WORD_FILE).count() == 0


def test_quality_measures_and_rules(docs, rows, no_docs):
    want = Counter()
    for i, text in rows:
        own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        seen = Counter(zip(own, own[1:], own[2:]))
        repeated = {k + j for k in range(len(own) - 2) if seen[tuple(own[k : k + 3])] > 1 for j in range(3)}
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        want[i, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed] += 1
    found = judge_quality(docs)
    assert Counter(map(tuple, found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())) == want
    assert found.where("kept AND base_failed").count() == 0 and found.where("kept").count() > 10
    assert judge_quality(no_docs).count() == 0


def test_languages(spark, no_docs):
    phrases = {"en": "the cat and the dog were at home with us", "de": "der Hund und die Katze waren nicht zu Hause"}
    table = spark.createDataFrame([(i, f"{phrases[lang]} {i}", lang) for i in range(20) for lang in phrases], "doc_id long, text string, lang string")
    model = learn_languages(table)
    odd = spark.createDataFrame([(1, "THE DOG", "x"), (2, "die Katze", "x"), (3, None, "x"), (4, "12 !", "x"), (5, "", "x")], "doc_id long, text string, row string")
    found = {r.doc_id: r for r in identify_language(odd, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify_language(odd, model, carry=True).select("row.*").columns == odd.columns
    assert {r.lang_pred for r in identify_language(odd, learn_languages(no_docs)).collect()} == {"und"}
    assert identify_language(no_docs, model).count() == 0


def test_language_model(docs, rows, no_docs):
    learned = [t for i, t in rows if i is not None and i % 5]
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for t in learned for w in tokens(t))
    n, floor = sum(counts.values()), 0.1 * (len(counts) + 1)
    want = defaultdict(list)
    for i, text in rows:
        want[i].append((len(tokens(text)), sum(counts[w] > 0 for w in tokens(text)), n, sum(math.log10((counts[w] + 0.1) / (n + floor)) for w in tokens(text))))
    found = score_documents(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(found) == len(rows)
    for r in found:
        assert any((r.n_tokens, r.n_known, r.train_tokens) == w[:3] and r.base_score == pytest.approx(w[3]) for w in want[r.doc_id])
        assert r.score < 0
    assert score_documents(no_docs, F.lit(True)).count() == 0


def test_language_model_learns_from_whole_texts(spark):
    """A few long texts repeat eight words in one order, which takes many more windows to learn than one per text."""
    table = spark.createDataFrame([(i, " ".join("abcdefgh"[(i + k) % 8] for k in range(3000))) for i in range(8)], "doc_id long, text string").coalesce(1)
    for r in score_documents(table, F.lit(True)).collect():
        assert r.score > 0.5 * r.base_score


def test_every_token_is_learned_from_once():
    draw = np.random.default_rng(2)
    texts = [draw.integers(0, 500, n) for n in (1, 700, 16, 17, 33, 2, 150)]
    assert gru.learn(gru.initial(draw.random(gru.HEAD + gru.TAIL)), iter(texts), 0, together=3)[1] == sum(map(len, texts))


def test_backpropagation_matches_finite_differences():
    draw = np.random.default_rng(0)
    vector = (gru.initial(draw.random(gru.HEAD + gru.TAIL)) + draw.normal(0, 0.2, gru.SIZE)).astype(np.float64)
    tokens, real = draw.integers(0, gru.HEAD + gru.TAIL, (5, 3)), np.ones((4, 3), bool)

    def loss(v):
        w, state, total = gru.weights(v), np.zeros((3, gru.HIDDEN)), 0.0
        for t in range(4):
            state, _ = gru.step(w, tokens[t], state)
            total -= gru.log_probability(w, state, tokens[t + 1])[0].sum()
        return total

    slope = np.zeros(gru.SIZE)
    gru.learn_window(gru.weights(vector), gru.weights(slope), tokens[:4], tokens[1:], real, np.zeros((3, gru.HIDDEN)))
    for i in np.argsort(-np.abs(slope))[::400][:25]:
        step = np.zeros(gru.SIZE)
        step[i] = 1e-5
        assert slope[i] == pytest.approx((loss(vector + step) - loss(vector - step)) / 2e-5, rel=1e-3, abs=1e-5)


def test_score_is_the_same_alone_and_side_by_side():
    draw = np.random.default_rng(4)
    vector, texts = gru.initial(draw.random(gru.HEAD + gru.TAIL)), [draw.integers(0, 500, n) for n in (70, 1, 33, 32)]
    first = np.cumsum([0, *map(len, texts)])
    alone = [gru.score(vector, t, np.array([0, len(t)]), 0)[0] for t in texts]
    assert gru.score(vector, np.concatenate(texts), first, 0) == pytest.approx(alone, rel=1e-5)


def test_benchmark_items(spark, docs, texts, no_docs):
    asked, part = " ".join(words(texts[1])[:30]), words(texts[30])[50:90]
    rephrased = [w for k, w in enumerate(part) if k % 8]
    items = spark.createDataFrame([(1, asked.upper().replace("SS", "ß")), (2, " ".join(rephrased)), (3, "words that no text here has at all"), (4, None), (5, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contaminated(docs, items).collect()}
    assert (1, 1) in found and {i for i, item in found if item == 2} >= set(range(30, 42))
    assert {item for _, item in found} == {1, 2}
    assert find_contaminated(no_docs, items).count() == 0 == find_contaminated(docs, items.where("false")).count()


def test_paraphrase_without_the_rare_words_of_an_item(spark):
    """The texts are made up: a quarter of the item's words, all rare ones, are replaced in the second document."""
    common, rare = [f"often{k}" for k in range(24)], [f"seldom{k}" for k in range(8)]
    item = [w for k in range(8) for w in (*common[3 * k : 3 * k + 3], rare[k])]
    reworded = [f"other{w}" if w in rare else w for w in item]
    texts = [item, ["before", *reworded, "after"], *([f"filler{k}", common[k]] * 9 for k in range(20))]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item), " ".join(rare)), (2, " ".join(item), None)], "item_id long, text string, answer string")
    assert {(r.doc_id, r.item_id) for r in find_contaminated(table, items).collect()} == {(0, 1), (1, 1), (0, 2), (1, 2)}
    assert {(r.doc_id, r.item_id) for r in find_contaminated(table, items, answer_column="answer").collect()} == {(0, 1), (0, 2), (1, 2)}


def test_common_subsequence():
    draw = np.random.default_rng(3)
    for _ in range(50):
        a, b = draw.integers(0, 6, draw.integers(1, 20)), draw.integers(0, 6, draw.integers(0, 30))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert common_subsequence(a, b) == best[-1, -1]


@needs_tokenizers
def test_packed_tokens_give_back_every_document(docs, rows, no_docs):
    with open(RANK_FILE, "rb") as file:
        encoding = _Ids(file.read(), "<u2").encoding
    pieces = []
    for r in pack_tokens(docs, RANK_FILE, end_id=50256, length=64).collect():
        ids, positions, start = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2"), 0
        assert len(ids) == len(positions) == 64
        for end, own, offset in zip(r.segment_ends, r.doc_ids, r.doc_offsets):
            assert positions[start:end].tolist() == list(range(end - start))
            pieces.append((own, offset, ids[start:end].tolist()))
            start = end
        assert set(ids[start:].tolist()) <= {50256}
    for i, text in rows:
        own = sorted((p for p in pieces if p[0] == i), key=lambda p: p[1])
        got = [t for _, _, ids in own for t in ids]
        want = [*encoding.encode_ordinary(text or ""), 50256]
        assert got == want or Counter(got) == Counter(want * 2)  # one row occurs twice
    assert pack_tokens(no_docs, RANK_FILE, 50256).count() == 0


def test_best_fit_matches_a_plain_search():
    draw = np.random.default_rng(6)
    for length in (1, 7, 64):
        sizes, free = draw.integers(1, length + 1, 200).tolist(), []
        for size in sorted(sizes, reverse=True):
            fits = [k for k, f in enumerate(free) if f >= size]
            if fits:
                free[min(fits, key=lambda k: free[k])] -= size
            else:
                free.append(length - size)
        rows = best_fit_decreasing(sizes, length)
        assert sorted(i for row in rows for i in row) == list(range(200)) and len(rows) == len(free)
        assert sorted(length - sum(sizes[i] for i in row) for row in rows) == sorted(free)


def test_mixing_meets_its_targets(spark, no_docs):
    draw = np.random.default_rng(8)
    tokens, codes = draw.random(12), [np.arange(12) % 3, np.arange(12) // 3]
    targets = [np.array([0.2, 0.3, 0.5]), np.array([0.4, 0.3, 0.2, 0.1])]
    factors = rake(tokens, codes, targets)
    for code, target in zip(codes, targets):
        assert np.bincount(code, tokens * factors) / tokens.sum() == pytest.approx(target)
    rows = [(i, "big" if i % 4 else "small", ["en", None][i % 2], 10) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long")
    names = ["source", "lang"]
    mixed = sample(table, calibrate(table, names, "n", targets={"source": {"big": 0.5, "small": 0.5}}), names)
    kept = {r.source: r["count"] for r in mixed.where("sampled").groupBy("source").count().collect()}
    assert mixed.count() == 4000 and kept["big"] == pytest.approx(kept["small"], rel=0.15)
    empty = no_docs.withColumn("n", F.lit(1))
    assert sample(empty, calibrate(empty, names, "n"), names).count() == 0
