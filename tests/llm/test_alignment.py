"""Aligned tokens against a walk through both token lists."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from spillway.llm.token_alignment import align_tokenizers

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizer files")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
# Made up for the test: special tokens as text, a character that stands for a space, and white space of many kinds.
ODD = ["a<|endoftext|>b </s> <unk>", "  lead  two\n\n x ", "▁mark", "é 日本語 \U0001f469‍\U0001f467", "\0nul\x07", " ", "\n", "\xa0x\x85y", "ﬁ \xbd Ⅷ"]


def _byte_letters():
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def brute_force(rows):
    a, b, letters = Tokenizer.from_file(FILES[0].replace(".tiktoken", ".json")), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), _byte_letters()
    a.encode_special_tokens = True
    out, counts = [], Counter()
    for doc_id, text in rows:
        sides, raw = [], (" " + (text or "")).encode()
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            sides.append([(i, bytes(letters[c] for c in a.id_to_token(i))) for i in ids])
            piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
            sides.append([(i, piece(i)) for i in b.encode(text)])
        if not text or any(b"".join(p for _, p in side) != raw for side in sides):
            out.append((doc_id, 0, 0, [], []))
            continue
        ends = [list(accumulate(len(p) for _, p in side)) for side in sides]
        links, groups, p, q, first = [], [], 0, 0, (0, 0)
        while p < len(sides[0]):
            links.append((sides[0][p][0], sides[1][q][0]))
            x, y = ends[0][p], ends[1][q]
            p, q = p + (x <= y), q + (y <= x)
            if x == y:
                groups.append("|".join(",".join(str(i) for i, _ in side[s:e]) for side, s, e in zip(sides, first, (p, q))))
                first = (p, q)
        counts.update(links)
        out.append((doc_id, len(sides[0]), len(sides[1]), groups, links))
    best = defaultdict(int)
    for (_, i), n in counts.items():
        best[i] = max(best[i], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return Counter((i, n, m, len(g), len(own), sum(counts[k] == best[k[1]] for k in own), sum(counts[k] for k in own), digest(g)) for i, n, m, g, own in out)


def test_figures_equal_a_walk_through_both_lists(docs, rows, no_docs):
    found = align_tokenizers(docs, *FILES)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, found.collect())) == brute_force(rows)
    assert align_tokenizers(no_docs, *FILES).count() == 0


def test_odd_texts_with_few_known_pairs(spark):
    rows = list(enumerate(ODD))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, align_tokenizers(table, *FILES, known=3).collect())) == brute_force(rows)
