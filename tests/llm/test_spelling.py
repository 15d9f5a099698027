"""Spelling variants against a comparison of all words with each other. All texts are made up."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from ledgerframe.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts) -> dict:
    words = Counter()
    for text in texts:
        words.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return rows


def variants(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abéz")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


@pytest.mark.parametrize("most", [2000, 3])
def test_variants_equal_a_comparison_of_all_words(spark, most):
    rng = random.Random(8)
    words = ["harbour", "Harbor", "lantern", "meadow", "thistle", "Éclair", "aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa"]
    for _ in range(4):
        words += [variants(rng, rng.choice(words)) for _ in range(60)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=400)) for _ in range(12)] + [None, "", "12 34", "x" * 5000]
    docs = spark.createDataFrame([(t, "n", 1) for t in texts], "text string, word string, size int")
    rows = spelling.spelling_variants(docs, most=most).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected(texts)
    assert len(rows) == len(expected(texts))


def test_no_texts_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_long_words_are_compared_in_parts(spark):
    rng = random.Random(5)
    long = ["".join(rng.choices("abc", k=size)) for size in (150, 700)]
    texts = [" ".join([w, *(variants(rng, w) for _ in range(6))] * n) for w in long for n in (3, 4)]
    rows = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected(texts)


@pytest.mark.parametrize("pairs", [1, 1 << 16])
def test_near_pairs_of_several_blocks(monkeypatch, pairs):
    monkeypatch.setattr(spelling, "PAIRS", pairs)
    rng = random.Random(6)
    shorter, words, block = [0, 1, 3, 4, 5], [], []
    for b, size in enumerate(shorter):
        members = sorted({"".join(rng.choices("abc", k=size + rng.randrange(2))) for _ in range(60)})
        rng.shuffle(members)
        words += members
        block += [b] * len(members)
    found = zip(*(side.tolist() for side in spelling.near_pairs(np.array(words), np.array(block), np.array(shorter))))
    near = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if block[i] == block[j]
            and one_edit(words[i], words[j]) and min(len(words[i]), len(words[j])) == shorter[block[i]]]
    assert sorted(tuple(sorted(pair)) for pair in found) == near


def test_full_blocks_take_little_time():
    rng = random.Random(7)
    blocks = [sorted({"".join(rng.choices("abcdefghijklmnop", k=4 + rng.randrange(2))) for _ in range(spelling.BLOCK)}) for _ in range(10)]
    words, block = np.array([w for b in blocks for w in b]), np.repeat(np.arange(10), [len(b) for b in blocks])
    start = time.process_time()
    spelling.near_pairs(words, block, np.full(10, 4))
    assert time.process_time() - start < 5
