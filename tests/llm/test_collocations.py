"""Collocations against counting every phrase of every piece. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerframe.llm import collocations


def expected(rows, least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in (1, 2, 3, 4):
                counts[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        scored = []
        for g, a in found.items():
            inside = any(len(h) > len(g) and 100 * b >= 80 * a and any(h[i:i + len(g)] == g for i in range(len(h) - len(g) + 1))
                         for h, b in found.items())
            if not inside:
                score, k = min((2_000_000 * a // (f[g[:k]] + f[g[k:]]), k) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def test_collocations_equal_counting_every_phrase(spark):
    rng = random.Random(9)
    words = "north harbour light grey heron Stone bridge über old mill a b".split()
    fixed = ["grey heron", "old stone bridge", "north harbour light tower", "a a a a a"]

    def text() -> str:
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        return "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r"]) for p in parts)

    rows = [(rng.choice(["en", "en", "de", None]), text()) for _ in range(150)]
    rows += [("en", None), ("fr", ""), ("en", "same old mill"), ("en", "same old mill"), ("de", "x " * 5000)]
    docs = spark.createDataFrame([(*row, 7, "p") for row in rows], "lang string, text string, n int, phrase string")
    for least, top in ((5, 2000), (12, 10)):
        got = collocations.collocations(docs, min_count=least, top=top).collect()
        assert sorted(tuple(r) for r in got) == expected(rows, least, top)


def test_no_texts_give_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
