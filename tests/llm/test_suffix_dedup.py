"""Repeated passages against a search for every string of the threshold length.

All texts are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerframe.llm import suffix_dedup

WORDS = "alder birch cedar dune ember fjord grove heath inlet jetty Übung knoll".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def expected(texts: dict, length: int) -> dict:
    """Bytes, removed runs and kept bytes of every document, in the order of ids."""
    seen, out = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(data[p:p + length])
        edges = [p for p in range(len(data) + 1) if (p and gone[p - 1]) != (p < len(data) and gone[p])]
        out[key] = (len(data), list(zip(edges[::2], edges[1::2])), bytes(c for c, g in zip(data, gone) if not g))
    return out


def found(rows) -> dict:
    return {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in rows}


@pytest.mark.parametrize("length", [100, 24])
def test_removed_bytes_equal_a_search_for_every_string(spark, length):
    rng = random.Random(3)
    passage = sentence(rng, 60)
    texts = {i: sentence(rng, rng.randint(0, 150)) for i in range(40)}
    texts |= {100 + i: f"{sentence(rng, rng.randint(0, 9))} {passage[rng.randint(0, 20):]} {sentence(rng, 5)}" for i in range(40)}
    texts |= {200 + i: texts[i].replace("dune", "reef", 1) for i in range(20)}
    texts |= {-5: texts[3], 300: None, 301: "", 302: "ab" * 900, 303: "ab" * 900, 304: "x" * (length - 1), 305: "x" * (length + 1)}
    rows = [(key, text, "x", 1) for key, text in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part string, entries int")
    assert found(suffix_dedup.repeated_passages(docs, length).collect()) == expected(texts, length)


def test_texts_longer_than_a_step_are_searched_whole(spark, monkeypatch):
    rng = random.Random(4)
    unique = "".join(rng.choice("abcdefghijklmnop") for _ in range(suffix_dedup.STEP + 5000))
    texts = {1: unique, 2: "start " + unique[suffix_dedup.STEP - 300:suffix_dedup.STEP + 300], 3: unique[-150:] + unique[:150]}
    got = found(suffix_dedup.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect())
    assert got[1] == (len(unique), [], unique.encode())
    assert got[2] == (606, [(6, 606)], b"start ")
    assert got[3] == (300, [(0, 300)], b"")


def test_missing_and_repeated_ids_have_a_place_in_the_order(spark):
    rng = random.Random(5)
    a, b = sentence(rng, 40), sentence(rng, 40)
    rows = [(None, a), (7, a), (8, b), (8, b), (9, b)]
    got = suffix_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kept = sorted((str(r.doc_id), bytes(r.kept).decode()) for r in got)
    assert kept == sorted([("None", ""), ("7", a), ("8", b), ("8", b), ("9", "")])
    assert suffix_dedup.repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_the_family_keeps_first_places_in_few_levels():
    rng, levels = np.random.default_rng(6), []
    first = {}
    for batch in range(64):
        new = np.zeros(50, suffix_dedup.ENTRY)
        new["key"] = np.sort(rng.choice(5000, 50, replace=False))
        new["id"] = rng.integers(0, 1000)
        for entry in new:
            first[entry["key"]] = min(first.get(entry["key"], 1000), entry["id"])
        suffix_dedup.add_array(levels, new)
        assert len(levels) <= 2 + np.log2(batch + 1)
    assert {entry["key"]: entry["id"] for level in levels for entry in level} == first
