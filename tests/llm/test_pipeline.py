"""The corpus pipeline and its stages on documents with missing ids, repeated ids and columns of its own names.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import time
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerframe.llm import decontamination, line_dedup, packing, secrets

WORDS = "alder birch cedar dune ember fjord grove heath inlet jetty knoll ledge marsh north oasis peak quay ridge shoal tarn".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_benchmark_passages_are_judged_by_row(spark):
    rng = random.Random(1)
    item, clean = sentence(rng, 14), [sentence(rng, 30) for _ in range(4)]
    rows = [(None, clean[0]), (None, f"{clean[1]} {item}"), (7, clean[2]), (7, f"{item} {clean[3]}"), (8, None)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id bigint, text string, row int, found string")
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = decontamination.without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.where("text is not null").collect() if r.doc_id) == [(7, clean[2])]
    assert kept.where("doc_id is null").first().text == clean[0] and kept.where("text is null").count() == 1


def test_a_text_of_one_repeated_word_is_searched_in_seconds(spark):
    docs = spark.createDataFrame([(1, "x " * 300_000), (2, "y x y")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "x " * 12)], "item_id bigint, text string")
    start = time.monotonic()
    rows = {r.doc_id: (r.n_words, r.n_hit) for r in decontamination.contamination(docs, items).collect()}
    assert rows == {1: (300_000, 300_000), 2: (3, 0)}
    assert time.monotonic() - start < 60


def test_long_runs_are_searched_for_secrets_in_seconds():
    start = time.monotonic()
    for text in ("eyJ" + "aB3-" * 250_000, "eyJ " + "a" * 1_000_000, "M" * 1_000_000, "eyJ." * 250_000, "\\" * 1_000_000, "token " + " " * 1_000_000):
        secrets.find_secrets(text)
    assert time.monotonic() - start < 20


def test_a_footer_goes_and_a_copied_article_stays(spark):
    rng = random.Random(2)
    footer, article = sentence(rng, 12), "\n".join(sentence(rng, 9) for _ in range(8))
    pages = [f"{sentence(rng, 10)}\n{footer}" for _ in range(40)] + [sentence(rng, 12) for _ in range(30)] + [article] * 10
    docs = spark.createDataFrame([(i, t, "site", "n") for i, t in enumerate(pages)], "doc_id bigint, text string, source string, lines string")
    rows = {r.doc_id: r.text for r in line_dedup.without_boilerplate(docs).collect()}
    assert all(rows[i] == pages[i].split("\n")[0] for i in range(40))
    assert all(rows[i] == pages[i] for i in range(40, 80))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with null and repeated ids, one copied text, one benchmark passage, and columns that stages add themselves."""
    rng = random.Random(3)
    root = str(tmp_path_factory.mktemp("corpus"))
    item, good = sentence(rng, 20), [sentence(rng, 60) for _ in range(12)]
    junk = ["".join(rng.choice("#*$%&|<> 01") for _ in range(300)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(good + junk)] + [(None, sentence(rng, 60)), (None, good[0]), (3, good[3]), (5, f"{sentence(rng, 50)} {item}")]
    docs = spark.createDataFrame([(*row, "en", "site", 0, 0.5, 9, 4) for row in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, n_lines int, row int")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 12), 0) for i in range(24)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_keeps_rows_and_columns_apart(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert {tuple(r) for r in kept.select("score", "n_lines", "row").distinct().collect()} == {(0.5, 9, 4)}, name
        assert 0 < kept.count() <= before
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() > 0 and pieces.where("offset + length > 4096").isEmpty()
    sequences = packing.training_sequences(pieces)
    tokens = pieces.agg(F.sum("length")).first()[0]
    assert tuple(sequences.agg(F.sum("length"), F.sum(F.length("ids"))).first()) == (tokens, 2 * tokens)
    whole = {r.sequence_id: bytes(r.ids) for r in sequences.collect()}
    for r in pieces.collect():
        ids = whole[r.sequence_id][2 * r.offset:2 * (r.offset + r.length)]
        assert ids == bytes(r.ids) and crc32(np.frombuffer(ids, "<u2").astype("<u4").tobytes()) == r.ids_crc32
