"""Document quality from hashed word n-grams and logistic regression.

A document becomes a sparse vector: the share of each word, word pair,
word shape and shape pair among its n-grams, hashed to a fixed number of
slots.  Shapes keep what distinguishes running text from debris whatever
the vocabulary: letters become ``a`` or ``A``, digits ``0`` and symbols
``#``.  The weights are learned with follow-the-regularised-leader
updates (McMahan et al., "Ad Click Prediction", KDD 2013), whose L1 term
leaves most slots at zero, and a score is one sparse dot product.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import fitted, labelled_sample

SLOT_BITS = 18
#: Shares are multiplied by this, so that a trait of a tenth of the text moves the score.
SCALE = 10.0


def _shape_table() -> bytes:
    table = bytearray(range(256))
    for byte in range(33, 256):
        char = chr(byte)
        if byte >= 128 or char.islower():
            table[byte] = ord("a")
        elif char.isupper():
            table[byte] = ord("A")
        elif char.isdigit():
            table[byte] = ord("0")
        elif char not in ".,;:!?'\"()-":
            table[byte] = ord("#")
    return bytes(table)


_SHAPES = _shape_table()


def slots(text: str) -> np.ndarray:
    """The slot of every n-gram occurrence of a text; empty for a text without words."""
    raw = text.encode("utf-8", "replace")
    words = raw.lower().split()
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    word = np.fromiter(map(crc32, words), np.uint64, n)
    shape = np.fromiter(map(crc32, raw.translate(_SHAPES).split()), np.uint64, n)
    again = (word[1:] == word[:-1]).astype(np.uint64)
    grams = [word, word[1:] * np.uint64(3) + word[:-1], shape + np.uint64(1 << 40),
             shape[1:] * np.uint64(5) + shape[:-1], again + np.uint64(1 << 41)]
    mixed = np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def learn(texts: list[str], labels: list[int], passes: int = 3, alpha: float = 0.2,
          beta: float = 1.0, l1: float = 0.05, l2: float = 0.5) -> bytes:
    """Weights as float32 bytes, the last one the bias; without rows all weights are zero."""
    z, n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)
    vectors = []
    for text in texts:
        slot, count = np.unique(slots(text), return_counts=True)
        vectors.append((np.append(slot, 1 << SLOT_BITS), np.append(count * (SCALE / max(count.sum(), 1)), 1.0)))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(vectors)):
            at, x = vectors[i]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    return weights(slice(None)).astype(np.float32).tobytes()


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 8_000) -> bytes:
    """Learn weights from at most ``max_rows`` rows of ``labels`` (``doc_id`` and ``label``)."""
    return fitted(labelled_sample(docs, labels, label, max_rows), learn)


def with_quality_score(docs: DataFrame, weights: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for better text.

    All columns and rows stay; an existing ``score`` column is replaced.  A
    null or empty text has no n-grams and gets the bias alone.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = np.frombuffer(weights, np.float32).astype(np.float64)
        sums = np.empty(len(texts))
        for i, text in enumerate(texts):
            at = slots(text or "")
            sums[i] = w[at].sum() * SCALE / max(len(at), 1)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + w[-1], -30, 30))))

    return docs.withColumn("score", score.asNondeterministic()(F.col(text_column)))
