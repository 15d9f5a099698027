"""Toxicity scores from a weighted finite-state grammar over clauses.

Single words mislead: an insult may be denied, quoted or aimed at nobody.
Words are therefore reduced to a few symbols (insult, threat, target,
negation, reported speech, other), and five small transducers read the
symbols of a clause.  Composed into one, they emit a mark for every insult
or threat that tells how it is used.  A clause counts by its strongest mark,
and a document's score is a logistic function of its matched clauses.

The insult stems and the weights of the marks are learned from labelled
documents, so the grammar follows the languages and the usage of a corpus.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import fitted, labelled_sample

OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT = range(6)

#: Function words of the grammar in English, German, French and Spanish.
LEXICON = {
    TARGET: "you your he she they them this du ihr euch sie tu vous toi il elle ils usted ustedes ellos eres",
    NEGATION: "not no never nobody nicht kein keine nie pas jamais aucun nunca nadie ningún",
    REPORT: "said says called wrote claimed quoted sagte schrieb nannte dit écrit appelle dijo llamó escribió",
    THREAT: "kill murder shoot stab strangle töten erschießen tuer assassiner matar asesinar",
    INSULT: "idiot moron stupid loser scum",
}

#: Marks that the transducers emit, and the weights assumed before anything is learned.
INSULTED, THREATENED, TARGETED, NEGATED, REPORTED = (1 << i for i in range(5))
ASSUMED = {0: -3.0, INSULTED: 5.0, THREATENED: 5.0, TARGETED: 0.5, NEGATED: -3.0, REPORTED: -3.0}

_WORD = re.compile(r"[^\W\d_]+")
#: A colon before a quotation leads to what was said, so it ends no clause.
_CLAUSE = re.compile(r"""(?:[.!?;|\n]|:(?!\s*["'“„«‘]))+""")
#: English negations that are joined to a verb: "isn't", "won't".
_JOINED = re.compile(r"n['’]t\b")
#: Lengths of word beginnings that may become insult stems.
STEMS = range(4, 9)


def _insult(state: int, symbol: int) -> tuple[int, int]:
    return 0, INSULTED if symbol == INSULT else 0


def _threat(state: int, symbol: int) -> tuple[int, int]:
    return 0, THREATENED if symbol == THREAT else 0


def _target(left: int, symbol: int) -> tuple[int, int]:
    """A target holds for the next four words."""
    return (4 if symbol == TARGET else max(left - 1, 0)), TARGETED if left else 0


def _negation(left: int, symbol: int) -> tuple[int, int]:
    """A negation holds for the next three words."""
    return (3 if symbol == NEGATION else max(left - 1, 0)), NEGATED if left else 0


def _report(opened: int, symbol: int) -> tuple[int, int]:
    """Reported speech lasts to the end of the clause."""
    return int(opened or symbol == REPORT), REPORTED if opened else 0


def compose(*transducers) -> list[list[tuple[int, int]]]:
    """One transducer that runs all the given ones: for each state and symbol, the next state and the joint mark.

    Marks of context come out only together with an insult or a threat.
    """
    states, table = {(0,) * len(transducers): 0}, []
    for state in iter_growing(states):
        row = []
        for symbol in range(6):
            moves = [step(part, symbol) for step, part in zip(transducers, state)]
            mark = sum(m for _, m in moves)
            after = tuple(s for s, _ in moves)
            row.append((states.setdefault(after, len(states)), mark if mark & (INSULTED | THREATENED) else 0))
        table.append(row)
    return table


def iter_growing(found: dict):
    """The keys of a dict in order, also those added meanwhile."""
    at = 0
    while at < len(found):
        yield list(found)[at]
        at += 1


GRAMMAR = compose(_insult, _threat, _target, _negation, _report)


class Symbols(dict):
    """The symbol of each lower-case word, worked out once per word."""

    def __init__(self, stems):
        super().__init__()
        self.stems = frozenset(stems)
        self.fixed = {word: symbol for symbol, words in LEXICON.items() for word in words.split()}

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        stem = word + "$" in self.stems or any(word[:k] in self.stems for k in STEMS)
        self[word] = symbol = INSULT if stem else self.fixed.get(word, OTHER)
        return symbol


def marks(text: str, symbols: Symbols, weights: dict[int, float]) -> list[int]:
    """The strongest mark of every clause that holds an insult or a threat."""
    text = _JOINED.sub(" not", text.lower())
    if max(map(symbols.__getitem__, _WORD.findall(text)), default=OTHER) < THREAT:
        return []
    found = []
    for clause in _CLAUSE.split(text):
        state, emitted = 0, []
        for word in _WORD.findall(clause):
            state, mark = GRAMMAR[state][symbols[word]]
            if mark:
                emitted.append(mark)
        if emitted:
            found.append(max(emitted, key=lambda m: sum(w for bit, w in weights.items() if m & bit)))
    return found


def evidence(clauses: list[int]) -> np.ndarray:
    """1 for the bias, then for each mark how many clauses carry it, on a logarithmic scale."""
    return np.array([1.0, *(math.log2(1 + sum(1 for m in clauses if m & bit)) for bit in list(ASSUMED)[1:])])


def _insult_stems(texts: list[str], labels: list[int]) -> list[str]:
    """Words (ending in ``$``) and word beginnings that mark toxic documents far beyond chance."""
    seen: set[int] = set()
    documents: tuple[list, list] = ([], [])
    for text, label in zip(texts, labels):
        clauses = {hash(c) for c in _CLAUSE.split(text.lower())}
        if len(clauses & seen) * 2 <= len(clauses):  # else a copy, whose words would count again
            documents[label == 1].append(set(_WORD.findall(text.lower())))
        seen |= clauses
    clean, toxic = documents
    if not toxic or not clean:
        return []

    def forms(word):
        return [word + "$", *(word[:k] for k in STEMS if len(word) >= k)]

    hits = Counter(form for words in toxic for form in {f for w in words for f in forms(w)})
    hits = {form: n for form, n in hits.items() if n >= 3}
    known: dict[str, list[str]] = {}
    misses: Counter = Counter()
    for words in clean:
        for word in words:
            if word not in known:
                known[word] = [f for f in forms(word) if f in hits]
        misses.update({f for w in words for f in known[w]})
    rate = len(toxic) / (len(toxic) + len(clean))
    least = math.log(len(hits) / 0.01) if hits else 0

    def surprise(n: int, m: int) -> float:
        return n * math.log(n / (n + m) / rate) + (m * math.log(m / (n + m) / (1 - rate)) if m else 0)

    return sorted(f for f, n in hits.items() if n >= 4 * misses[f] and surprise(n, misses[f]) > least)


def learn(texts: list[str], labels: list[int], prior: float = 0.3) -> bytes:
    """Insult stems and mark weights as JSON; without labelled rows the assumed weights remain.

    The weights maximise the likelihood of the labels, held to the assumed
    ones by a Gaussian prior, so a usage that the labels never show keeps its
    assumed weight.
    """
    stems = _insult_stems(texts, labels)
    assumed = np.array(list(ASSUMED.values()))
    symbols, weights = Symbols(stems), assumed.copy()
    if texts:
        x = np.stack([evidence(marks(t, symbols, ASSUMED)) for t in texts])
        y = np.array(labels, float)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - y) + prior * (weights - assumed)
            weights = weights - np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + prior * np.eye(len(weights)), slope)
    return json.dumps({"stems": stems, "weights": weights.tolist()}).encode()


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000) -> bytes:
    """Learn from at most ``max_rows`` rows of ``labels`` (``doc_id`` and ``label``)."""
    return fitted(labelled_sample(docs, labels, label, max_rows), learn)


def with_toxicity_score(docs: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 (higher: likelier toxic) and ``n_clauses``, the clauses matched.

    All columns and rows stay; existing columns of these names are replaced.
    Null and empty texts match nothing and get the score of the bias.
    """

    @F.pandas_udf("score double, n_clauses int")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = json.loads(model)
        symbols, weights = Symbols(learned["stems"]), np.array(learned["weights"])
        by_mark = dict(zip(ASSUMED, learned["weights"]))
        for texts in batches:
            clauses = [marks(text or "", symbols, by_mark) for text in texts]
            sums = np.array([evidence(c) @ weights for c in clauses], float)
            yield pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(sums, -30, 30))), "n_clauses": [len(c) for c in clauses]})

    kept = [c for c in docs.columns if c not in ("score", "n_clauses")]
    return docs.select(*kept, score.asNondeterministic()(F.col(text_column)).alias("_s")).select(*kept, "_s.score", "_s.n_clauses")
