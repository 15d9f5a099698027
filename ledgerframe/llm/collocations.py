"""Mining collocations from a weighted de Bruijn graph of word phrases.

A text is cut into pieces at punctuation and line ends.  In the graph, a
phrase of four words is an edge from its first three words to its last
three, and its weight is how often it occurs.  Only the longest phrase at
each word is counted: four words, or fewer where a piece ends.  All shorter
phrases follow from it: what leaves a node, and the pieces that end there,
add up to the count of the node, and so on down to single words.

A phrase is only as frequent as its rarest pair of words, so pieces also end
at pairs that are too rare to be in any result.  They are found beforehand
by counting digests: each group of documents sends the digests of its words
and pairs, and gets back those that are frequent in the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.common import saved

#: Most words of a phrase, text bytes that one task holds, and the least number of groups.
LONGEST, SHARE, GROUPS = 4, 1 << 24, 64

#: In lower-cased bytes, every break becomes a comma and every tab a space.
_MARKS = bytes.maketrans(b".;:!?\n\x0b\x0c\r\t", b",,,,,,,,, ")


class _Numbers(dict):
    """Numbers words as they come; a comma is -1."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


def _coded(table: pa.Table):
    """For each language of a group: its words, and all texts as one row of word numbers, -1 between pieces."""
    langs, texts = table.column("lang").to_pylist(), table.column("text").cast(pa.binary())
    for lang in sorted(set(langs)):
        numbers, codes = _Numbers({b",": -1}), []
        for at in (i for i, other in enumerate(langs) if other == lang):
            tokens = (texts[at].as_py() or b"").lower().translate(_MARKS).replace(b",", b" , ").split()
            codes.append(np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens)))
            codes.append(np.array([-1], np.int32))
        yield lang, list(numbers)[1:], np.concatenate([*codes, np.full(LONGEST, -1, np.int32)])


def _digests(lang: str, words: list[bytes], codes: np.ndarray):
    """Digests of the words, of the distinct pairs, and for each place the number of its pair (-1: none)."""
    head = f"{lang} ".encode()
    single = np.fromiter((xxhash.xxh64_intdigest(head + word) for word in words), np.uint64, len(words))
    at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    pairs, number = np.unique(codes[at].astype(np.int64) << 32 | codes[at + 1], return_inverse=True)
    double = single[pairs >> 32] * np.uint64(0x9E3779B97F4A7C15) + single[pairs & 0xFFFFFFFF] * np.uint64(0xC2B2AE3D27D4EB4F)
    place = np.full(len(codes), -1, np.int64)
    place[at] = number
    return single, double ^ double >> np.uint64(32), place


def _frequent_digests(grouped: DataFrame, groups: int, min_count: int) -> DataFrame:
    """``part`` (a group of documents) and ``digests``: those of its words and pairs that are frequent in all texts."""

    def send(table: pa.Table) -> pa.Table:
        found, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
        for lang, words, codes in _coded(table):
            single, double, place = _digests(lang, words, codes)
            found += [single, double]
            seen += [np.bincount(codes[codes >= 0], minlength=len(single)), np.bincount(place[place >= 0], minlength=len(double))]
        found, seen = np.concatenate(found), np.concatenate(seen).astype(np.uint32)
        order = np.lexsort((found, found % np.uint64(groups)))
        found, seen = found[order], seen[order]
        cuts = np.searchsorted(found % np.uint64(groups), np.arange(groups + 1))
        spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"at": pa.array(range(groups), pa.int32()), "part": pa.array([table.column("part")[0].as_py()] * groups, pa.int32()),
                         "digests": pa.array([found[s].tobytes() for s in spans], pa.binary()),
                         "counts": pa.array([seen[s].tobytes() for s in spans], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        digests = [np.frombuffer(d.as_buffer(), np.uint64) for d in table.column("digests")]
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in table.column("counts")])
        distinct, number = np.unique(np.concatenate(digests), return_inverse=True)
        frequent = distinct[np.bincount(number, counts, len(distinct)) >= min_count]
        return pa.table({"part": table.column("part"), "digests": pa.array(
            [np.intersect1d(d, frequent, assume_unique=False).tobytes() for d in digests], pa.binary())})

    sent = grouped.groupBy("part").applyInArrow(send, "at int, part int, digests binary, counts binary")
    return sent.groupBy("at").applyInArrow(answer, "part int, digests binary")


def longest_phrases(docs: DataFrame, min_count: int = 30, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """``lang``, ``phrase`` and ``n``: the edges of the graph and the piece ends, with their weights.

    The empty phrase counts all words of a language.
    """
    docs = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.struct(*docs.columns).alias("row"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(GROUPS, -(-size // SHARE))
    grouped = docs.select(F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("part"), "lang", "text")

    def count(texts: pa.Table, known: pa.Table) -> pa.Table:
        frequent = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(d.as_buffer(), np.uint64) for d in known.column("digests"))]))
        tables = []
        for lang, words, codes in _coded(texts):
            single, double, place = _digests(lang, words, codes)
            linked = np.append(np.isin(double, frequent), False)[place]
            second, third = linked[:-2] & linked[1:-1], linked[:-3] & linked[1:-2] & linked[2:-1]
            last = len(codes) - LONGEST
            columns = [codes[:last], np.where(linked[:last], codes[1:last + 1], -1), np.where(second[:last], codes[2:last + 2], -1),
                       np.where(third[:last], codes[3:last + 3], -1)]
            starts = (columns[0] >= 0) & np.append(np.isin(single, frequent), False)[columns[0]]
            edges = pa.table([c[starts] for c in columns], names=list("abcd")).group_by(list("abcd")).aggregate([([], "count_all")])
            # A missing word is -1 and takes the empty string at the end.
            first, later = pa.array([*words, b""], pa.binary()), pa.array([*(b" " + word for word in words), b""], pa.binary())
            parts = [names.take(pa.array(edges.column(c).to_numpy() % len(names))) for names, c in zip((first, later, later, later), "abcd")]
            phrases = pa.chunked_array([pc.binary_join_element_wise(*parts, b"").cast(pa.string()), pa.array([""])])
            counts = np.append(edges.column("count_all").to_numpy(), (codes >= 0).sum())
            tables.append(pa.table({"lang": pa.array([lang] * len(counts), pa.string()), "phrase": phrases, "n": pa.array(counts, pa.int64())}))
        return pa.concat_tables(tables)

    known = _frequent_digests(grouped, groups, min_count)
    return (grouped.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(count, "lang string, phrase string, n bigint")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def phrase_counts(longest: DataFrame, min_count: int = 30) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all frequent phrases, derived from the longest ones."""
    flow, found = longest.where("phrase != ''"), None
    for words in range(LONGEST, 0, -1):
        if words < LONGEST:
            flow = flow.groupBy("lang", F.substring_index("phrase", " ", words).alias("phrase")).agg(F.sum("n").alias("n"))
        flow = saved(flow, "flow")
        level = flow.where((F.size(F.split("phrase", " ")) == words) & (F.col("n") >= min_count)).withColumn("words", F.lit(words))
        found = level if found is None else found.unionByName(level)
    return found.select("lang", "phrase", "words", "n")


def collocations(docs: DataFrame, min_count: int = 30, contained: int = 80, top: int = 2000,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words whose words belong together most, for each language.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and
    ``r`` times; its ``score`` is 2,000,000 a / (l + r), rounded down, at its
    weakest cut.  Phrases inside a longer one that makes up ``contained``
    percent of their occurrences or more are left out.  ``n`` counts all words
    of the language.  A null language is ``und``, a null text is empty, and
    other columns only help to deal out the rows.
    """
    longest = saved(longest_phrases(docs, min_count, lang_column, text_column), "longest-phrases")
    counts = saved(phrase_counts(longest, min_count), "phrase-counts")
    # Of all longer phrases around a phrase, one with a single word more is the most frequent.
    around = (counts.where("words > 2").select("lang", F.col("n").alias("longer"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    phrases = (counts.where("words > 1").join(around, ["lang", "phrase"], "left")
               .where(F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("n") * contained))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words")
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
    parts = [counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r"))]
    scored = cuts.join(parts[0], ["lang", "first"]).join(parts[1], ["lang", "rest"]).withColumn(
        "score", F.expr("(2000000BD * a) div (cast(l as decimal(20, 0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = longest.where("phrase = ''").select("lang", "n")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
