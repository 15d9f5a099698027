"""Finding benchmark items in documents by a prefix-filtered set join.

An item leaks into a document where a window of ``window`` consecutive item
words (or all of a shorter item) occurs in it.  A window is a set of word
shingles, and a document that contains the window contains each of them, so
it is enough to look for one.  The join therefore uses the rarest shingle of
every window: counted over all documents, it has the fewest places to check.
A place is kept only if the whole window fits between the start and the end
of the document there, and if every shingle of the window then matches word
for word.

Document shingles that no window has are sorted out first, by a bit table of
fixed size that is built from the windows, so the rows that are joined grow
with the overlap and not with the corpus.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import saved

#: Words in a shingle, and 64-bit entries in the bit table.
SHINGLE, TABLE = 3, 1 << 14


def words(text: Column) -> Column:
    """The runs of digits, letters and non-ASCII characters of a text, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _windows(items: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Distinct windows: ``window`` (their shingles in order), ``n`` (words), ``digests`` and ``items``."""
    split = items.select(F.col(id_column).cast("string").alias("item"), words(F.col(text_column)).alias("w")).where(F.size("w") > 0)
    cut = split.select("item", F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0))), lambda i: F.slice("w", i + 1, window))).alias("w"))
    size = F.least(F.size("w"), F.lit(SHINGLE))
    starts = F.sequence(F.lit(0), F.size("w") - size)
    return (cut.groupBy("w").agg(F.collect_set("item").alias("items"))
            .select("items", F.size("w").alias("n"), size.alias("size"),
                    F.transform(starts, lambda i: F.array_join(F.slice("w", i + 1, size), " ")).alias("window"),
                    F.transform(starts, lambda i: F.xxhash64(*[
                        F.when(size > k, F.get("w", i + k)) for k in range(SHINGLE)])).alias("digests")))


def _bit_table(windows: DataFrame) -> Column:
    """An array of ``TABLE`` integers in which the bit of every window shingle is set."""
    digest = windows.select(F.explode("digests").alias("d"))
    entries = (digest.groupBy(F.pmod(F.shiftrightunsigned("d", 6), F.lit(TABLE)).alias("at"))
               .agg(F.bit_or(F.expr("shiftleft(1L, cast(d & 63 as int))")).alias("bits")))
    every = windows.sparkSession.range(TABLE).join(entries, F.col("id") == F.col("at"), "left")
    return every.agg(F.transform(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("b")))),
                                 lambda e: e["b"]).alias("bits")).scalar()


def _digests(size: int) -> Column:
    """The hash of the ``size`` words from each word of ``w`` on; those at its end are of fewer."""
    return F.transform("w", lambda w, i: F.xxhash64(w, *[F.get("w", i + k) for k in range(1, size)]))


def _listed(size: int) -> Column:
    """Size, position and words of the shingles of ``w`` whose bit is set in ``bits``."""

    def is_set(i: Column) -> Column:
        digest = F.get(f"h{size}", i)
        entry = F.get("bits", F.pmod(F.shiftrightunsigned(digest, 6), F.lit(TABLE)).cast("int"))
        return F.getbit(entry, digest.bitwiseAND(F.lit(63)).cast("int")) == 1

    starts = F.filter(F.sequence(F.lit(0), F.size("w") - size), is_set)
    return F.when(F.size("w") >= size, F.transform(starts, lambda i: F.struct(
        F.lit(size).alias("size"), i.alias("at"), F.array_join(F.slice("w", i + 1, size), " ").alias("shingle"))))


def _hits(docs: DataFrame, items: DataFrame, window: int, text_column: str, item_id: str, item_text: str) -> tuple[DataFrame, DataFrame]:
    """The saved documents (``doc``, ``row``, ``n_words``), and for each ``row`` with windows ``n_hit`` and ``items``."""
    windows = saved(_windows(items, window, item_id, item_text).withColumn("id", F.monotonically_increasing_id()), "windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    split = (docs.select("doc", words(F.col(text_column)).alias("w")).withColumn("bits", _bit_table(windows)))
    for size in sizes:
        split = split.withColumn(f"h{size}", _digests(size))
    matches = [_listed(size) for size in sizes]
    none = F.array().cast("array<struct<size:int,at:int,shingle:string>>")
    matches = F.concat(none, *[F.coalesce(m, none) for m in matches])
    texts = saved(split.select("doc", F.monotonically_increasing_id().alias("row"), F.size("w").alias("n_words"),
                               matches.alias("found")), "shingles")

    places = texts.select("row", "n_words", F.inline("found"))
    counts = places.groupBy("size", "shingle").agg(F.count("*").alias("seen"))
    rarest = (windows.select("id", "n", "size", F.size("window").alias("parts"), F.posexplode("window").alias("ahead", "shingle"))
              .join(counts, ["size", "shingle"])
              .groupBy("id", "n", "size", "parts")
              .agg(F.count("*").alias("known"), F.min(F.struct("seen", "ahead", "shingle")).alias("first"))
              .where("known = parts").select("id", "n", "size", "first.ahead", "first.shingle"))
    fitting = (places.join(rarest, ["size", "shingle"]).withColumn("start", F.col("at") - F.col("ahead"))
               .where((F.col("start") >= 0) & (F.col("start") + F.col("n") <= F.col("n_words")))
               .select("row", "start", "id"))
    # Every shingle of the window is looked up at its own place, so a match costs the same in texts of any length.
    wanted = (fitting.join(windows.select("id", "n", "size", "window"), "id")
              .select("row", "start", "id", "n", "size", F.size("window").alias("parts"), F.posexplode("window").alias("ahead", "shingle"))
              .withColumn("at", F.col("start") + F.col("ahead")))
    confirmed = (wanted.join(places.select("row", "size", "at", "shingle"), ["row", "size", "at", "shingle"])
                 .groupBy("row", "start", "id", "n", "parts").count().where("count = parts"))
    # Windows in order, each counted from where the one before ended.
    covered = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda so_far, s: F.struct(
        F.greatest(so_far["end"], s["start"] + s["n"]).alias("end"),
        (so_far["n"] + F.greatest(s["start"] + s["n"] - F.greatest(s["start"], so_far["end"]), F.lit(0))).alias("n")))["n"]
    spans = confirmed.groupBy("row").agg(F.collect_set(F.struct("start", "n")).alias("spans")).select("row", covered.alias("n_hit"))
    found = (confirmed.select("row", "id").distinct().join(windows.select("id", "items"), "id")
             .groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return texts.select("doc", "row", "n_words"), spans.join(found, "row")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id",
                  text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each document shares with the benchmark, one row per document.

    Returns the id column, ``n_words``, ``n_hit`` (words inside an occurrence
    of a window), ``items`` (ids of the items that occur, as sorted strings)
    and ``contaminated``.  A null text has no words, and an item without words
    never occurs.  Items with a null id mark words but are not listed.
    Repeated documents and null ids get a row each; other columns are not read.
    """
    texts, hits = _hits(docs.select(F.col(id_column).alias("doc"), text_column), items, window, text_column, item_id, item_text)
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0))
    return (texts.join(hits, "row", "left")
            .select(F.col("doc").alias(id_column), F.col("n_words").cast("bigint").alias("n_words"), n_hit.cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated")))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs; columns unchanged.

    Each row is judged by its own text, whatever its id.
    """
    rows, hits = _hits(docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_column)), items, window, text_column, "item_id", "text")
    return rows.join(hits, "row", "left_anti").select("doc.*")
