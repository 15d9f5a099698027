"""Near-duplicate documents by SimHash, compared in bit slices.

Every document gets a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in at most ``radius`` bits are linked, and linked
documents form groups.

Equal fingerprints are merged first, so copies cost one comparison.  The 64
bits are cut into bands; two fingerprints within the radius agree on all
but ``radius`` of them, so each pair meets in a block of fingerprints that
share the remaining bands.  The number of bands follows the number of
fingerprints and keeps blocks small.  A block that is still large is cut
into parts, and every two parts meet in a task of their own.

A task stores its block as bit planes: word ``w`` of plane ``b`` holds bit
``b`` of 64 fingerprints.  One XOR per plane then tells where a fingerprint
differs from 64 others, and carry-save counters add up these bits for all of
them at once.  The counters start so high that the radius plus one makes
them overflow; once every counter of the block has overflowed, the remaining
planes are skipped.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import saved

#: Fingerprints that one block should hold on average, and at most.
BLOCK_MEAN, BLOCK_MOST = 1_000, 4_000


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included.

    A-Z are lower-cased and words split at ASCII white space.  A text shorter
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends, digest = ends[min(shingle_words, len(words)) - 1:].tolist(), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 4, text_column: str = "text") -> DataFrame:
    """``docs`` with the bigint column ``fingerprint``; null texts count as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text or "", shingle_words) for text in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash.asNondeterministic()(F.col(text_column)))


def far_apart(planes: np.ndarray, asked: np.ndarray, varying: np.ndarray, radius: int, beyond: np.ndarray) -> int:
    """Mark in ``beyond`` what differs from each asked fingerprint in more than ``radius`` bits; returns the planes read.

    ``asked`` has a row for each plane, with all bits set or none.  Reading
    ends once everything is marked, so what need not be compared is best
    marked beforehand.
    """
    full, width = np.uint64(0xFFFFFFFFFFFFFFFF), int(radius).bit_length()
    start = (1 << width) - 1 - radius
    counters = [np.full(beyond.shape, full if start >> b & 1 else 0, np.uint64) for b in range(width)]
    for seen, b in enumerate(varying):
        if seen > radius and seen % 4 == 0 and (beyond == full).all():
            return seen
        carry = planes[b][None, :] ^ asked[b][:, None]
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
    return len(varying)


def block_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a block, the first index of its group within the block."""
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    lanes = np.zeros((64, -(-n // 64) * 64), np.uint8)
    lanes[:, :n] = bits
    planes = np.packbits(lanes, axis=1, bitorder="little").view(np.uint64)
    varying = np.flatnonzero(bits.min(axis=1) != bits.max(axis=1))
    lane, group = np.arange(lanes.shape[1]), np.arange(n)
    for first in range(0, n, 64):
        own = np.arange(first, min(first + 64, n))
        # Each pair is compared once, from its first member, so only later lanes are open.
        beyond = np.packbits((lane <= own[:, None]) | (lane >= n), axis=1, bitorder="little").view(np.uint64)
        far_apart(planes[:, first // 64:], bits[:, own].astype(np.uint64) * np.uint64(0xFFFFFFFFFFFFFFFF), varying, radius, beyond[:, first // 64:])
        near = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little")[:, :n]
        for row in np.flatnonzero(near.any(axis=1)):
            joined = np.unique(np.append(group[near[row].view(bool)], group[first + row]))
            if len(joined) > 1:
                group[np.isin(group, joined[1:])] = joined[0]
    return group


def _links(nodes: DataFrame, radius: int, bands: int, most: int) -> DataFrame:
    """``child`` and ``parent`` (the smaller) of nodes in one group of some block."""
    edge = [64 * i // bands for i in range(bands + 1)]
    spans = [((1 << edge[i + 1]) - (1 << edge[i])) for i in range(bands)]
    masks = [sum(kept) for kept in combinations(spans, bands - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = nodes.select("node", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("cut"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(signed)])).alias("b")).select("node", "fingerprint", "b.cut", "b.key")
    crowded = (keyed.groupBy("cut", "key").agg(F.count("*").alias("n")).where(F.col("n") > most)
               .select("cut", "key", F.ceil(F.col("n") / most).cast("int").alias("parts")))
    parts = F.coalesce(F.col("parts"), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    blocks = (keyed.join(crowded, ["cut", "key"], "left").withColumn("parts", parts).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy("cut", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
              .where(F.size("members") > 1).select("members"))
    id_type = dict(nodes.dtypes)["node"]

    def compare(batches):
        for batch in batches:
            children, parents = [], []
            for row in range(batch.num_rows):
                members = batch.column(0)[row].values
                ids, prints = members.field(0), members.field(1).to_numpy(zero_copy_only=False).astype(np.int64)
                order = pa.compute.sort_indices(ids).to_numpy()
                group = block_groups(prints[order], radius)
                moved = np.flatnonzero(group != np.arange(len(group)))
                if len(moved):
                    children.append(ids.take(pa.array(order[moved])))
                    parents.append(ids.take(pa.array(order[group[moved]])))
            if children:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(children), pa.concat_arrays(parents)], ["child", "parent"])

    return blocks.mapInArrow(compare, f"child {id_type}, parent {id_type}").distinct()


def smallest_linked(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of links.

    ``links`` has distinct pairs of ``child`` and a smaller ``parent``.  While
    a child has several parents, it keeps the smallest, to which its other
    parents are linked instead; links only ever move to smaller children, so
    this ends.  Then every node has one parent, and parents are replaced by
    their own parents until nothing changes.  Nodes without links are absent.
    """
    links = saved(links, "links")
    while True:
        lowest = saved(links.groupBy("child").agg(F.min("parent").alias("root")), "lowest")
        if links.count() == lowest.count():
            break
        both = links.join(lowest, "child").select(F.explode(F.array(
            F.struct(F.col("child"), F.col("root").alias("parent")),
            F.struct(F.col("parent").alias("child"), F.col("root").alias("parent")))).alias("l"))
        links = saved(both.select("l.*").where("child != parent").distinct(), "links")
    while True:
        above = links.select(F.col("child").alias("parent"), F.col("parent").alias("upper"))
        raised = saved(links.join(above, "parent", "left").select(
            "child", F.coalesce("upper", "parent").alias("parent"), F.col("upper").isNotNull().alias("moved")), "links")
        links = raised.select("child", "parent")
        if raised.where("moved").isEmpty():
            return links.select(F.col("child").alias("node"), F.col("parent").alias("root"))


def linked_fingerprints(prints: DataFrame, radius: int = 4, block_mean: int = BLOCK_MEAN, block_most: int = BLOCK_MOST) -> DataFrame:
    """``fingerprint`` and ``root`` of the distinct fingerprints in ``prints``; linked ones have the same root."""
    distinct = saved(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    count, bands = distinct.count(), radius + 1
    while count > block_mean * 2 ** (64 * (bands - radius) // bands) and bands < radius + 4:
        bands += 1
    nodes = distinct.select(F.col("fingerprint").alias("node"), "fingerprint")
    roots = smallest_linked(_links(nodes, radius, bands, block_most))
    return nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_column: str = "doc_id",
                          text_column: str = "text", block_mean: int = BLOCK_MEAN, block_most: int = BLOCK_MOST) -> DataFrame:
    """``id_column``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most ``radius`` bits, the document itself included.  Equal
    texts, repeated rows and texts without words are linked like any other.
    Rows are linked by their fingerprints alone, so ids may be null or
    repeated: a null id stays null and never names a group, and a group
    without any id has a null ``component_id``.  Other columns are not read.
    """
    prints = saved(with_fingerprint(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
                                    shingle_words, "text").select("id", "fingerprint"), "fingerprints")
    lowest = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    rooted = saved(linked_fingerprints(prints, radius, block_mean, block_most).join(lowest, "fingerprint"), "roots")
    names = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint", "left")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of every near-duplicate group of ``docs``: the one with the smallest id; columns unchanged.

    Among rows that repeat this id, and in a group without any id, the first
    one read stays.
    """
    # Saved with their numbers, so that a number means the same row whenever it is read.
    rows = saved(with_fingerprint(docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_column).alias("text")),
                                  shingle_words, "text")
                 .select("doc", "fingerprint", F.monotonically_increasing_id().alias("row")), "numbered")
    # Structs compare field by field, so rows with an id come before those without.
    first = F.min(F.struct(F.col(f"doc.`{id_column}`").isNull().alias("no_id"), F.col(f"doc.`{id_column}`").alias("id"), "row"))
    best = rows.groupBy("fingerprint").agg(first.alias("first"))
    kept = (linked_fingerprints(rows, radius).join(best, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.row").alias("row")))
    return rows.join(kept, "row", "left_semi").select("doc.*")
