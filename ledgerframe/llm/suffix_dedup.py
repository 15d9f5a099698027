"""Removing passages that already occurred, by a logarithmic family of suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or further ahead in the same one.
A suffix therefore only counts by its first ``length`` bytes, and a suffix
array holds their digests in order, each with its place.

Suffixes are first handled in blocks.  The smallest gram within the
``length`` bytes of a suffix is its anchor; neighbouring suffixes with the
same anchor form a block, and equal strings lie alike in their blocks.  So
a block is decided as one where the same block was seen before, or where no
other block continues its anchor alike.  Only the suffixes of the blocks
between, at the edges of repeated passages, are listed one by one.

Every batch of documents becomes one sorted array per part of the anchors.
For each part, a task takes these arrays one after another: a new array is
scanned against the levels of the family, what they know keeps its earliest
place, the rest becomes a level of its own, and levels of about equal size
are merged.  A passage that stands in a third of all documents costs an
entry per batch.  What remains are the places where a suffix occurs first;
every other suffix of a document is a repeat.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import saved

#: Bytes of an anchor; bytes handled at once; text bytes in one array; text bytes that one task holds; least number of parts.
GRAM, STEP, BATCH, SHARE, PARTS = 32, (1 << 19) - 1024, 1 << 23, 1 << 25, 64

#: A block or suffix: digests of all of it and of what follows and precedes its anchor, its document and start, its suffixes, and bytes before the anchor.
ENTRY = np.dtype([("key", "u8"), ("after", "u4"), ("before", "u4"), ("id", "i8"), ("print", "u4"), ("start", "u4"), ("n", "u2"), ("lead", "u2")])
PLACE = np.dtype([("id", "i8"), ("print", "u4"), ("start", "u4"), ("n", "u2"), ("lead", "u2"), ("open", "u1")])
_DIGESTS = ("key", "after", "before")

_FACTOR = 0x9E3779B97F4A7C15 | 1
_LAST_ID = np.iinfo(np.int64).max


def _powers(base: int) -> np.ndarray:
    factors = np.full(STEP + 1024, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Digests:
    """Digests of any span of up to ``STEP`` bytes, from one running sum."""

    codes = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
    up, down = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        mixed ^= mixed >> np.uint64(31)
        return mixed * np.uint64(0xD6E8FEB86659FD93)

    def grams(self, size: int) -> np.ndarray:
        mixed = (self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size]
        mixed ^= mixed >> np.uint64(31)
        return mixed * np.uint64(0xD6E8FEB86659FD93)


def _steps(sizes: np.ndarray, length: int):
    """Runs of whole documents, or steps of one long document: (first, last, offset, bytes)."""
    first = 0
    while first < len(sizes):
        if sizes[first] > STEP:
            for offset in range(0, int(sizes[first]) - length + 1, STEP):
                yield first, first + 1, offset, min(STEP + length - 1, int(sizes[first]) - offset)
            first += 1
            continue
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), STEP, "right")))
        yield first, last, 0, int(sizes[first:last].sum())
        first = last


def _gram(length: int) -> tuple[int, int]:
    """Bytes of an anchor, and the most bytes before it in a suffix that counts by what follows."""
    gram = min(GRAM, length // 2)
    return gram, (length - gram) // 2


def blocks(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All blocks of the documents that ``data`` joins: entries without a document, its number, and the anchors' digests."""
    begins = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    gram, half = _gram(length)
    width, found = length - gram + 1, [(np.zeros(0, ENTRY), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    low = np.uint64((1 << 21) - 1)
    for first, last, offset, size in _steps(sizes, length):
        if size < length:
            continue
        base = begins[first] + offset
        digests = Digests(data[base:base + size])
        grams = digests.grams(gram)
        best, reach = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
        while reach * 2 <= width:
            best, reach = np.minimum(best[:-reach], best[reach:]), reach * 2
        if reach < width:
            best = np.minimum(best[:reach - width], best[width - reach:])
        at = np.arange(size - length + 1)
        doc = np.repeat(np.arange(first, last), np.minimum(sizes[first:last], size))[:len(at)]
        anchor = (best & low).astype(np.int64)
        anchor[at + base + length > begins[doc + 1]] = -1
        edge = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]))
        n = np.diff(np.append(edge, len(at)))
        edge, n = edge[anchor[edge] >= 0], n[anchor[edge] >= 0]
        anchor = anchor[edge]
        entries = np.zeros(len(edge), ENTRY)
        entries["key"], entries["start"] = digests.of(edge, edge + n + length - 1), edge + base - begins[doc[edge]]
        entries["n"], entries["lead"] = n, anchor - edge
        entries["after"] = digests.of(anchor, np.minimum(anchor + length - half, size)) >> 32
        entries["before"] = digests.of(np.maximum(anchor - half - 1, 0), anchor + gram) >> 32
        found.append((entries, doc[edge], grams[anchor]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _suffixes(data: np.ndarray, block: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every suffix of some blocks of one document as entries, and the digests of their anchors."""
    n = block["n"].astype(np.int64)
    starts = np.repeat(block["start"] - np.cumsum(n) + n, n) + np.arange(n.sum())
    anchors = np.repeat(block["start"].astype(np.int64) + block["lead"], n)
    entries, grams = np.zeros(len(starts), ENTRY), np.zeros(len(starts), np.uint64)
    entries["start"], entries["n"] = starts, 1
    for offset in range(0, len(data) - length + 1, STEP):
        here = (starts >= offset) & (starts < offset + STEP)
        if here.any():
            digests, at, anchor = Digests(data[offset:offset + STEP + length - 1]), starts[here] - offset, anchors[here] - offset
            entries["key"][here], grams[here] = digests.of(at, at + length), digests.of(anchor, anchor + _gram(length)[0])
    return entries, grams


def _earlier(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    same_id, same_print = a["id"] == b["id"], a["print"] == b["print"]
    return (a["id"] < b["id"]) | (same_id & ((a["print"] < b["print"]) | (same_print & (a["start"] < b["start"]))))


def add_array(levels: list[np.ndarray], new: np.ndarray) -> None:
    """Scan a new suffix array against the family, then add what no level knows."""
    for level in levels:
        at = np.minimum(np.searchsorted(level["key"], new["key"]), len(level) - 1)
        known = level["key"][at] == new["key"]
        sooner = known.copy()
        sooner[known] = _earlier(new[known], level[at[known]])
        level[at[sooner]] = new[sooner]
        new = new[~known]
    if len(new):
        levels.append(new)
    while len(levels) > 1 and len(levels[-2]) <= 2 * len(levels[-1]):
        both = np.concatenate([levels.pop(), levels.pop()])
        levels.append(both[np.argsort(both["key"], kind="stable")])


def packed(rows: np.ndarray) -> bytes:
    """Rows column by column, places as differences, which Spark's compression makes small."""
    return b"".join((rows[name] if name in _DIGESTS else np.diff(rows[name], prepend=rows[name].dtype.type(0))).tobytes()
                    for name in rows.dtype.names)


def unpacked(data, kind: np.dtype) -> np.ndarray:
    rows, at = np.zeros(len(data) // kind.itemsize, kind), 0
    for name in kind.names:
        column = np.frombuffer(data, kind[name], len(rows), at)
        rows[name] = column if name in _DIGESTS else np.cumsum(column, dtype=kind[name])
        at += column.nbytes
    return rows


def _by_place(rows: np.ndarray) -> np.ndarray:
    return rows[np.lexsort((rows["start"], rows["print"], rows["id"]))]


def _dealt(rows: np.ndarray, part: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each part that has entries: ``part`` and its packed ``entries``."""
    order = np.argsort(part, kind="stable")
    rows, cuts = rows[order], np.searchsorted(part[order], np.arange(parts + 1))
    filled = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(
        [packed(rows[cuts[p]:cuts[p + 1]]) for p in filled], pa.binary())], ["part", "entries"])


def _owner(ids: np.ndarray, prints: np.ndarray, parts: int) -> np.ndarray:
    return (ids % parts + prints.astype(np.int64)) % parts


def _texts(table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a batch's texts, their sizes, ids and checksums."""
    texts = table.column("text").to_pylist()
    ids = table.column("id").fill_null(_LAST_ID).to_numpy(zero_copy_only=False).astype(np.int64)
    return (np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts)), ids,
            np.fromiter(map(zlib.crc32, texts), np.uint32, len(texts)))


def _sides(first: np.ndarray, half: int) -> np.ndarray:
    """Places of first blocks, cut where what follows the anchor no longer counts but what precedes it does.

    A suffix with more than ``half`` bytes before the anchor is open if what
    precedes the anchor is found in other blocks too, any other suffix if what
    follows it is.
    """
    sides = []
    for digest, begin, end in (("before", 0, np.maximum(first["lead"].astype(int) - half, 0)),
                               ("after", np.maximum(first["lead"].astype(int) - half, 0), first["n"].astype(int))):
        _, at, seen = np.unique(first[digest], return_inverse=True, return_counts=True)
        side = np.zeros(len(first), PLACE)
        side["id"], side["print"], side["open"] = first["id"], first["print"], seen[at] > 1
        side["start"], side["lead"] = first["start"] + begin, np.maximum(first["lead"].astype(int) - begin, 0)
        size = np.minimum(end, first["n"]) - begin
        side["n"] = np.maximum(size, 0)
        sides.append(side)
    before, after = sides
    whole = (before["open"] == after["open"]) & (before["n"] > 0)
    before["n"][whole] = first["n"][whole]
    return np.concatenate([before[before["n"] > 0], after[~whole & (after["n"] > 0)]])


def _first_places(arrays: DataFrame, parts: int, half: int | None = None) -> DataFrame:
    """``part`` (of the documents) and ``entries``: the earliest place of every key in ``arrays``.

    The keys are blocks if ``half`` is given, else single suffixes, which are all decided.
    """

    def fold(table: pa.Table) -> pa.Table:
        levels: list[np.ndarray] = []
        for entries in table.column("entries"):
            new = unpacked(entries.as_buffer(), ENTRY)
            add_array(levels, new[np.argsort(new["key"])])
        first = np.concatenate(levels)
        if half is None:
            places = np.zeros(len(first), PLACE)
            for name in ("id", "print", "start", "n"):
                places[name] = first[name]
        else:
            places = _sides(first, half)
        places = _by_place(places)
        return pa.Table.from_batches([_dealt(places, _owner(places["id"], places["print"], parts), parts)])

    return arrays.groupBy("part").applyInArrow(fold, "part int, entries binary")


def _arrays(entries: np.ndarray, anchors: np.ndarray, parts: int) -> pa.RecordBatch:
    """The first place of every key in a batch, dealt out by anchor."""
    order = np.lexsort((entries["start"], entries["print"], entries["id"]))
    first = np.sort(np.unique(entries["key"][order], return_index=True)[1])
    return _dealt(entries[order[first]], (anchors[order[first]] % np.uint64(parts)).astype(np.int64), parts)


def repeated_passages(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's repeated passages and what is left without them.

    Returns the id column, ``n_bytes`` (UTF-8), ``removed`` (the maximal runs
    of repeated bytes, as ``start`` and ``end``, in order) and ``kept`` (the
    other bytes, joined).  ``id_column`` holds whole numbers; documents
    without an id come after all others.  Of rows that share an id, the one
    with the smaller checksum comes first, and rows that also share their text
    are one document and get the same result.  Null texts are empty, texts
    shorter than ``length`` repeat nothing.  Other columns are not read.
    """
    text = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(PARTS, -(-size // SHARE))

    def to_arrays(batches):
        def array(held):
            data, sizes, ids, prints = _texts(pa.Table.from_batches(held))
            entries, doc, anchors = blocks(data, sizes, length)
            entries["id"], entries["print"] = ids[doc], prints[doc]
            return _arrays(entries, anchors, parts)

        held, filled = [], 0
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                held.append(batch.slice(row, 1000))
                filled += held[-1].column("text").nbytes
                if filled >= BATCH:
                    yield array(held)
                    held, filled = [], 0
        if held:
            yield array(held)

    first_blocks = saved(_first_places(docs.mapInArrow(to_arrays, "part int, entries binary"), parts, _gram(length)[1]), "first-blocks")

    crc = F.crc32("text")
    owner = F.pmod(F.pmod(F.coalesce("id", F.lit(_LAST_ID)), F.lit(parts)) + crc, F.lit(parts)).cast("int")
    owned = docs.select(owner.alias("part"), "id", "text")

    def known(table: pa.Table) -> dict:
        """The places in ``table`` by document, in order."""
        places = _by_place(np.concatenate([np.zeros(0, PLACE), *(unpacked(e.as_buffer(), PLACE) for e in table.column("entries"))]))
        new = (places["id"][1:] != places["id"][:-1]) | (places["print"][1:] != places["print"][:-1])
        cuts = np.flatnonzero(np.concatenate([[True], new, [True]])) if len(places) else []
        return {(int(places["id"][a]), int(places["print"][a])): places[a:b] for a, b in zip(cuts[:-1], cuts[1:])}

    def list_suffixes(texts: pa.Table, places: pa.Table) -> pa.Table:
        by_doc, found = known(places), []
        for id_, text in zip(texts.column("id"), texts.column("text")):
            key = (_LAST_ID if id_.as_py() is None else id_.as_py(), zlib.crc32(text.as_buffer()))
            block = by_doc.pop(key, np.zeros(0, PLACE))
            block = block[block["open"] == 1]
            if len(block):
                entries, anchors = _suffixes(np.frombuffer(text.as_buffer(), np.uint8), block, length)
                entries["id"], entries["print"] = key
                found.append((entries, anchors))
        if not found:
            return pa.table({"part": pa.array([], pa.int32()), "entries": pa.array([], pa.binary())})
        return pa.Table.from_batches([_arrays(*(np.concatenate(part) for part in zip(*found)), parts)])

    def remove(texts: pa.Table, places: pa.Table) -> pa.Table:
        by_doc, rows = known(places), []
        for id_, text in zip(texts.column("id"), texts.column("text")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            first = by_doc.get((_LAST_ID if id_.as_py() is None else id_.as_py(), zlib.crc32(text.as_buffer())), np.zeros(0, PLACE))
            first = first[first["open"] == 0]
            repeats = np.ones(max(0, len(data) - length + 1), bool)
            edges = np.zeros(len(repeats) + 1, np.int64)
            np.add.at(edges, first["start"], 1)
            np.add.at(edges, first["start"].astype(np.int64) + first["n"], -1)
            repeats &= np.cumsum(edges[:-1]) == 0
            starts = np.flatnonzero(np.diff(np.concatenate([[0], repeats, [0]]).astype(np.int8)))
            begins, ends = starts[::2], starts[1::2] + length - 1
            apart = np.flatnonzero(begins[1:] > ends[:-1])
            begins = begins[np.concatenate([[0], apart + 1])] if len(begins) else begins
            ends = ends[np.concatenate([apart, [len(ends) - 1]])] if len(ends) else ends
            edge = np.concatenate([[0], np.column_stack([begins, ends]).ravel(), [len(data)]]).astype(int)
            kept = b"".join(data[a:b].tobytes() for a, b in zip(edge[::2], edge[1::2]))
            rows.append((id_.as_py(), len(data), [{"start": int(a), "end": int(b)} for a, b in zip(begins, ends)], kept))
        columns = list(zip(*rows)) or [[], [], [], []]
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), spans, pa.binary()))],
                        names=["id", "n_bytes", "removed", "kept"])

    listed = owned.groupBy("part").cogroup(first_blocks.groupBy("part")).applyInArrow(list_suffixes, "part int, entries binary")
    first = first_blocks.unionByName(_first_places(listed, parts))
    return (owned.groupBy("part").cogroup(first.groupBy("part"))
            .applyInArrow(remove, "id bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")
            .withColumnRenamed("id", id_column))


def removed_bytes(spans: str = "removed") -> Column:
    """How many bytes the spans of ``repeated_passages`` hold."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
