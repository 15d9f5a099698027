"""Packing tokenised documents into training sequences of one length.

The method is the linear grouping scheme of Fernandez de la Vega and Lueker
("Bin packing can be solved within 1 + epsilon in linear time", 1981).  Long
pieces are sorted and cut into groups of equally many; each is treated as
if it were as long as the longest of its group, which leaves a few sizes.
Combinations of these sizes that fill a sequence best are chosen and used as
often as the counts allow.  Real pieces then take the places of their
groups, and short pieces go where they leave the least room.

Pieces are dealt at random into shares of bounded size, each packed in a task
of its own.  A share loses at most the unfilled end of its last sequences, so
the total is within a fraction of a percent of one large packing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import saved

#: Words whose token ids a task remembers.
REMEMBERED = 600_000


def _byte_letters() -> dict[int, str]:
    """For each byte that byte-level vocabularies write as another character, that character."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {byte: chr(256 + k) for k, byte in enumerate(b for b in range(256) if b not in shown)}


class WordTokens(dict):
    """Token ids of white-space separated words, as little-endian unsigned 32-bit integers.

    Fits tokenizers with a lower-case, byte-level vocabulary that split text
    at white space and between letters and other characters: the ids of a
    text are then those of its words, one after another.  A word of letters
    alone goes straight to the tokenizer's vocabulary, which takes a third of
    the time of its general path.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        lowered = text.lower()
        if lowered.isalpha() and is_normalized("NFC", text) and "\u03a3" not in text:  # capital sigma has two lower cases
            ids = [t.id for t in self.model.tokenize(lowered.encode().decode("latin-1").translate(self.letters))]
        elif text[-1] in ".," and text[:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def ids(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                     id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False,
                     id_bytes: int = 4) -> DataFrame:
    """One row per piece: the id column, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    A document is its token ids followed by ``end_id``; only one longer than
    ``capacity`` is cut.  ``ids`` holds a piece's ids as little-endian unsigned
    integers of ``id_bytes`` bytes, or null without ``keep_ids``; an id that does not fit is an error.  Null and empty texts are one piece with the end id.
    """
    row = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:binary>>"

    def stored(part: bytes) -> bytes:
        ids = np.frombuffer(part, "<u4")
        if int(ids.max()) >> 8 * id_bytes:
            raise ValueError(f"token id {ids.max()} does not fit {id_bytes} bytes")
        return ids.astype(f"<u{id_bytes}").tobytes()

    @F.pandas_udf(row)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordTokens(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for texts in batches:
            out = []
            for text in texts:
                ids = known.ids(text or "") + end
                out.append([{"piece": k, "start": k * capacity, "length": min(capacity, len(ids) // 4 - k * capacity),
                             "ids_crc32": crc32(part), "ids": stored(part) if keep_ids else None}
                            for k in range(-(-len(ids) // (4 * capacity)))
                            for part in [ids[4 * capacity * k:4 * capacity * (k + 1)]]])
            yield pd.Series(out)

    return (docs.select(F.col(id_column).alias("id"), cut.asNondeterministic()(F.col(text_column)).alias("pieces"))
            .select(F.col("id").alias(id_column), F.inline("pieces")))


def _fullest(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[int]:
    """Indexes of sizes (with repeats) whose sum comes closest to ``room`` from below."""
    origin = np.full(room + 1, -1)
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    for k in np.flatnonzero((counts > 0) & (sizes <= room)):
        for _ in range(min(int(counts[k]), room // int(sizes[k]))):
            fresh = np.zeros_like(reached)
            fresh[sizes[k]:] = reached[:-sizes[k]]
            fresh &= ~reached
            if not fresh.any():
                break
            origin[fresh] = k
            reached |= fresh
        if reached[room]:
            break
    at, chosen = int(np.flatnonzero(reached)[-1]), []
    while at:
        chosen.append(int(origin[at]))
        at -= int(sizes[origin[at]])
    return chosen


def pack(lengths: np.ndarray, capacity: int = 4096, groups: int = 512, small_share: int = 4) -> np.ndarray:
    """The sequence number of each piece; every length must be from 1 to ``capacity``.

    Pieces of up to ``capacity / small_share`` are short: they fill the room
    that the grouped long ones leave, each where it fits most closely.
    """
    lengths = np.asarray(lengths, np.int64)
    order = np.argsort(-lengths, kind="stable")
    big = int((lengths > capacity // small_share).sum())
    sequence = np.empty(len(lengths), np.int64)
    used: list[int] = []
    if big:
        bounds = np.unique(np.linspace(0, big, min(groups, big) + 1).astype(int))
        sizes, taken = lengths[order[bounds[:-1]]], bounds[:-1].copy()
        left = np.diff(bounds)
        while left.any():
            largest = int(np.flatnonzero(left)[0])
            left[largest] -= 1
            combination = [largest, *_fullest(sizes, left, int(capacity - sizes[largest]))]
            left[largest] += 1
            kinds, times = np.unique(combination, return_counts=True)
            for _ in range(max(1, int((left[kinds] // times).min()))):
                total = 0
                for kind in combination:
                    piece = order[taken[kind]]
                    taken[kind] += 1
                    sequence[piece] = len(used)
                    total += int(lengths[piece])
                used.append(total)
            left = bounds[1:] - taken
    # Sequences by free room, and the rooms that occur as the bits of one integer.
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for number, total in enumerate(used):
        free[capacity - total].append(number)
        rooms |= 1 << (capacity - total)
    count = len(used)
    for piece in order[big:].tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, number, count = capacity, count, count + 1
        sequence[piece] = number
        free[room - length].append(number)
        rooms |= 1 << (room - length)
    return sequence


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1,
                     id_column: str = "doc_id", text_column: str = "text", share_tokens: int = 200_000_000, share_pieces: int = 2_000_000,
                     keep_ids: bool = False, id_bytes: int = 4) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    Returns the id column, ``piece``, ``start``, ``length``, ``ids_crc32`` (of
    the piece's ids as unsigned 32-bit integers), ``sequence_id`` and
    ``offset``; the pieces of a sequence follow each other without gaps.  With
    ``keep_ids`` the token ids come along as ``ids``, ready for
    ``training_sequences``; two ``id_bytes`` are enough for a vocabulary of
    up to 65,536 tokens and halve what is stored and shuffled.
    ``tokenizer`` is a tokenizer file, by default ``word_bpe_49k.json`` in the
    folder ``TOKENIZER_DIR`` names.  One task packs up to ``share_tokens``
    and ``share_pieces``.  Repeated rows are packed as often as
    they occur, null ids are kept, and an empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = saved(tokenised_pieces(docs, tokenizer, capacity, end_id, id_column, text_column, keep_ids, id_bytes)
                   .withColumn("piece_row", F.monotonically_increasing_id()), "pieces")
    total = pieces.agg(F.sum("length").alias("tokens"), F.count("*").alias("pieces")).first()
    shares = 1 + max((total["tokens"] or 0) // share_tokens, total["pieces"] // share_pieces)
    columns = {"piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint", "piece_row": "bigint"}

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "ids_crc32", "start"], ascending=False, kind="stable", ignore_index=True)
        rows["sequence_id"] = pack(rows["length"].to_numpy(), capacity)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        rows["sequence_id"] += int(key[0]) << 40
        return rows.drop(columns="share")

    id_type = dict(pieces.dtypes)[id_column]
    dealt = pieces.drop("ids").withColumn("share", F.pmod(F.xxhash64("piece_row"), F.lit(shares)))
    schema = ", ".join([f"`{id_column}` {id_type}", *(f"{c} {t}" for c, t in columns.items()),
                        "sequence_id bigint", "offset bigint"])
    placed = dealt.groupBy("share").applyInPandas(place, schema)
    if keep_ids:
        placed = placed.join(pieces.select("piece_row", "ids"), "piece_row")
    return placed.drop("piece_row")


def training_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence of ``packed_sequences(..., keep_ids=True)``: ``sequence_id``, ``length`` and ``ids``.

    ``ids`` holds the token ids of all its pieces in order, as wide as they
    were packed.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.reduce(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), whole.alias("ids"))
