"""Grouping spelling variants by dynamic programming over sorted words.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  Outside the half in which that happens, near words agree, so
each word is filed under what lies outside either half, and near words meet
in a block.  A crowded block, or one of long words, is filed again, by the
halves of that half.

Only the halves are compared, by an edit-distance table of which the diagonal
band is kept.  A block's halves are sorted, so those with the same prefix are
neighbours, and each two prefixes get their entries once, for all words that
have them.  Where no entry is one or less, all these words are skipped.  Many
blocks are worked on together, one code point at a time.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import saved

#: A word: letters of the Latin alphabet and its western European accents.
RUNS = re.compile("[A-Za-zÀ-ÿ]+")

#: Words in one block, code points that are compared of each, and distinct words that a task counts before it passes them on.
BLOCK, COMPARED, COUNTED = 2_000, 64, 1 << 19

#: Code points of the blocks that are compared at once, and pairs of prefixes that are continued at once.
CELLS, PAIRS = 1 << 19, 1 << 16


def word_counts(docs: DataFrame, text_column: str = "text", min_length: int = 1) -> DataFrame:
    """``word`` and ``n``: how often each run of ``min_length`` letters or more occurs in all texts, with A-Z in lower case."""
    runs = re.compile(f"{RUNS.pattern[:-1]}{{{max(min_length, 1)},}}")

    def count(batches):
        def rows():
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(runs.findall((text.as_py() or "").encode().lower().decode()))  # Bytes have only A-Z lowered.
                if len(seen) > COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    return (docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def near_pairs(words: np.ndarray, block: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are one edit apart, within each block.

    ``block`` numbers the block of each word, in ascending order.  Words of
    block ``b`` have ``shorter[b]`` code points or one more; two of the longer
    ones are not compared.
    """
    width = int(shorter.max()) + 1
    order = np.lexsort((words, block))
    codes = words[order].astype(f"U{width}").view(np.uint32).reshape(-1, width)
    block = block[order]
    short = np.append(0, np.cumsum(codes[np.arange(len(block)), shorter[block]] == 0))

    # Prefixes of each length, numbered in order: the first word of each, its continuations, and whether a shorter word has it.
    new = np.append(True, block[1:] != block[:-1])
    firsts, nexts, has_short = [np.flatnonzero(new)], [], [None]
    for depth in range(width):
        new[1:] |= codes[1:, depth] != codes[:-1, depth]
        firsts.append(np.flatnonzero(new))
        ends = np.append(firsts[-1], len(block))
        nexts.append(np.searchsorted(ends, np.append(firsts[-2], len(block))))
        has_short.append(short[ends[1:]] > short[ends[:-1]])

    # Distances of two prefixes of equal length (same), and of either without its last code point to the other; 2 is two or more.
    roots = np.arange(len(firsts[0]))
    left, same = np.full(len(roots), 2, np.int8), np.zeros(len(roots), np.int8)
    waiting, found = [(0, roots, roots, left, same, left)], [(roots[:0], roots[:0])]
    while waiting:
        depth, a, b, left, same, right = waiting.pop()
        after, first = nexts[depth], firsts[depth + 1]
        wide = after[b + 1] - after[b]
        number = (after[a + 1] - after[a]) * wide
        ends = np.cumsum(number)
        if len(a) > 1 and ends[-1] > PAIRS:
            half = len(a) // 2
            waiting += [(depth, *(x[part] for x in (a, b, left, same, right))) for part in (slice(half), slice(half, None))]
            continue
        pair = np.repeat(np.arange(len(a)), number)
        row, column = np.divmod(np.arange(len(pair)) - (ends - number)[pair], wide[pair])
        a, b = after[a][pair] + row, after[b][pair] + column
        i, j = first[a], first[b]
        x, y, last_x, last_y = codes[i, depth], codes[j, depth], codes[i, depth - 1], codes[j, depth - 1]
        hope = (same[pair] == 0) | (x == y) | (last_x == y) | (x == last_y)
        keep = np.flatnonzero(hope & (a <= b) & (has_short[depth + 1][a] | has_short[depth + 1][b]))
        pair, a, b, i, j, x, y = (v[keep] for v in (pair, a, b, i, j, x, y))
        before = same[pair]
        left = np.minimum(left[pair] + (last_x[keep] != y), before + 1)
        right = np.minimum(right[pair] + (x != last_y[keep]), before + 1)
        same = np.minimum(before + (x != y), np.minimum(left, right) + 1)
        ended = shorter[block[i]] == depth
        distance = np.where(x != 0, right, np.where(y != 0, left, same))
        near = ended & (distance == 1)
        found.append((order[i[near]], order[j[near]]))
        going = ~ended & (np.minimum(np.minimum(left, right), same) < 2)
        if going.any():
            waiting.append((depth + 1, a[going], b[going], *(np.minimum(v[going], 2) for v in (left, same, right))))
    i, j = (np.concatenate(side) for side in zip(*found))
    return i, j


def _halved(zones: DataFrame) -> DataFrame:
    """Each word's zone, the code points ``low`` to ``high`` of the shorter word of a pair, cut in two."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    cut = F.explode(F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))).alias("zone")
    return (zones.select("word", "n", "size", cut).select("word", "n", "size", "zone.*").where("high > low OR size = 0")
            .withColumn("head", F.expr("substring(word, 1, low)")).withColumn("tail", F.expr("right(word, size - high)")))


def near_words(words: DataFrame, most: int = BLOCK) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` for every two near words in ``words`` (``word``, ``n``), both ways."""
    block = ["size", "low", "high", "head", "tail"]

    def compare(batches):
        for batch in batches:
            lengths = pc.subtract(batch["high"], batch["low"]).to_numpy()
            counts = pc.list_value_length(batch["members"]).to_numpy()
            start, count, longest = 0, 0, 0
            for k, (length, members) in enumerate(zip(lengths.tolist(), counts.tolist())):
                if k > start and (count + members) * (max(longest, length) + 1) > CELLS:
                    yield pairs(batch.slice(start, k - start), lengths[start:k], counts[start:k])
                    start, count, longest = k, 0, 0
                count, longest = count + members, max(longest, length)
            if len(counts):
                yield pairs(batch.slice(start), lengths[start:], counts[start:])

    def pairs(blocks, lengths, counts):
        members = blocks["members"].flatten()
        part, n = members.field("part"), members.field("n")
        parts, block = part.to_numpy(zero_copy_only=False).astype(str), np.repeat(np.arange(len(counts)), counts)
        i, j = near_pairs(parts, block, lengths)
        # Each pair counts where its first difference lies. If that is the end of the zone, the next zone has it, unless the word ends.
        same_start = np.char.startswith(parts[i], parts[j]) | np.char.startswith(parts[j], parts[i])
        last = pc.equal(blocks["high"], blocks["size"]).to_numpy(zero_copy_only=False)
        keep = ~same_start | last[block[i]]
        i, j = np.concatenate([i[keep], j[keep]]), np.concatenate([j[keep], i[keep]])
        words = pc.binary_join_element_wise(blocks["head"].take(pa.array(block)), part, blocks["tail"].take(pa.array(block)), "")
        i, j = pa.array(i), pa.array(j)
        return pa.RecordBatch.from_arrays([words.take(i), n.take(i), words.take(j), n.take(j)], ["word", "n", "other", "other_n"])

    length = F.char_length("word")
    zones = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    zones, found = zones.select("*", F.lit(0).alias("low"), F.col("size").alias("high")), None
    while True:
        zones = saved(_halved(zones), "zones")
        counts = saved(zones.groupBy(*block).count().where("count > 1"), "blocks")
        compared = F.col("high") - F.col("low")
        crowded = (compared > 1) & ((F.col("count") > most) | (compared > COMPARED))
        parts = zones.select(*block, "n", F.expr("substring(word, low + 1, char_length(word) - size + high - low)").alias("part"))
        members = F.collect_list(F.struct("part", "n")).alias("members")
        near = (parts.join(counts.where(~crowded), block).groupBy(*block).agg(members)
                .mapInArrow(compare, "word string, n bigint, other string, other_n bigint"))
        found = near if found is None else found.unionByName(near)
        if counts.where(crowded).isEmpty():
            return found
        zones = zones.join(counts.where(crowded), block, "left_semi").select("word", "n", "size", "low", "high")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, factor: int = 2,
                      text_column: str = "text", most: int = BLOCK) -> DataFrame:
    """The usual form of every word of the texts, one row per word.

    Words have ``min_length`` code points and ``min_count`` occurrences at
    least.  ``form`` is the near word with most occurrences (``form_n``; of
    equal ones the first in code-point order), if these are ``factor`` times
    the word's own ``n`` or more, else null.  ``root`` is reached by going
    from form to form, ``n_near`` counts the near words.  Null texts have no
    words; other columns are not read.
    """
    words = saved(word_counts(docs, text_column, min_length).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    near = near_words(words, most).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form = -F.col("best.rank") >= factor * F.col("n")
    steps = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("best.other")).alias("form"),
        F.when(form, -F.col("best.rank")).alias("form_n")), "forms")
    # Each round doubles the steps that are taken at once; a form is more frequent than its word, so no path returns.
    paths = steps.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = saved(paths.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "paths")
        done = paths.where("moved").isEmpty()
        paths = paths.select("word", "root")
        if done:
            break
    return (steps.join(paths, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
