"""Conversations as training windows within a token budget.

A conversation is cut between turns.  Prefix sums of the turns' tokens tell
how many turns fit a window.  Each window opens with the system turn, repeats
some of the turns before it as context, and goes on with new turns.  The
model is trained only on the assistant's new texts: repeated ones are
masked, so every assistant text is a target exactly once.

Turns are marked ``<|role|>`` and ``<|end|>``.  Control strings inside a text
(these and the ``[INST]`` and ``<s>`` styles) get a backslash after their
first character; one that has backslashes there already gets one more, so
that ``unescape`` restores every text exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _head(role: str) -> str:
    return f"<|{quote(role, safe=' ')}|>\n"


def format_turn(role: str, text: str) -> str:
    """A turn as it stands in a window, with its marks and the text escaped."""
    return f"{_head(role)}{escape(text)}<|end|>\n"


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in a window."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Turn(NamedTuple):
    role: str
    text: str
    before: int  # tokens of the conversation before this turn
    after: int  # the same with this turn


def _window(turns: list[Turn], repeated: int) -> dict:
    """The formatted turns; the assistant texts after the first ``repeated`` turns are targets."""
    parts, at, spans = [], 0, []
    for k, turn in enumerate(turns):
        head = _head(turn.role)
        if turn.role == "assistant" and k >= repeated:
            spans.append({"start": at + len(head), "end": at + len(head) + len(turn.text)})
        parts.append(f"{head}{turn.text}<|end|>\n")
        at += len(parts[-1])
    return {"n_repeated": repeated, "n_tokens": sum(t.after - t.before for t in turns), "text": "".join(parts), "loss": spans}


def windows_of(turns: Iterable[tuple[str, str, int]], budget: int, history_budget: int) -> Iterator[dict]:
    """Windows of one conversation from its turns (role, text, tokens), holding one window at a time."""
    system: list[Turn] = []
    shown: list[Turn] = []  # of the open window, after the system turn
    history = total = written = 0
    for role, text, tokens in turns:
        turn = Turn(role, escape(text), total, total := total + tokens)
        if role == "system" and not turn.before:
            system = [turn]
            continue
        room = budget - sum(t.after for t in system)
        if len(shown) > history and turn.after - shown[0].before > room:
            yield _window(system + shown, written and len(system) + history)
            written += 1
            shown = [t for t in shown if turn.before - t.before <= history_budget and turn.after - t.before <= room]
            history = len(shown)
        shown.append(turn)
    if shown or system:
        yield _window(system + shown, written and len(system) + history)


def training_windows(conversations: DataFrame, tokenizer: str | None = None, budget: int = 2048, history_budget: int = 512,
                     id_column: str = "conv_id") -> DataFrame:
    """Formatted windows of every conversation: the id column, ``window``, ``n_repeated``, ``n_tokens``, ``text`` and ``loss``.

    ``loss`` lists the (start, end) code points of the texts to train on.
    ``n_repeated`` turns at the start of a window were in earlier ones.
    Windows hold at most ``budget`` tokens, marks and escapes included, of which ``history_budget``
    repeat earlier turns; a turn that is longer by itself gets a window of
    its own and stays whole.  Rows are ordered by ``turn``, then role and
    text; repeated rows stay.  Null texts and roles are empty, and rows with
    a null id are one conversation.  ``tokenizer`` is a tokenizer file, by
    default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @F.pandas_udf("int")
    def tokens(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(tokenizer)
        encoder.encode_special_tokens = True
        for roles, texts in batches:
            counts = []
            for at in range(0, len(texts), 500):
                turns = list(map(format_turn, roles.iloc[at:at + 500], texts.iloc[at:at + 500]))
                counts += [len(c.ids) for c in encoder.encode_batch(turns, add_special_tokens=False)]
            yield pd.Series(counts, dtype="int32")

    # Counted before the turns of a conversation meet, so that a very long conversation is tokenised by many tasks.
    rows = (conversations.select(F.col(id_column).cast("string").alias("id"), "turn",
                                 *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
            .withColumn("tokens", tokens.asNondeterministic()("role", "text")))

    def cut(batches):
        def turns():
            for batch in batches:
                yield from zip(batch["id"], batch["role"], batch["text"], batch["tokens"].tolist())

        def windows():
            for conversation, own in groupby(turns(), key=itemgetter(0)):
                for k, window in enumerate(windows_of((t[1:] for t in own), budget, history_budget)):
                    yield {"id": conversation, "window": k, **window}

        found = windows()
        while part := list(islice(found, 200)):
            yield pd.DataFrame(part)

    schema = "id string, window int, n_repeated int, n_tokens int, text string, loss array<struct<start:int,end:int>>"
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").mapInPandas(cut, schema)
            .withColumn("id", F.col("id").cast(conversations.schema[id_column].dataType)).withColumnRenamed("id", id_column))


def conversation_digests(windows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What the windows of each conversation say, read back from their formatted text.

    Returns the id column, ``n_turns``, ``turns_sha256`` (of role, newline,
    text and newline for every turn), ``loss_chars`` and ``loss_sha256`` (of
    all texts to train on, unescaped) and ``formatted_chars``.  Texts are
    hashed piece by piece, so a conversation is never held whole.
    """
    rows = windows.select(F.col(id_column).cast("string").alias("id"), "window", "n_repeated", "text", "loss")

    def read(batches):
        each = (row for batch in batches for row in batch.itertuples(index=False))
        for conversation, own in groupby(each, key=attrgetter("id")):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for row in own:
                for role, text in turns_of(row.text)[row.n_repeated:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in row.loss:
                    target = unescape(row.text[span["start"]:span["end"]])
                    loss.update(target.encode())
                    loss_chars += len(target)
                chars += len(row.text)
            yield conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches):
        found = read(batches)
        while part := list(islice(found, 2000)):
            yield pd.DataFrame(part, columns=names)

    schema = "id string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return (rows.repartition("id").sortWithinPartitions("id", "window").mapInPandas(digests, schema)
            .withColumn("id", F.col("id").cast(windows.schema[id_column].dataType)).withColumnRenamed("id", id_column))
