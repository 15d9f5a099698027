"""The supply audit against plain Python integers, on the tables and on amounts of any size."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from ledgerframe.operators.supply import supply_audit
from ledgerframe.operators.transfers import TRANSFER_SIGNATURE
from ledgerframe.sources.schemas import LOGS
from ledgerframe.sources.tables import read_table

ZERO = bytes(20)


def _expected(*tables):
    events = {}
    for rows in tables:
        for r in rows:
            events.setdefault((r["chain"], bytes(r["tx_hash"]), r["log_index"]), r)
    books = defaultdict(lambda: [0, 0, defaultdict(int)])
    for r in events.values():
        if bytes(r["topic1"]) != TRANSFER_SIGNATURE or not r["data"] or min(len(r[t] or b"") for t in ("topic2", "topic3")) < 20:
            continue
        book, amount = books[r["chain"], bytes(r["contract_address"])], int.from_bytes(r["data"], "big")
        s, t = bytes(r["topic2"])[-20:], bytes(r["topic3"])[-20:]
        book[0] += amount * (s == ZERO)
        book[1] += amount * (t == ZERO)
        book[2][s] -= amount
        book[2][t] += amount
    out = set()
    for (chain, token), (minted, burned, balances) in books.items():
        own = [b for a, b in balances.items() if a != ZERO]
        held, over = [b for b in own if b > 0], [b for b in own if b < 0]
        out.add((chain, token, str(minted), str(burned), str(minted - burned), len(held), str(sum(held)), len(over), str(sum(over))))
    return out


def _got(frame):
    return {(r[0], bytes(r[1]), *r[2:]) for r in frame.collect()}


def test_amounts_of_any_size(spark):
    t = dt.datetime(2024, 5, 1)
    a, b, token = b"a" * 20, b"b" * 20, b"t" * 20
    moves = [(ZERO, a, 2**256 - 1), (ZERO, a, 2**256 - 1), (a, b, 2**255), (b, ZERO, 5), (b, b, 7), (a, a, 0)]
    rows = [(bytes([i]) * 32, "bsc", t, t.date(), i, 0, token, TRANSFER_SIGNATURE, bytes(12) + s, bytes(12) + r, None,
             n.to_bytes(32 + i, "big")) for i, (s, r, n) in enumerate(moves)]
    rows += [rows[0], (b"x" * 32, "bsc", t, t.date(), 9, 0, b"u" * 20, TRANSFER_SIGNATURE, a, b, None, bytes(1)),
             (b"y" * 32, "bsc", t, t.date(), 9, 0, b"v" * 20, TRANSFER_SIGNATURE, a, b, None, b"\xff" * 3000)]
    frame = spark.createDataFrame(rows, LOGS)
    got = _got(supply_audit(frame))
    assert len(got) == 3
    import sys
    sys.set_int_max_str_digits(0)
    assert got == _expected(frame.collect())
