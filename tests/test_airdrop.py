"""Airdrop shares against a walk through every address's balance in plain integers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from ledgerframe.operators.airdrop import airdrop_allocation
from ledgerframe.operators.transfers import TRANSFER_SIGNATURE
from ledgerframe.sources.schemas import SCHEMAS
from ledgerframe.sources.tables import read_table


def micros(time: dt.datetime) -> int:
    return (time - dt.datetime(2024, 1, 1)) // dt.timedelta(microseconds=1)


def expected(logs, contracts: set, chain: str, token: bytes | None, pool: int) -> dict:
    end = max(micros(r.block_time) for r in logs)
    events = {(bytes(r.tx_hash), r.log_index): r for r in logs
              if r.chain == chain and r.topic1 == TRANSFER_SIGNATURE and len(r.topic2 or b"") >= 20 and len(r.topic3 or b"") >= 20
              and r.data and int.from_bytes(r.data, "big") < 10**38}
    counts = Counter(bytes(r.contract_address) for r in events.values())
    token = token or min(counts, key=lambda t: (-counts[t], t))
    balance, since, score = defaultdict(int), {}, defaultdict(int)
    for r in sorted((r for r in events.values() if r.contract_address == token), key=lambda r: r.block_time):
        for address, sign in ((bytes(r.topic3[-20:]), 1), (bytes(r.topic2[-20:]), -1)):
            now = micros(r.block_time)
            score[address] += max(balance[address], 0) * (now - since.get(address, now))
            balance[address] += sign * int.from_bytes(r.data, "big")
            since[address] = now
    for address, start in since.items():
        score[address] += max(balance[address], 0) * (end - start)
    score = {a: s for a, s in score.items() if s > 0 and a != bytes(20) and a not in contracts}
    total = sum(score.values())
    units = {a: pool * s // total for a, s in score.items()}
    for a in sorted(score, key=lambda a: (-(pool * score[a] % total), a))[:pool - sum(units.values())]:
        units[a] += 1
    return {a: (str(s), units[a]) for a, s in score.items()}


def test_huge_amounts_overdrafts_ties_and_repeated_rows(spark):
    rng, token, start = random.Random(3), b"t" * 20, dt.datetime(2024, 5, 1)
    wallets, rows = [bytes([k]) * 20 for k in range(6)], []
    for k in range(400):
        at = start + dt.timedelta(minutes=30 * rng.randint(0, 100))
        row = dict(chain="c", tx_hash=bytes([k % 251, k // 251]), log_index=0, block_time=at, block_date=at.date(), block_number=1,
                   contract_address=token, topic1=TRANSFER_SIGNATURE, topic2=bytes(12) + rng.choice(wallets),
                   topic3=bytes(12) + rng.choice(wallets), topic4=None,
                   data=rng.choice([0, 1, 10**20 - 1, 10**20, 10**38 - 1, 10**38]).to_bytes(32, "big"))
        rows += [row] * rng.randint(1, 2)
    names = SCHEMAS["logs"].names
    logs = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMAS["logs"])
    none = spark.createDataFrame([], SCHEMAS["traces"])
    got = {bytes(r.address): (r.score, r.units) for r in airdrop_allocation(logs, none, "c", token, 7).collect()}
    assert got == expected(logs.collect(), set(), "c", token, 7)
    assert airdrop_allocation(logs.limit(0), none, "c", token).count() == 0
