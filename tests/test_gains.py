"""Realised gains against a queue of received amounts for every wallet and token."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F
from ledgerframe.operators.gains import realised_gains
from ledgerframe.operators.transfers import TRANSFER_SIGNATURE
from ledgerframe.sources.schemas import SCHEMAS
from ledgerframe.sources.tables import read_table


def expected(logs, prices: dict, decimals: dict) -> dict:
    events = {}
    for r in logs:
        if (r.topic1 == TRANSFER_SIGNATURE and r.topic2 and r.topic3 and len(r.topic2) >= 20 and len(r.topic3) >= 20 and r.data
                and 0 < int.from_bytes(r.data, "big") < 10**38 and r.topic2[-20:] != r.topic3[-20:]):
            events[r.chain, bytes(r.tx_hash), r.log_index] = r
    queues, totals = defaultdict(deque), defaultdict(lambda: [0, 0, 0, 0.0, 0.0, 0.0])
    for r in sorted(events.values(), key=lambda r: (r.block_time, r.tx_hash, r.log_index)):
        token, amount, hour = bytes(r.contract_address), int.from_bytes(r.data, "big"), r.block_time.replace(minute=0, second=0, microsecond=0)
        queues[r.chain, bytes(r.topic3[-20:]), token].append([amount, hour])
        key = r.chain, bytes(r.topic2[-20:]), token
        total, queue = totals[key], queues[key]
        while amount and queue:
            used = min(amount, queue[0][0])
            bought, sold = prices.get((token, queue[0][1])), prices.get((token, hour))
            total[0] += used
            if bought is not None and sold is not None:
                for k, value in ((3, 1), (4, bought), (5, sold)):
                    total[k] += used * value
            amount -= used
            queue[0][0] -= used
            if not queue[0][0]:
                queue.popleft()
        total[1] += amount
    for key, queue in queues.items():
        totals[key][2] = sum(amount for amount, _ in queue)
    return {key: [v / 10 ** decimals.get(key[2], 18) for v in total] for key, total in totals.items() if key[1] != bytes(20)}


def check(logs, prices, tokens) -> None:
    known = {(bytes(r.contract_address), r.hour): r.price for r in prices.collect()}
    decimals = {bytes(r[0]): r[1] for r in tokens.groupBy("contract_address").agg(F.min("decimals")).collect() if r[1] is not None}
    want = expected(logs.collect(), known, decimals)
    rows = realised_gains(logs, prices, tokens).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert list(r[3:]) == pytest.approx(want[r.chain, bytes(r.address), bytes(r.contract_address)], rel=1e-9, abs=1e-300)


def test_overdrafts_huge_amounts_and_repeated_rows(spark):
    rng, token = random.Random(2), b"t" * 20
    wallets = [bytes([k]) * 20 for k in range(4)]
    start, rows = dt.datetime(2024, 5, 1), []
    for k in range(600):
        sender, recipient = rng.choice(wallets), rng.choice(wallets)
        amount = rng.choice([1, 5, 7, 10**20, 10**20 - 1, 6 * 10**37, 10**38 - 1, 10**38, 0])
        at = start + dt.timedelta(minutes=rng.randint(0, 2000))
        row = dict(chain="c", tx_hash=bytes([k % 251, k // 251]), log_index=0, block_time=at, block_date=at.date(), block_number=1,
                   contract_address=token, topic1=TRANSFER_SIGNATURE, topic2=bytes(12) + sender, topic3=bytes(12) + recipient,
                   topic4=None, data=amount.to_bytes(32, "big"))
        rows += [row] * rng.randint(1, 2)
    names = SCHEMAS["logs"].names
    logs = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMAS["logs"])
    prices = spark.createDataFrame([(token, start + dt.timedelta(hours=h), 1.0 + h % 5) for h in range(0, 34) if h % 7],
                                   "contract_address binary, hour timestamp, price double")
    check(logs, prices, spark.createDataFrame([(token, "T", 6)], SCHEMAS["tokens"]))


def test_rows_without_a_token_chain_or_time(spark):
    """Logs made up for the test: unknown tokens and chains are kept but have no price, unknown times come first."""
    token, a, b, nobody = b"t" * 20, b"a" * 20, b"b" * 20, bytes(20)
    names, rows = SCHEMAS["logs"].names, []
    for k, (chain, contract, hour, sender, recipient, amount) in enumerate([
            ("c", None, 0, nobody, a, 5), ("c", None, 1, a, b, 3), (None, token, 0, nobody, a, 4), (None, token, 1, a, b, 6),
            ("c", token, None, nobody, a, 2), ("c", token, 1, nobody, a, 2), ("c", token, 2, a, b, 3)]):
        at = None if hour is None else dt.datetime(2024, 5, 1, hour)
        row = dict(chain=chain, tx_hash=bytes([k]), log_index=0, block_time=at, block_date=None, block_number=1, contract_address=contract,
                   topic1=TRANSFER_SIGNATURE, topic2=bytes(12) + sender, topic3=bytes(12) + recipient, topic4=None, data=amount.to_bytes(32, "big"))
        rows += [tuple(row[n] for n in names)] * 2
    prices = spark.createDataFrame([(t, dt.datetime(2024, 5, 1, h), h + 1.0) for h in range(3) for t in (token, None)],
                                   "contract_address binary, hour timestamp, price double")
    logs = spark.createDataFrame(rows, "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in SCHEMAS["logs"]) + ">")
    gains = realised_gains(logs, prices, spark.createDataFrame([(token, "T", 0), (None, "N", 0)], "contract_address binary, symbol string, decimals int"))
    found = {(r.chain, r.contract_address and bytes(r.contract_address), bytes(r.address)): [round(v * (1 if r.contract_address else 1e18), 6) for v in r[3:]] for r in gains.collect()}
    assert found == {("c", None, a): [3, 0, 2, 0, 0, 0], ("c", None, b): [0, 0, 3, 0, 0, 0],
                     (None, token, a): [4, 2, 0, 0, 0, 0], (None, token, b): [0, 0, 6, 0, 0, 0],
                     ("c", token, a): [3, 0, 1, 3, 6, 9], ("c", token, b): [0, 0, 3, 0, 0, 0]}


def test_hours_are_dealt_by_wallet_only_once(spark):
    """Totals, stretches and their values all follow from one deal of the hours."""
    logs = spark.createDataFrame([], SCHEMAS["logs"])
    prices = spark.createDataFrame([], "contract_address binary, hour timestamp, price double")
    plan = realised_gains(logs, prices, spark.createDataFrame([], SCHEMAS["tokens"]))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(chain#\d+, address#\d+, contract_address#\d+, \d+\)", plan)) == 1
