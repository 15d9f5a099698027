"""Names held at a given moment: which they are, and how the work is dealt out."""

from __future__ import annotations

import datetime as dt
import random
import re

from ledgerframe.operators.domains import names_at, transfers_with_domains
from ledgerframe.operators.transfers import TRANSFER_SIGNATURE
from ledgerframe.sources.schemas import SCHEMAS

START = dt.datetime(2024, 5, 1)
REGISTRATION = "name string, owner binary, evt_block_time timestamp, expires timestamp"


def test_units_of_long_registrations_are_never_broadcast(spark):
    """A few registrations become many rows, which must not pass through the driver."""
    moments = spark.createDataFrame([(b"a" * 20, START), (b"a" * 20, START + dt.timedelta(days=400)), (b"b" * 20, START)],
                                    "address binary, time timestamp")
    registrations = spark.createDataFrame([("x", b"a" * 20, START, START + dt.timedelta(days=300)), ("y", b"a" * 20, START, START + dt.timedelta(days=900))],
                                          "name string, owner binary, evt_block_time timestamp, expires timestamp")
    names = names_at(moments, registrations)
    assert {(r.time, r.domain) for r in names.collect()} == {(START, "x.eth"), (START + dt.timedelta(days=400), "y.eth")}
    plan = names._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "size#" in line]


def test_names_equal_a_search_through_all_registrations(spark):
    """Made up for the test: overlaps, gaps, moments at both ends of a registration, repeats and rows that lack a value."""
    rng = random.Random(4)
    owners = [b"a" * 20, b"b" * 20, b"c" * 20, None]
    lengths = [dt.timedelta(microseconds=n) for n in (-1, 0, 1, 7, 10**6, 5 * 10**9, 86_400 * 10**6, 10**12, 10**14)]
    registrations = []
    for _ in range(120):
        since = START + rng.choice(lengths) * rng.randint(0, 3)
        registrations.append((rng.choice(["x", "y", "Z", "\u00e9", "", None]), rng.choice(owners), rng.choice([since] * 9 + [None]), rng.choice([since + rng.choice(lengths)] * 9 + [None])))
    registrations += registrations[:20]
    times = [t + dt.timedelta(microseconds=d) for r in registrations for t in r[2:] if t for d in (-1, 0, 1)]
    moments = [(rng.choice([*owners, b"d" * 20]), rng.choice(times)) for _ in range(1500)] + [(owners[0], None)]
    want = {}
    for address, time in moments:
        held = [f"{name}.eth" for name, owner, since, until in registrations
                if None not in (name, owner, since, until, time) and owner == address and since <= time < until]
        if held:
            want[address, time] = min(held, key=str.encode)
    found = names_at(spark.createDataFrame(moments, "address binary, time timestamp"), spark.createDataFrame(registrations, REGISTRATION)).collect()
    assert len(found) == len(want) > 100
    assert {(bytes(r.address), r.time): r.domain for r in found} == want


def test_transfers_are_not_dealt_out_to_drop_copies(spark):
    """Copies of a log meet where the sender's names are joined. Topics that name nobody keep their transfer."""
    a, b = b"a" * 20, b"b" * 20
    rows = [("c", b"1", START, a, b), ("c", b"1", START, a, b), ("c", b"2", START, b, None), ("c", b"3", START + dt.timedelta(days=2), None, a)]
    logs = spark.createDataFrame([tuple({"chain": chain, "tx_hash": tx, "log_index": 0, "block_time": time, "block_date": time.date(), "block_number": 1,
                                         "contract_address": b"t" * 20, "topic1": TRANSFER_SIGNATURE, "topic2": sender and bytes(12) + sender,
                                         "topic3": recipient and bytes(12) + recipient}.get(n) for n in SCHEMAS["logs"].names)
                                  for chain, tx, time, sender, recipient in rows], SCHEMAS["logs"])
    named = transfers_with_domains(logs, spark.createDataFrame([("x", a, START, START + dt.timedelta(days=1))], REGISTRATION))
    assert sorted((bytes(r.tx_hash), r.from_domain, r.to_domain) for r in named.collect()) == [(b"1", "x.eth", None), (b"2", None, None), (b"3", None, None)]
    assert transfers_with_domains(logs.limit(0), spark.createDataFrame([], REGISTRATION)).collect() == []
    plan = named._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"Exchange hashpartitioning\([^)]*tx_hash#", plan)
