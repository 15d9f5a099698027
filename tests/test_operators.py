"""Operators on small hand-built tables with known answers.

All addresses, hashes and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.operators import balances, stats, trades, upserts, wallets
from ledgerframe.operators.transfers import TRANSFER_SIGNATURE, token_transfer_listing
from ledgerframe.sources.schemas import LOGS, TOKENS, TRACES, TRADES, TRANSACTIONS
from ledgerframe.sources.tables import date_spine, read_table

A, B, C, D = (bytes([b]) * 20 for b in (0xAA, 0xBB, 0xCC, 0xDD))
T = bytes([0x11]) * 20
X = bytes([0x22]) * 20
OTHER_SIG = bytes([0x99]) * 32
AS_OF = "2024-03-31 00:00:00"
E18 = 10**18

# (day, sender, recipient, whole tokens, signature)
TRANSFERS = [
    ("2024-02-29", D, A, 100, TRANSFER_SIGNATURE),
    ("2024-03-01", D, A, 50, TRANSFER_SIGNATURE),
    ("2024-03-02", A, B, 20, TRANSFER_SIGNATURE),
    ("2024-03-20", B, C, 20, TRANSFER_SIGNATURE),
    ("2024-03-21", A, A, 5, TRANSFER_SIGNATURE),
    ("2024-03-22", A, C, 7, OTHER_SIG),
]


def _word(address: bytes) -> bytes:
    return bytes(12) + address


def _tx(i: int) -> bytes:
    return bytes([i]) * 32


@pytest.fixture(scope="module")
def logs(spark):
    rows = []
    for i, (day, s, r, amount, sig) in enumerate(TRANSFERS, start=1):
        t = dt.datetime.fromisoformat(day)
        rows.append((_tx(i), "ethereum", t, t.date(), i, 0, T, sig, _word(s), _word(r), None,
                     (amount * E18).to_bytes(32, "big")))
    # An exact copy of the third event: repeats must not count twice.
    rows.append(rows[2])
    return spark.createDataFrame(rows, LOGS)


@pytest.fixture(scope="module")
def traces(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [(_tx(50 + i), "ethereum", t, t.date(), "create", A, None, C, Decimal(0), ok)
            for i, ok in enumerate([False, True, True])]
    return spark.createDataFrame(rows, TRACES)


def _as_dict(rows, key="address", value="balance_raw"):
    return {r[key]: r[value] for r in rows}


def test_transfer_listing_window(logs):
    got = token_transfer_listing(logs, "ethereum", T, AS_OF, 18, "2 weeks").collect()
    assert sorted(r.tx_hash for r in got) == [_tx(4), _tx(5)]
    assert {r.amount for r in got} == {20.0, 5.0}


def test_inflows_and_outflows_respect_the_calendar_month(logs):
    inflow = _as_dict(balances.token_inflows(logs, "ethereum", T, AS_OF).collect(), value="amount_in_raw")
    outflow = _as_dict(balances.token_outflows(logs, "ethereum", T, AS_OF).collect(), value="amount_out_raw")
    assert inflow == {A: 55 * E18, B: 20 * E18, C: 20 * E18}
    assert outflow == {A: 25 * E18, B: 20 * E18, D: 50 * E18}


def test_net_flows_with_and_without_senders(logs):
    net = _as_dict(balances.net_flows(logs, "ethereum", T, AS_OF).collect())
    assert net == {A: 30 * E18, B: 0, C: 20 * E18}
    wide = _as_dict(balances.net_flows(logs, "ethereum", T, AS_OF, include_senders=True).collect())
    assert wide[D] == -50 * E18
    assert sum(wide.values()) == 0


def test_ledger_and_portfolios(spark, logs):
    tokens = spark.createDataFrame([(T, "TKN", 18)], TOKENS)
    ledger = wallets.wallet_ledger(logs, tokens, "ethereum", A, T).collect()
    amounts = [r.amount for r in ledger]
    assert sorted(amounts[:2]) == [-5.0, 5.0]
    assert amounts[2:] == [-20.0, 50.0, 100.0]
    assert [r.block_time for r in ledger] == sorted((r.block_time for r in ledger), reverse=True)
    rows = []
    for i, (day, s, _r, _amt, _sig) in enumerate(TRANSFERS, start=1):
        t = dt.datetime.fromisoformat(day)
        rows.append((_tx(i), "ethereum", t, t.date(), i, s, T, Decimal(0), Decimal(10**9), 21000, True))
    txs = spark.createDataFrame(rows, TRANSACTIONS)
    own = wallets.wallet_portfolio(logs, tokens, "ethereum", A, transactions=txs).first()
    everything = wallets.wallet_portfolio(logs, tokens, "ethereum", A).first()
    assert own.balance == -20.0
    assert everything.balance == 130.0


def test_daily_balance_history_fills_quiet_days(logs):
    rows = balances.daily_balance_history(logs, "ethereum", T, dt.date(2024, 3, 31)).collect()
    by_day = {(r.address, r.day): (r.balance_raw, r.day_change) for r in rows}
    assert by_day[(A, dt.date(2024, 2, 29))] == (100 * E18, 100 * E18)
    assert by_day[(A, dt.date(2024, 3, 15))] == (130 * E18, 0)
    assert by_day[(B, dt.date(2024, 3, 20))] == (0, -20 * E18)
    assert by_day[(A, dt.date(2024, 3, 31))] == (130 * E18, 0)
    assert len([r for r in rows if r.address == D]) == 32  # 2024-02-29 through 2024-03-31


def _trade(spark, rows):
    base = dt.datetime(2024, 5, 1, 10, 15)
    full = []
    for i, (a, b, ra, rb, usd, cat) in enumerate(rows):
        full.append((_tx(100 + i), i, base, base.date(), "dex", cat, A, a, b, None, None,
                     None if ra is None else Decimal(ra), None if rb is None else Decimal(rb), usd))
    return spark.createDataFrame(full, TRADES)


def test_hourly_median_and_side_labels(spark):
    # T trades against X: priced 1 and 2 on side A, 4 and 10 on side B.
    df = _trade(spark, [(T, X, E18, 1, 1.0, "DEX"), (T, X, E18, 1, 2.0, "DEX"),
                        (X, T, 1, E18, 4.0, "DEX"), (X, T, 1, E18, 10.0, "DEX"),
                        (T, X, 0, 1, 99.0, "DEX"), (T, X, E18, 1, None, "DEX"), (T, X, E18, 1, 7.0, "Aggregator")])
    med = trades.hourly_median_trade_price(df, T).collect()
    assert [(r.median_price, r.sample_size) for r in med] == [(3.0, 4)]
    written = {r.contract_address: (r.median_price, r.sample_size)
               for r in trades.hourly_median_trade_price(df, T, label_by="token_a").collect()}
    assert written == {T: (1.5, 2), X: (7.0, 2)}


def test_trading_pair_is_direction_free(spark):
    weth, dai = bytes([1]) * 20, bytes([2]) * 20
    rows = [(weth, dai, "WETH", "DAI"), (dai, weth, "DAI", "WETH"), (A, dai, None, "DAI")]
    base = dt.datetime(2024, 5, 1)
    df = spark.createDataFrame(
        [(_tx(1), 0, base, base.date(), "dex", "DEX", B, a, b, sa, sb, Decimal(1), Decimal(1), 1.0)
         for a, b, sa, sb in rows], TRADES)
    got = [r.trading_pair for r in trades.trading_pair_names(df).collect()]
    assert got == ["DAI-WETH", "DAI-WETH", "DAI-\\x" + "aa" * 20]


def test_transaction_fee(spark):
    t = dt.datetime(2024, 5, 1)
    txs = spark.createDataFrame([(_tx(1), "ethereum", t, t.date(), 1, A, B, Decimal(0), Decimal(10**12), 10**7,
                                  False)] * 2, TRANSACTIONS)
    rows = wallets.transaction_fees(txs).collect()
    assert len(rows) == 1 and rows[0].gas_prices == 1000.0 and rows[0].eth_paid_for_tx == 10.0


def test_date_spine(spark):
    assert date_spine(spark, "2021-04-19", "2021-04-21 15:00:00").count() == 3
    assert date_spine(spark, "2021-04-22", "2021-04-21 15:00:00").count() == 0


def test_top_traders_ranks_per_project_with_ties_and_copies(spark):
    base = dt.datetime(2024, 5, 1, 10, 15)

    def trade(i, project, trader, usd):
        return (_tx(150 + i), i, base, base.date(), project, "DEX", trader, T, X, None, None,
                Decimal(1), Decimal(1), usd)

    rows = [trade(0, "p1", A, 5.0), trade(0, "p1", A, 5.0),  # an exact copy counts once
            trade(1, "p1", B, 2.0), trade(2, "p1", B, 3.0),  # B ties A at 5.0; A has the smaller bytes
            trade(3, "p1", C, None),                         # no USD amount: volume 0
            trade(4, "p2", D, 1.0), trade(5, "p2", C, 7.0)]
    df = spark.createDataFrame(rows, TRADES)
    got = [(r.project, r["rank"], r.trader, r.n_trades, r.usd_volume)
           for r in trades.top_traders(df, n=2).orderBy("project", "rank").collect()]
    assert got == [("p1", 1, A, 1, 5.0), ("p1", 2, B, 2, 5.0), ("p2", 1, C, 1, 7.0), ("p2", 2, D, 1, 1.0)]


def test_grouped_median_matches_numpy_under_skew(spark):
    rng = random.Random(3)
    rows = []
    for g in range(6):
        n = 3000 if g == 0 else rng.randint(1, 40)
        for _ in range(n):
            # The hot group mixes many repeats of one value with a spread of others.
            v = 1.0 if (g == 0 and rng.random() < 0.4) else round(rng.lognormvariate(0, 1), 3)
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.median, r.n) for r in stats.grouped_median(df, ["g"], "v", buckets=16).collect()}
    for g in range(6):
        vals = [v for k, v in rows if k == g]
        assert got[g][1] == len(vals)
        assert got[g][0] == pytest.approx(float(np.median(vals)), rel=1e-12)


def test_balance_upsert_resumes_and_is_idempotent(spark, logs, tmp_path):
    path = str(tmp_path / "balances")
    # A run that stopped after its first day ...
    upserts.upsert_daily_balances(spark, logs.where("block_date = '2024-02-29'"), path)
    first = {p.name for p in (tmp_path / "balances").rglob("*.parquet")}
    # ... resumes with the remaining days, and a second full run changes nothing.
    once = sorted(map(tuple, upserts.upsert_daily_balances(spark, logs, path).collect()))
    written = {p.name for p in (tmp_path / "balances").rglob("*.parquet")}
    twice = sorted(map(tuple, upserts.upsert_daily_balances(spark, logs.union(logs), path).collect()))
    assert once == twice
    assert first and first < written
    got = {(r[2]): r[3] for r in once}
    assert got[A] == 130 * E18 and got[D] == -150 * E18 and got[B] == 0


def test_balance_upsert_does_not_depend_on_days_per_write(spark, logs, tmp_path):
    undated = logs.where("block_date = '2024-03-20'").withColumn("block_date", F.lit(None).cast("date"))
    rows = logs.where("block_date <> '2024-03-20'").union(undated)
    results = []
    for n in (1, 2, 31):
        path = str(tmp_path / str(n))
        upserts.upsert_daily_balances(spark, rows, path, days_per_write=n)
        results.append(sorted(map(tuple, upserts.upsert_daily_balances(spark, rows, path, days_per_write=n).collect())))
    assert results[0] == results[1] == results[2]
    assert {r[2]: r[3] for r in results[0]}[C] == 20 * E18
    days = {day for day, *_, sig in TRANSFERS if sig == TRANSFER_SIGNATURE and day != "2024-03-20"}
    assert {p.name for p in (tmp_path / "1").glob("block_date=*")} == {
        f"block_date={day}" for day in days | {"__HIVE_DEFAULT_PARTITION__"}}


def test_balance_upsert_of_no_logs(spark, logs, tmp_path):
    assert upserts.upsert_daily_balances(spark, logs.limit(0), str(tmp_path / "none")).count() == 0


def test_labels_delivered_again_with_new_ones_count_once(spark, tmp_path):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    schema = "address binary, type string, name string, author string, updated_at timestamp"
    old = [(A, "tag", " Big  Whale", "ann", t0), (A, "tag", "big whale", "ann", t0), (B, None, "x", None, None), (C, "tag", " ", "ann", t0)]
    new = [(A, "tag", "BIG whale", "bob", t1)]
    for order in ([old, old + new, new], [new, old, new + old]):
        path = str(tmp_path / f"labels{order[0] is new}")
        for rows in order:
            table = upserts.upsert_labels(spark, spark.createDataFrame(rows, schema), path)
        got = {r.name_norm: (r.author, r.updated_at, r.n_rows) for r in table.collect()}
        assert got == {"big whale": ("bob", t1, 3), "x": (None, None, 1)}


def test_registry_merge_is_order_independent(spark, tmp_path):
    from ledgerframe.sources.schemas import CONTRACTS
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    old = (A, "ethereum", "ns", "old", True, False, t0, t0, None, b"\x00")
    new = (A, "ethereum", "ns", "new", True, False, t0, t1, "[]", b"\x01")
    first = spark.createDataFrame([old], CONTRACTS)
    second = spark.createDataFrame([new], CONTRACTS)
    ab = upserts.upsert_registry(spark, first, str(tmp_path / "ab"))
    ab = upserts.upsert_registry(spark, second, str(tmp_path / "ab")).collect()
    ba = upserts.upsert_registry(spark, second, str(tmp_path / "ba"))
    ba = upserts.upsert_registry(spark, first, str(tmp_path / "ba")).collect()
    assert [r.name for r in ab] == [r.name for r in ba] == ["new"]
