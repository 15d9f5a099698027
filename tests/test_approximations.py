"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from conftest import data_root, duck_for
from ledgerframe.operators import activity
from ledgerframe.operators.transfers import TRANSFER_SIGNATURE
from ledgerframe.plans import logs, trades, wallets
from ledgerframe.sources.tables import read_table

SCALES = ["sf0.01", "sf0.1"]


def _key(row, n):
    return tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in row[:n])


@pytest.mark.parametrize("scale", SCALES)
def test_daily_active_addresses_within_two_percent(spark, scale):
    root = data_root(scale)
    exact = {_key(r, 2): r[2] for r in duck_for(root).execute("""
        WITH a AS (SELECT chain, CAST(timezone('UTC', block_time) AS DATE) AS day, "from" AS x FROM transactions
                   UNION ALL SELECT chain, CAST(timezone('UTC', block_time) AS DATE), "to" FROM transactions
                   WHERE "to" IS NOT NULL)
        SELECT chain, day, count(DISTINCT x) FROM a GROUP BY 1, 2""").fetchall()}
    got = {(r.chain, r.day): r.approx_active for r in wallets.approx_daily_active_addresses(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.02 * n, (k, got[k], n)


@pytest.mark.parametrize("scale", SCALES)
def test_holder_counts_within_five_percent(spark, scale):
    root = data_root(scale)
    exact = {_key(r, 3): r[3] for r in duck_for(root).execute("""
        SELECT chain, contract_address, CAST(timezone('UTC', block_time) AS DATE), count(DISTINCT right(hex(topic3), 40))
        FROM logs WHERE topic1 = from_hex('ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef')
          AND topic3 IS NOT NULL GROUP BY 1, 2, 3""").fetchall()}
    got = {(r.chain, bytes(r.contract_address), r.day): r.approx_recipients
           for r in logs.approx_holder_counts(spark, root).collect()}
    assert got.keys() == exact.keys()
    small_ok = all(got[k] == n for k, n in exact.items() if n < 100)
    close = sum(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    assert small_ok and close >= 0.95 * len(exact)


def _rank_ok(values, v, target_rank, n):
    """True when ``v`` occurs in ``values`` at a rank within 1% of n (at least one position) of the target."""
    slack = max(1, math.ceil(0.01 * n))
    lo = sum(x < v for x in values) + 1
    hi = sum(x <= v for x in values)
    return v in values and lo - slack <= target_rank <= hi + slack


@pytest.mark.parametrize("scale", SCALES)
def test_gas_price_percentiles_rank_error(spark, scale):
    root = data_root(scale)
    rows = duck_for(root).execute("""
        SELECT DISTINCT chain, hash, date_trunc('hour', timezone('UTC', block_time)) AS hour,
               CAST(CAST(gas_price AS VARCHAR) AS DOUBLE) / 1e9 AS g FROM transactions""").fetchall()
    groups = {}
    for chain, _h, hour, g in rows:
        groups.setdefault((chain, hour), []).append(g)
    got = wallets.approx_gas_price_percentiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.chain, r.hour)])
        n = len(values)
        assert r.n_tx == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, math.ceil(q * n), n), (r, q)


def test_approx_hourly_median_rank_error(spark):
    root = data_root("sf0.1")
    exact = trades.hourly_median_price_all_tokens(spark, root)
    approx = {(bytes(r.contract_address), r.hour): r for r in trades.approx_hourly_median_price(spark, root).collect()}
    from ledgerframe.operators import trades as trd
    from ledgerframe.sources.tables import read_table
    prices = trd.all_trade_prices(read_table(spark, root, "trades"), read_table(spark, root, "tokens"))
    groups = {}
    for r in prices.selectExpr("contract_address", "date_trunc('hour', block_time) AS hour", "price").collect():
        groups.setdefault((bytes(r.contract_address), r.hour), []).append(r.price)
    assert exact.count() == len(approx) == len(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert approx[k].sample_size == n
        assert _rank_ok(values, approx[k].approx_median, (n + 1) / 2, n)


def test_shared_holders_of_small_tokens_are_exact(spark):
    root = data_root("sf0.001")
    logs = read_table(spark, root, "logs")
    token, holders = activity.busiest_token(logs, "ethereum"), defaultdict(set)
    for r in logs.where("chain = 'ethereum'").collect():
        if r.topic1 == TRANSFER_SIGNATURE and r.topic3 and len(r.topic3) >= 20 and r.topic3[-20:] != bytes(20):
            holders[bytes(r.contract_address)].add(bytes(r.topic3[-20:]))
    got = {bytes(r.contract_address): r.approx_shared for r in activity.approx_shared_holders(logs, "ethereum", token).collect()}
    assert got == {other: len(held & holders[token]) for other, held in holders.items() if other != token}
