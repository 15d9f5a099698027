"""Cases that small regular tables don't hold: huge amounts, late files, zero prices, odd texts.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerframe.functions.units import exact_sum
from ledgerframe.operators import  trades, transfers, wallets
from ledgerframe.sources.schemas import PRICES

DAY = dt.datetime(2024, 5, 3, 12)


@pytest.mark.parametrize("amounts, total", [
    ([6 * 10**37] * 3 + [-6 * 10**37] * 2, 6 * 10**37),
    ([10**38 - 1, 5, -5], 10**38 - 1),
    ([10**38 - 1, 1], None),
    ([10**20, -1], 10**20 - 1),
    ([-(10**20), 1], 1 - 10**20),
    ([-(10**38) + 1, 7, -7], 1 - 10**38),
    ([None, 3], 3),
])
def test_exact_sum_overflows_only_if_the_total_does(spark, amounts, total):
    for order in (amounts, amounts[::-1]):
        rows = spark.createDataFrame([(a if a is None else Decimal(a),) for a in order], "a decimal(38,0)").coalesce(1)
        assert rows.agg(exact_sum("a").alias("s")).first().s == total


def _price_rows(spark, *rows):
    filled = [tuple({"contract_address": bytes([a]) * 20, "minute": DAY + dt.timedelta(minutes=m), "price": p,
                     "decimals": 18, "symbol": "T"}.get(f.name) for f in PRICES.fields) for a, m, p in rows]
    return spark.createDataFrame(filled, PRICES)


def test_equal_fees_are_ties(spark):
    rows = [(b"\2", 1, 10**17 * 3), (b"\2", 2, 10**17 * 3)] + [(b"\1", i, 10**17) for i in range(3, 9)]
    txs = spark.createDataFrame([("c", bytes([h]), a, Decimal(p), 1) for a, h, p in rows],
                                "chain string, hash binary, from binary, gas_price decimal(38,0), gas_used bigint")
    top = wallets.top_gas_spenders(txs).orderBy("rank").collect()
    assert [bytes(r["from"]) for r in top] == [b"\1", b"\2"] and top[0].total_fee == top[1].total_fee == 0.6


def test_lookback_keeps_rows_with_a_wrong_day(spark):
    rows = spark.createDataFrame([(DAY, dt.date(1999, 1, 1)), (DAY, DAY.date())], "block_time timestamp, block_date date")
    assert transfers.filter_lookback(rows, "2024-05-04", "1 month").count() == 2
    assert transfers.filter_lookback(rows, "2024-05-04", "1 month", date_col="block_date").count() == 1


def test_pair_names_do_not_depend_on_the_side(spark):
    rows = spark.createDataFrame([("WETH", "DAI"), ("DAI", "WETH"), (None, "DAI"), ("DAI", None), ("A", "A")],
                                 "token_a_symbol string, token_b_symbol string")
    rows = rows.withColumn("token_a_address", F.lit(b"\xaa\x01")).withColumn("token_b_address", F.lit(b"\xaa\x01"))
    assert [r.p for r in rows.select(trades.trading_pair().alias("p")).collect()] == [
        "DAI-WETH", "DAI-WETH", "DAI-\\xaa01", "DAI-\\xaa01", "A-A"]
