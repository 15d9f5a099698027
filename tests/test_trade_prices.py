"""Prices that exchange trades imply, worked out row by row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest

from conftest import data_root
from ledgerframe.operators.tokens import daily_token_transfer_volume
from ledgerframe.operators.transfers import TRANSFER_SIGNATURE
from ledgerframe.plans import trades
from ledgerframe.plans.params import default_params
from ledgerframe.sources.schemas import SCHEMAS
from ledgerframe.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trade_prices_and_their_hourly_medians(spark, scale):
    root = data_root(scale)
    token = default_params(spark, root).trade_token
    prices, by_token, by_label = [], defaultdict(list), defaultdict(list)
    for t in set(read_table(spark, root, "trades").collect()):
        for side in "ab":
            amount = t[f"token_{side}_amount_raw"]
            if t.category == "DEX" and t.usd_amount is not None and bytes(t[f"token_{side}_address"]) == token and amount:
                price, hour = t.usd_amount * 1e18 / float(amount), t.block_time.replace(minute=0, second=0, microsecond=0)
                prices.append((bytes(t.tx_hash), t.evt_index, side, price))
                by_token[hour, token].append(price)
                by_label[hour, bytes(t.token_a_address)].append(price)
    got = [(bytes(r.tx_hash), r.evt_index, r.side, r.price) for r in trades.trade_usd_prices(spark, root).collect()]
    assert sorted(r[:3] for r in got) == sorted(r[:3] for r in prices)
    assert sorted(r[3] for r in got) == pytest.approx(sorted(r[3] for r in prices))
    for report, groups in ((trades.hourly_median_trade_price, by_token), (trades.hourly_median_trade_price_as_written, by_label)):
        rows = {(r.hour, bytes(r.contract_address)): (r.median_price, r.sample_size) for r in report(spark, root).collect()}
        assert rows.keys() == groups.keys()
        for key, values in groups.items():
            assert rows[key] == (pytest.approx(median(values)), len(values))


def test_daily_volume_beyond_38_digits(spark):
    day, names = dt.datetime(2024, 5, 1, 12), SCHEMAS["logs"].names
    row = dict(chain="c", log_index=0, block_time=day, block_date=day.date(), block_number=1, topic1=TRANSFER_SIGNATURE,
               topic2=bytes(31) + b"a", topic3=bytes(31) + b"b", topic4=None)
    rows = [row | dict(tx_hash=bytes([k]), contract_address=c, data=amount.to_bytes(32, "big"))
            for k, (c, amount) in enumerate([(b"x" * 20, 6 * 10**37), (b"x" * 20, 6 * 10**37), (b"y" * 20, 5)])]
    logs = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMAS["logs"])
    tokens = spark.createDataFrame([(b"x" * 20, "X", 18), (b"y" * 20, "Y", 0)], SCHEMAS["tokens"])
    volumes = {r.symbol: r.volume for r in daily_token_transfer_volume(logs, tokens).collect()}
    assert volumes == {"X": pytest.approx(1.2e20), "Y": 5.0}
