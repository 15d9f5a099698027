"""The contract-versus-wallet model learns from rows where behaviour separates the classes.

Every address and hash here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_root
from ledgerframe.operators import model
from ledgerframe.operators.transfers import TRANSFER_SIGNATURE
from ledgerframe.plans.model import address_type_model
from ledgerframe.sources.schemas import LOGS, TRACES, TRANSACTIONS
from ledgerframe.sources.tables import read_table


def _addr(i: int) -> bytes:
    return i.to_bytes(20, "big")


def test_held_out_accuracy_on_separable_rows(spark):
    t = dt.datetime(2024, 5, 1)
    contracts = [_addr(10_000 + i) for i in range(150)]
    wallets = [_addr(20_000 + i) for i in range(150)]
    logs, txs, traces = [], [], []
    n = 0
    for i, c in enumerate(contracts):
        traces.append((n.to_bytes(32, "big"), "ethereum", t, t.date(), "create", wallets[i], None, c,
                       Decimal(0), True))
        for k in range(3 + i % 4):
            n += 1
            w = wallets[(i + k) % len(wallets)]
            # The contract emits a transfer event inside a transaction a wallet sends to it.
            logs.append((n.to_bytes(32, "big"), "ethereum", t, t.date(), n, 0, c, TRANSFER_SIGNATURE,
                         bytes(12) + w, bytes(12) + wallets[(i + k + 1) % len(wallets)], None,
                         (10**18).to_bytes(32, "big")))
            txs.append((n.to_bytes(32, "big"), "ethereum", t, t.date(), n, w, c, Decimal(0), Decimal(10**9),
                        50_000, True))
    features = model.address_features(spark.createDataFrame(logs, LOGS), spark.createDataFrame(txs, TRANSACTIONS))
    labelled = model.with_creation_label(features, spark.createDataFrame(traces, TRACES))
    scored = model.fit_address_type_model(labelled)
    test = scored.where("held_out")
    acc = test.agg(F.avg((F.col("is_contract") == (F.col("score") > 0.5)).cast("double"))).first()[0]
    assert test.count() > 20
    assert acc >= 0.95


def test_held_out_contracts_rank_above_other_addresses(spark):
    """Measured on addresses of the later delivery: earlier created contracts behave like any address."""
    root = data_root("sf0.01")
    scored = address_type_model(spark, root)
    assert 0.1 < scored.agg(F.avg(F.col("held_out").cast("int"))).first()[0] < 0.3
    later = read_table(spark, root, "june_transactions").select("chain", F.explode(F.array("from", "to")).alias("address"))
    held_out = scored.where("held_out").join(later, ["chain", "address"], "left_semi").toPandas()
    ranks, made = held_out.score.rank(), held_out.is_contract
    assert (ranks[made].sum() - made.sum() * (made.sum() + 1) / 2) / (made.sum() * (~made).sum()) >= 0.85
