"""Joining arriving logs and transactions: any order, late and repeated rows, restarts."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from ledgerframe.sources.schemas import SCHEMAS
from ledgerframe.streaming.callers import read_events_with_callers, start_caller_join

DAY = dt.datetime(2024, 5, 20)


def log(tx: bytes, index: int, at: dt.datetime = DAY, contract: bytes = b"c" * 20) -> dict:
    return dict(chain="x", tx_hash=tx, log_index=index, block_time=at, block_date=at.date(), block_number=1, contract_address=contract, topic1=b"t")


def transaction(tx: bytes, sender: bytes = b"s" * 20, price: int | None = 10**9) -> dict:
    return dict(chain="x", hash=tx, block_time=DAY, block_date=DAY.date(), block_number=1, gas_price=price and Decimal(price), gas_used=21000, success=True, **{"from": sender})


def test_events_find_their_transaction_in_any_order(spark, tmp_path):
    def arrive(number: int, logs: list[dict], transactions: list[dict]) -> dict:
        for name, rows in (("logs", logs), ("transactions", transactions)):
            schema = SCHEMAS[name]
            frame = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
            frame.write.parquet(f"{tmp_path}/{name}/{number}")
        query = start_caller_join(spark, f"{tmp_path}/logs/*", f"{tmp_path}/transactions/*", f"{tmp_path}/events", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        rows = read_events_with_callers(spark, f"{tmp_path}/events").collect()
        found = {(bytes(r.tx_hash), r.log_index): (r.matched, r.tx_from and bytes(r.tx_from)[:1], r.fee) for r in rows}
        assert len(found) == len(rows)
        return found

    fee = 21000 / 1e9
    first = arrive(0, [log(b"early log", 0), log(b"early log", 0), log(b"both", 1)], [transaction(b"both"), transaction(b"early transaction")])
    assert first == {(b"early log", 0): (False, None, None), (b"both", 1): (True, b"s", fee)}
    # An event from months before, a known event again, and a known transaction again with another sender.
    later = arrive(1, [log(b"early transaction", 5, DAY - dt.timedelta(days=90)), log(b"both", 1), log(b"alone", 2)],
                   [transaction(b"early log", price=None), transaction(b"both", sender=b"z" * 20)])
    assert later == {(b"early log", 0): (True, b"s", None), (b"both", 1): (True, b"s", fee),
                     (b"early transaction", 5): (True, b"s", fee), (b"alone", 2): (False, None, None)}
    assert arrive(2, [], []) == later


def test_a_day_is_written_to_one_file(spark, tmp_path):
    for name, rows in (("logs", [log(bytes([k]), k) for k in range(40)]), ("transactions", [transaction(bytes([k])) for k in range(40)])):
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{tmp_path}/{name}/0")
    start_caller_join(spark, f"{tmp_path}/logs/*", f"{tmp_path}/transactions/*", f"{tmp_path}/events", f"{tmp_path}/checkpoint").awaitTermination()
    assert read_events_with_callers(spark, f"{tmp_path}/events").where("matched").count() == 40
    assert len(glob.glob(f"{tmp_path}/events/*/*/*.parquet")) == 1
