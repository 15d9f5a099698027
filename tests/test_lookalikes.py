"""Look-alike addresses of a wallet's contacts, on a few transfers."""

from __future__ import annotations

import datetime as dt
import re

from ledgerframe.operators.lookalikes import lookalike_addresses

START = dt.datetime(2024, 5, 1)
SCHEMA = "chain string, tx_hash binary, log_index int, block_time timestamp, `from` binary, `to` binary, paid boolean"


def address(middle: int) -> bytes:
    return b"\xab\xcd" + bytes([middle]) * 16 + b"\x12\x34"


def transfers_of(spark, *rows):
    return spark.createDataFrame([(chain, bytes([k]), 0, None if hour is None else START + dt.timedelta(hours=hour), sender, recipient, paid)
                                  for k, (chain, hour, sender, recipient, paid) in enumerate(rows)], SCHEMA)


def test_lookalikes_in_both_directions_and_rows_without_a_chain_address_or_time(spark):
    """Transfers made up for the test: a contact, two imitations of it, and rows that name nobody or no time."""
    wallet, contact, first, second, other = b"w" * 20, address(1), address(2), address(3), b"o" * 20
    transfers = transfers_of(
        spark, ("c", 0, wallet, contact, True), ("c", 5, wallet, contact, True), ("c", 2, first, wallet, False), ("c", 3, wallet, first, True),
        ("c", 4, wallet, first, True), ("c", 4, wallet, second, False), ("c", 1, wallet, other, True), ("d", 9, wallet, second, True),
        (None, 0, wallet, contact, True), (None, 1, wallet, first, True), ("c", 1, None, contact, True), ("c", 1, wallet, None, True),
        ("c", None, wallet, address(4), True), ("c", 9, contact, other, True))
    found = {(r.chain, bytes(r.wallet), bytes(r.contact), bytes(r.lookalike), (r.seen_at - START).seconds // 3600, r.n_paid)
             for r in lookalike_addresses(transfers).collect()}
    assert found == {("c", wallet, contact, first, 2, 2), ("c", wallet, contact, second, 4, 0), ("c", wallet, first, second, 4, 0)}
    assert lookalike_addresses(transfers.limit(0)).collect() == []


def test_partners_are_dealt_by_their_digits_only_once(spark):
    """Contacts and look-alikes come from the same rows, so these are read and dealt once."""
    plan = lookalike_addresses(transfers_of(spark, ("c", 0, b"w" * 20, address(1), True)))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(", plan)) == 2
    assert len(re.findall(r"Exchange hashpartitioning\(chain#\d+, wallet#\d+, digits#\d+, ", plan)) == 1
