"""Whole-table decoders checked against Python's arbitrary-precision integers."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from ledgerframe.plans import logs

SIG = bytes.fromhex("ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_uint256_decode_matches_python_ints(spark, scale):
    root = data_root(scale)
    table = pq.read_table(f"{root}/logs.parquet", columns=["tx_hash", "log_index", "topic1", "data"]).to_pylist()
    expected = sorted(
        (r["tx_hash"], r["log_index"], None if not r["data"] else int.from_bytes(r["data"], "big"))
        for r in table if r["topic1"] == SIG)
    got = logs.uint256_decode(spark, root).collect()
    assert len(got) == len(expected)
    rows = sorted(((bytes(r.tx_hash), r.log_index, r) for r in got), key=lambda t: (t[0], t[1], t[2].value_text or ""))
    exp = sorted(expected, key=lambda t: (t[0], t[1], "" if t[2] is None else str(t[2])))
    for (h, i, r), (eh, ei, v) in zip(rows, exp):
        assert (h, i) == (eh, ei)
        if v is None:
            assert r.value_text is None and r.value_decimal is None and r.value_double is None
            continue
        assert r.value_text == str(v)
        assert (r.value_decimal is None) == (v >= 10**38)
        if v < 10**38:
            assert int(r.value_decimal) == v
        assert r.value_double == float(v)


def test_nft_item_ids_are_decimal_text(spark):
    root = data_root("sf0.01")
    table = pq.read_table(f"{root}/logs.parquet", columns=["topic1", "topic4"]).to_pylist()
    expected = {str(int.from_bytes(r["topic4"], "big")) for r in table if r["topic1"] == SIG and r["topic4"]}
    got = {r.token_id for r in logs.nft_transfer_listing(spark, root).collect()}
    assert got == expected
