"""Column functions on hand-built rows: amounts, hex codecs, checksums."""

from __future__ import annotations

import pytest
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerframe.functions import (
    address_from_prefixed,
    address_from_suffix,
    address_text,
    from_hex,
    to_hex,
    uint256_decimal,
    uint256_double,
    uint256_text,
)
from ledgerframe.functions.keccak import checksum_address, checksum_text, keccak256

WORDS = [0, 1, 2**64 - 1, 2**64, 10**38 - 1, 10**38, 2**128, 2**255 + 12345, 2**256 - 1]


def _word_df(spark, values):
    rows = [(None if v is None else v.to_bytes(32, "big"),) for v in values]
    return spark.createDataFrame(rows, StructType([StructField("d", BinaryType())]))


def test_uint256_forms_on_boundaries(spark):
    df = _word_df(spark, WORDS)
    got = df.select(uint256_text("d").alias("t"), uint256_decimal("d").alias("x"),
                    uint256_double("d").alias("f")).collect()
    for v, row in zip(WORDS, got):
        assert row.t == str(v)
        assert (row.x is None) == (v >= 10**38)
        if v < 10**38:
            assert int(row.x) == v
        assert row.f == pytest.approx(float(v), rel=1e-15)


def test_uint256_short_and_missing_words(spark):
    rows = [(None,), (b"",), (b"\x01\x00",), (bytes(33),), (b"\x01" + bytes(32),)]
    df = spark.createDataFrame(rows, StructType([StructField("d", BinaryType())]))
    got = df.select(uint256_text("d"), uint256_decimal("d"), uint256_double("d")).collect()
    assert got[0] == (None, None, None)
    assert got[1] == (None, None, None)
    assert got[2][0] == "256" and int(got[2][1]) == 256 and got[2][2] == 256.0
    assert got[3][0] == "0" and int(got[3][1]) == 0
    assert got[4][1] is None and got[4][2] == pytest.approx(float(2**256), rel=1e-15)


def test_hex_round_trip_and_errors(spark):
    df = spark.createDataFrame([("00ff10",), ("ABcd",), (None,)], "h string")
    got = df.select(to_hex(from_hex("h")).alias("r")).collect()
    assert [r.r for r in got] == ["00ff10", "abcd", None]
    for bad in ("abc", "zz"):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "h string").select(from_hex("h")).collect()


def test_address_text_parsers(spark):
    forty = "5aaeb6053f3e94c9b9a09f33669435e7ef1beaed"
    rows = [(forty,), ("0x" + forty.upper(),), ("  0x" + forty,), (forty + " ",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(address_from_suffix("t").alias("s"), address_from_prefixed("t").alias("p")).collect()
    addr = bytes.fromhex(forty)
    assert got[0].s == addr and got[0].p == addr[1:]
    assert got[1].s == addr and got[1].p == addr
    assert got[2].s == addr and got[2].p is None
    assert got[3].s is None
    assert got[4].s is None and got[4].p is None


def test_address_text_of_null_topic_is_bare_prefix(spark):
    schema = StructType([StructField("t", BinaryType())])
    word = bytes(12) + bytes.fromhex("aa" * 20)
    got = spark.createDataFrame([(word,), (None,)], schema).select(address_text("t").alias("a")).collect()
    assert [r.a for r in got] == ["0x" + "aa" * 20, "0x"]


def test_keccak_known_vectors():
    assert keccak256(b"").hex() == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert keccak256(b"Transfer(address,address,uint256)").hex() == (
        "ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef")
    # Multi-block input (longer than one 136-byte block).
    assert len(keccak256(b"x" * 500)) == 32


def test_checksum_addresses(spark):
    samples = ["0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed", "0x880DEce2Ac6AcA85C14f7e7f16b3f0a4B59Bc3A0",
               "0x41449BD924030deD1e074d454FE354d8e562fcF1", "0xFf8D58f85a4f7199c4b9461F787cD456Ad30e594"]
    for s in samples:
        assert checksum_text(bytes.fromhex(s[2:])) == s
    schema = StructType([StructField("a", BinaryType())])
    df = spark.createDataFrame([(bytes.fromhex(s[2:]),) for s in samples] + [(None,), (b"\x01",)], schema)
    got = [r.c for r in df.select(checksum_address("a").alias("c")).collect()]
    assert got == samples + [None, None]


def test_key_to_address_known_vector_and_seeded_accounts(spark):
    from ledgerframe.operators.accounts import addresses_of, synthetic_accounts

    # Private key 1 is a well-known test key; it must never hold funds.
    assert addresses_of(["%064x" % 1]) == ["0x7E5F4552091A69125d5DfCb7b8C2659029395Bdf"]
    first = synthetic_accounts(spark, n=7, seed=3).collect()
    again = synthetic_accounts(spark, n=7, seed=3).collect()
    assert first == again and len({r.private_key for r in first}) == 7
    assert all(len(r.private_key) == 64 and r.public_address.startswith("0x") for r in first)
    assert all(checksum_text(bytes.fromhex(r.public_address[2:])) == r.public_address for r in first)
