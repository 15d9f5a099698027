"""Key-to-address derivation and seeded test accounts.

An Ethereum address is the last 20 bytes of the Keccak-256 hash of the
uncompressed secp256k1 public key (64 bytes, without the 0x04 prefix),
written in EIP-55 mixed case.  Spark has no elliptic-curve arithmetic, so
the scalar multiplication runs in an Arrow-batched pandas UDF using
Python integers, and the hashing is vectorized across the batch.

The accounts made by ``synthetic_accounts`` come from a seed, so task
retries give the same keys.  They are predictable test data and must
never hold funds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerframe.functions.codec import ColumnOrName, _col
from ledgerframe.functions.keccak import _checksum_many, keccak256_many

# secp256k1 domain parameters as published in SEC 2 (field prime, group
# order, and the generator's coordinates).
_P = 0xFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFEFFFFFC2F
_N = 0xFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFEBAAEDCE6AF48A03BBFD25E8CD0364141
_GX = 0x79BE667EF9DCBBAC55A06295CE870B07029BFCDB2DCE28D959F2815B16F81798
_GY = 0x483ADA7726A3C4655DA4FBFC0E1108A8FD17B448A68554199C47D08FFB10D4B8


def _add(a, b):
    if a is None:
        return b
    if b is None:
        return a
    (x1, y1), (x2, y2) = a, b
    if x1 == x2 and (y1 + y2) % _P == 0:
        return None
    if a == b:
        lam = 3 * x1 * x1 * pow(2 * y1, -1, _P) % _P
    else:
        lam = (y2 - y1) * pow(x2 - x1, -1, _P) % _P
    x3 = (lam * lam - x1 - x2) % _P
    return x3, (lam * (x1 - x3) - y1) % _P


def public_key(secret: int) -> bytes:
    """Uncompressed public key (x || y, 64 bytes) of a private key in [1, n-1]."""
    if not 0 < secret < _N:
        raise ValueError("private key out of range")
    point, addend = None, (_GX, _GY)
    while secret:
        if secret & 1:
            point = _add(point, addend)
        addend = _add(addend, addend)
        secret >>= 1
    return point[0].to_bytes(32, "big") + point[1].to_bytes(32, "big")


def addresses_of(private_keys_hex: list[str]) -> list[str]:
    """Checksummed addresses of hex private keys."""
    pubs = [public_key(int(k, 16)) for k in private_keys_hex]
    return _checksum_many([d[-20:] for d in keccak256_many(pubs)])


@pandas_udf(StringType())
def _address_udf(keys: pd.Series) -> pd.Series:
    out = pd.Series([None] * len(keys), index=keys.index, dtype=object)
    valid = keys.notna()
    if valid.any():
        out[valid] = addresses_of(list(keys[valid]))
    return out


def derive_address(key_col: ColumnOrName) -> Column:
    """EIP-55 address of a column of 64-digit hex private keys (NULL stays NULL)."""
    return _address_udf(_col(key_col))


def derive_addresses(df: DataFrame, key_col: str) -> DataFrame:
    """Add ``public_address`` for every private key in ``key_col``."""
    return df.withColumn("public_address", derive_address(key_col))


def synthetic_accounts(spark: SparkSession, n: int = 5, seed: int = 0) -> DataFrame:
    """``n`` seeded key/address pairs: public_address, private_key (64 hex digits)."""
    keys = spark.range(n).select(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
                                 .alias("private_key"))
    return derive_addresses(keys, "private_key").select("public_address", "private_key")
