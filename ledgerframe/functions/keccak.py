"""Keccak-256 and mixed-case address checksums.

Spark ships SHA-1/SHA-2 but not Keccak-256, the hash behind Ethereum's
event signatures and the mixed-case address checksum (EIP-55).
``hashlib.sha3_256`` is the later FIPS-202 variant with a different
padding byte, so it cannot stand in.  The permutation below follows the
published Keccak specification and is vectorized with NumPy over a whole
Arrow batch: each of the 25 state lanes is an array holding that lane for
every message in the batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerframe.functions.codec import ColumnOrName, _col

_RATE = 136  # bytes absorbed per permutation for a 256-bit output


def _round_constants() -> list[int]:
    """Iota constants from the spec's degree-8 LFSR (x^8+x^6+x^5+x^4+1)."""
    constants = []
    r = 1
    for _ in range(24):
        c = 0
        for j in range(7):
            r = ((r << 1) ^ ((r >> 7) * 0x71)) % 256
            if r & 2:
                c |= 1 << ((1 << j) - 1)
        constants.append(c)
    return constants


def _rho_pi_steps() -> list[tuple[int, int, int]]:
    """(x, y, rotation) visited by the combined rho and pi steps."""
    steps = []
    x, y = 1, 0
    for t in range(24):
        x, y = y, (2 * x + 3 * y) % 5
        steps.append((x, y, ((t + 1) * (t + 2) // 2) % 64))
    return steps


_RC = np.array(_round_constants(), dtype=np.uint64)
_STEPS = _rho_pi_steps()


def _rol(v: np.ndarray, n: int) -> np.ndarray:
    if n == 0:
        return v
    return (v << np.uint64(n)) | (v >> np.uint64(64 - n))


def _permute(lanes: list[list[np.ndarray]]) -> list[list[np.ndarray]]:
    for rnd in range(24):
        c = [lanes[x][0] ^ lanes[x][1] ^ lanes[x][2] ^ lanes[x][3] ^ lanes[x][4] for x in range(5)]
        d = [c[(x + 4) % 5] ^ _rol(c[(x + 1) % 5], 1) for x in range(5)]
        lanes = [[lanes[x][y] ^ d[x] for y in range(5)] for x in range(5)]
        current = lanes[1][0]
        for x, y, rot in _STEPS:
            current, lanes[x][y] = lanes[x][y], _rol(current, rot)
        for y in range(5):
            row = [lanes[x][y] for x in range(5)]
            for x in range(5):
                lanes[x][y] = row[x] ^ (~row[(x + 1) % 5] & row[(x + 2) % 5])
        lanes[0][0] = lanes[0][0] ^ _RC[rnd]
    return lanes


def _pad(message: bytes) -> bytes:
    padded = bytearray(message) + b"\x01"
    padded += bytes((-len(padded)) % _RATE)
    padded[-1] |= 0x80
    return bytes(padded)


def _digest_same_length(blocks: np.ndarray) -> np.ndarray:
    """Digest for messages already padded to the same number of blocks.

    ``blocks`` is a uint8 array of shape (n_messages, n_blocks * RATE).
    Returns a uint8 array of shape (n_messages, 32).
    """
    n = blocks.shape[0]
    words = blocks.reshape(n, -1, _RATE).view("<u8")  # (n, n_blocks, 17)
    zero = np.zeros(n, dtype=np.uint64)
    lanes = [[zero.copy() for _ in range(5)] for _ in range(5)]
    for b in range(words.shape[1]):
        for i in range(_RATE // 8):
            x, y = i % 5, i // 5
            lanes[x][y] = lanes[x][y] ^ words[:, b, i]
        lanes = _permute(lanes)
    out = np.stack([lanes[0][0], lanes[1][0], lanes[2][0], lanes[3][0]], axis=1).astype("<u8")
    return out.view(np.uint8).reshape(n, 32)


def keccak256_many(messages: list[bytes]) -> list[bytes]:
    """Keccak-256 digests of many messages, vectorized across messages."""
    padded = [_pad(m) for m in messages]
    result: list[bytes | None] = [None] * len(messages)
    by_len: dict[int, list[int]] = {}
    for i, p in enumerate(padded):
        by_len.setdefault(len(p), []).append(i)
    for length, idx in by_len.items():
        arr = np.frombuffer(b"".join(padded[i] for i in idx), dtype=np.uint8).reshape(len(idx), length)
        digests = _digest_same_length(arr)
        for row, i in enumerate(idx):
            result[i] = digests[row].tobytes()
    return result  # type: ignore[return-value]


def keccak256(message: bytes) -> bytes:
    """Keccak-256 digest of one message."""
    return keccak256_many([message])[0]


def checksum_text(address: bytes) -> str:
    """EIP-55 mixed-case ``0x`` text of a 20-byte address."""
    return _checksum_many([address])[0]


def _checksum_many(addresses: list[bytes]) -> list[str]:
    lowers = [a.hex() for a in addresses]
    digests = keccak256_many([s.encode("ascii") for s in lowers])
    out = []
    for text, digest in zip(lowers, digests):
        nibbles = digest.hex()
        out.append("0x" + "".join(
            ch.upper() if ch in "abcdef" and int(nibbles[i], 16) >= 8 else ch
            for i, ch in enumerate(text)))
    return out


@pandas_udf(StringType())
def _checksum_udf(addresses: pd.Series) -> pd.Series:
    valid = addresses.map(lambda a: a is not None and len(a) == 20, na_action="ignore").fillna(False).astype(bool)
    out = pd.Series([None] * len(addresses), index=addresses.index, dtype=object)
    if valid.any():
        out[valid] = _checksum_many([bytes(a) for a in addresses[valid]])
    return out


def checksum_address(c: ColumnOrName) -> Column:
    """EIP-55 checksummed text of a 20-byte address column (NULL otherwise)."""
    return _checksum_udf(_col(c))
