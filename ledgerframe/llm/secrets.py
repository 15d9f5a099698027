"""Finding credentials in documents, confirmed by their structure.

Three patterns find secrets by how they are written: assignments such as
``api_key = ...``, cloud access key ids, and long hexadecimal strings.  Other
secrets look like any base64 or hex run, so such runs are decoded and
reported only if the bytes parse: private keys as nested ASN.1 lengths,
OpenSSH keys as length-prefixed fields, and signed tokens by their header.
Keys are also found inside JSON strings, where line breaks are written out as
``\\n``, in indented blocks, and as hex in upper case.
"""

from __future__ import annotations

import binascii
import json
import re
from base64 import urlsafe_b64decode

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "token", "key", "ssh_key")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Matches begin where a run begins and never give characters back, so a long run is read once.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{12,}+)\.([A-Za-z0-9_-]{2,}+)\.([A-Za-z0-9_-]{16,}+)")
#: Hex in either case that opens like the ASN.1 sequence of a private key: its length, then a version of 0 or 1.
_HEX_KEY = re.compile(r"30(?:[0-7][0-9a-f]|81[0-9a-f]{2}|82[0-9a-f]{4}|83[0-9a-f]{6}|84[0-9a-f]{8})02(?:01|8[1-4](?:00)*01)0[01][0-9a-f]{18,}", re.I | re.A)
#: What may stand between two parts of wrapped base64: a line break, real or written out, with indentation, or an escaped slash's mark.
_BREAK = r"(?:[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*|\\+(?=/))"
#: Base64 of at least 32 characters, also wrapped over lines, that opens like an ASN.1 sequence or an OpenSSH key.
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-P]|b3BlbnNzaC1r)(?:[A-Za-z0-9+/]|\\+(?=/)){30,}"
                     rf"(?:{_BREAK}[A-Za-z0-9+/]+)*={{0,2}}")
#: The parts of a wrapped run: written-out line breaks, and base64 as the first group.
_PARTS = re.compile(r"\\+[rn]|([A-Za-z0-9+/]+)")


def _asn1_length(data: bytes, at: int) -> tuple[int, int] | None:
    """Start and end of the value whose length octets begin at ``at``."""
    if at >= len(data):
        return None
    size, at = data[at], at + 1
    if size >= 0x80:
        octets = size & 0x7F
        if not 1 <= octets <= 4 or at + octets > len(data):
            return None
        size, at = int.from_bytes(data[at:at + octets], "big"), at + octets
    return (at, at + size) if at + size <= len(data) else None


def is_private_key(data: bytes) -> bool:
    """True for the ASN.1 sequence of a private key: a small version, then numbers, an algorithm or key bytes.

    The nested lengths must fill the sequence exactly.
    """
    outer = _asn1_length(data, 1) if data[:1] == b"\x30" else None
    if outer is None or outer[1] - outer[0] < 16:
        return False
    at, tags = outer[0], []
    while at < outer[1]:
        inner = _asn1_length(data, at + 1)
        if inner is None or inner[1] > outer[1]:
            return False
        tags.append((data[at], data[inner[0]:inner[1]]))
        at = inner[1]
    version = tags[0][0] == 0x02 and len(tags[0][1]) == 1 and tags[0][1][0] <= 1
    kinds = [tag for tag, _ in tags[1:]]
    rsa, wrapped, curve = len(kinds) >= 8 and set(kinds[:8]) == {0x02}, kinds[:2] == [0x30, 0x04], kinds[:1] == [0x04]
    return version and (rsa or wrapped or curve)


def is_openssh_key(data: bytes) -> bool:
    """True if the OpenSSH magic is followed by cipher, key derivation, options and a key count."""
    magic = b"openssh-key-v1\0"
    at = len(magic)
    if not data.startswith(magic):
        return False
    for _ in range(3):
        if at + 4 > len(data):
            return False
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at + 4 <= len(data) and 1 <= int.from_bytes(data[at:at + 4], "big") <= 16


def is_token_header(part: str) -> bool:
    """True if base64url text decodes to a JSON object that names a signature algorithm."""
    try:
        head = json.loads(urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except ValueError:
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str)


def _decoded(run: str) -> bytes:
    """The bytes of a base64 run, as far as its characters make whole groups of four."""
    run = "".join(m[1] or "" for m in _PARTS.finditer(run))
    run = run[:-1] if len(run) % 4 == 1 else run
    try:
        return binascii.a2b_base64(run + "=" * (-len(run) % 4))
    except binascii.Error:
        return b""


def _key_end(run: str, data: bytes) -> int:
    """Where the key in a base64 run ends; words on the lines below it can look like more of it."""
    left = -(-_asn1_length(data, 1)[1] * 4 // 3)
    for m in _PARTS.finditer(run):
        if len(m[1] or "") >= left:
            end = m.start() + left
            return end + len(run[end:]) - len(run[end:].lstrip("="))
        left -= len(m[1] or "")
    return len(run)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of all findings by start, then kind; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8] if "=" in text or ":" in text else []
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(m.start(), 4, m.end()) for m in _HEX_KEY.finditer(text) if is_private_key(bytes.fromhex(m[0][:len(m[0]) // 2 * 2]))]
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in _TOKEN.finditer(text) if is_token_header(m[1])]
    for m in _BASE64.finditer(text):
        data = _decoded(m[0])
        if is_private_key(data):
            found.append((m.start(), 4, m.start() + _key_end(m[0], data)))
        elif is_openssh_key(data):
            found.append((m.start(), 5, m.end()))
    return sorted(found)


def with_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) in code points, by start and then kind.

    The whole text is searched, and each kind's findings never overlap.  Null
    and empty texts have none; a ``secrets`` column is replaced, and all other
    columns and rows stay.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def secrets(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text or "")] for text in texts])

    return docs.withColumn("secrets", secrets.asNondeterministic()(F.col(text_column)))
