"""Hex, address and topic codecs as Catalyst expressions.

Addresses are 20 raw bytes; topics are 32-byte words holding an address
in their last 20 bytes.  Text forms use lower-case hex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_literal(text: str) -> Column:
    """A binary literal from hex text, with or without a ``0x`` prefix."""
    digits = text[2:] if text[:2].lower() == "0x" else text
    return F.lit(bytes.fromhex(digits))


def to_hex(c: ColumnOrName) -> Column:
    """Bytes to lower-case hex text without a prefix; NULL stays NULL."""
    return F.lower(F.hex(_col(c)))


def is_hex(c: ColumnOrName) -> Column:
    """True when the text is an even number of hex digits (empty allowed)."""
    return _col(c).rlike("^([0-9a-fA-F]{2})*$")


def from_hex(c: ColumnOrName, strict: bool = True) -> Column:
    """Hex text of either case to bytes.

    Odd-length or non-hex text raises an error when ``strict``; otherwise
    it gives NULL.  NULL stays NULL.
    """
    text = _col(c)
    decoded = F.unhex(text)
    if strict:
        bad = F.raise_error(F.concat(F.lit("not an even-length hex string: "), text))
        return F.when(text.isNull(), F.lit(None).cast("binary")).when(is_hex(text), decoded).otherwise(bad)
    return F.when(is_hex(text), decoded)


def address_from_suffix(c: ColumnOrName, strict: bool = False) -> Column:
    """Address bytes from the last 40 characters of a text.

    Whatever precedes the last 40 characters is ignored.  Shorter text or
    a tail that is not 40 hex digits gives NULL (or an error if ``strict``).
    """
    text = _col(c)
    tail = F.substring(text, -40, 40)
    ok = (F.length(text) >= 40) & tail.rlike("^[0-9a-fA-F]{40}$")
    if strict:
        return F.when(text.isNull(), F.lit(None).cast("binary")).when(ok, F.unhex(tail)).otherwise(
            F.raise_error(F.concat(F.lit("not an address: "), text)))
    return F.when(ok, F.unhex(tail))


def address_from_prefixed(c: ColumnOrName, strict: bool = False) -> Column:
    """Bytes of the text after dropping its first two characters, unchecked.

    Unprefixed text therefore loses a byte.  A remainder that is not an
    even number of hex digits gives NULL (or an error if ``strict``).
    """
    rest = F.substring(_col(c), 3, 1 << 30)
    return from_hex(rest, strict=strict)


def topic_address(c: ColumnOrName) -> Column:
    """The last 20 bytes of a topic word (the address it carries)."""
    return F.substring(_col(c), -20, 20)


def padded_word(address: bytes) -> Column:
    """The 32-byte topic word of an address: 12 zero bytes then the address."""
    return F.lit(bytes(12) + bytes(address))


def address_text(c: ColumnOrName) -> Column:
    """``0x`` plus lower-case hex of the last 20 bytes; NULL gives ``0x``."""
    return F.concat_ws("", F.lit("0x"), to_hex(topic_address(c)))


def bytea_text(c: ColumnOrName) -> Column:
    """Text of bytes in the ``\\x`` escape form: backslash, x, lower-case hex."""
    return F.concat(F.lit("\\x"), to_hex(c))
