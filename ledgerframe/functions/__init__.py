"""Column expressions used throughout the operators.

All of them are native Catalyst expressions except the Keccak-based
checksum and the arbitrary-length integer text, which run as Arrow-batched
pandas UDFs because Spark has neither a Keccak hash nor integers wider
than 38 digits.
"""

from ledgerframe.functions.codec import (
    address_from_prefixed,
    address_from_suffix,
    address_text,
    bytea_text,
    from_hex,
    hex_literal,
    is_hex,
    padded_word,
    to_hex,
    topic_address,
)
from ledgerframe.functions.uint256 import (
    uint256_decimal,
    uint256_double,
    uint256_text,
)
from ledgerframe.functions.units import scale_amount, time_bucket, utc_day

__all__ = [
    "address_from_prefixed",
    "address_from_suffix",
    "address_text",
    "bytea_text",
    "from_hex",
    "hex_literal",
    "is_hex",
    "padded_word",
    "scale_amount",
    "time_bucket",
    "to_hex",
    "topic_address",
    "uint256_decimal",
    "uint256_double",
    "uint256_text",
    "utc_day",
]
