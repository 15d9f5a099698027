"""Declared schemas of the raw chain tables.

Tables are always read with these schemas, never inferred, so a file
with a missing or retyped column fails loudly instead of silently
changing a report.  Addresses are 20-byte binary, hashes and topics
32-byte binary, raw token amounts ``DECIMAL(38,0)`` in base units, and
times UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 0)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOGS = _schema(
    ("tx_hash", BinaryType()), ("chain", StringType()), ("block_time", TimestampType()),
    ("block_date", DateType()), ("block_number", LongType()), ("log_index", IntegerType()),
    ("contract_address", BinaryType()), ("topic1", BinaryType()), ("topic2", BinaryType()),
    ("topic3", BinaryType()), ("topic4", BinaryType()), ("data", BinaryType()),
)

TRANSACTIONS = _schema(
    ("hash", BinaryType()), ("chain", StringType()), ("block_time", TimestampType()),
    ("block_date", DateType()), ("block_number", LongType()), ("from", BinaryType()),
    ("to", BinaryType()), ("value", AMOUNT), ("gas_price", AMOUNT), ("gas_used", LongType()),
    ("success", BooleanType()),
)

TRACES = _schema(
    ("tx_hash", BinaryType()), ("chain", StringType()), ("block_time", TimestampType()),
    ("block_date", DateType()), ("type", StringType()), ("from", BinaryType()),
    ("to", BinaryType()), ("address", BinaryType()), ("value", AMOUNT), ("success", BooleanType()),
)

CONTRACTS = _schema(
    ("address", BinaryType()), ("chain", StringType()), ("namespace", StringType()),
    ("name", StringType()), ("base", BooleanType()), ("dynamic", BooleanType()),
    ("created_at", TimestampType()), ("updated_at", TimestampType()), ("abi", StringType()),
    ("code", BinaryType()),
)

TOKENS = _schema(("contract_address", BinaryType()), ("symbol", StringType()), ("decimals", IntegerType()))

PRICES = _schema(
    ("contract_address", BinaryType()), ("minute", TimestampType()), ("price", DoubleType()),
    ("decimals", IntegerType()), ("symbol", StringType()),
)

TRADES = _schema(
    ("tx_hash", BinaryType()), ("evt_index", IntegerType()), ("block_time", TimestampType()),
    ("block_date", DateType()), ("project", StringType()), ("category", StringType()),
    ("trader", BinaryType()), ("token_a_address", BinaryType()), ("token_b_address", BinaryType()),
    ("token_a_symbol", StringType()), ("token_b_symbol", StringType()),
    ("token_a_amount_raw", AMOUNT), ("token_b_amount_raw", AMOUNT), ("usd_amount", DoubleType()),
)

REGISTRATIONS = _schema(
    ("name", StringType()), ("owner", BinaryType()), ("cost", AMOUNT), ("expires", TimestampType()),
    ("evt_block_time", TimestampType()), ("evt_tx_hash", BinaryType()),
)

ADDRESS_LABELS = _schema(
    ("address", BinaryType()), ("type", StringType()), ("name", StringType()),
    ("author", StringType()), ("updated_at", TimestampType()),
)

ASSET_EVENTS = _schema(
    ("event_id", LongType()), ("asset", BinaryType()), ("evt_block_time", TimestampType()),
    ("evt_tx_hash", BinaryType()), ("platform", StringType()), ("amount_raw", AMOUNT),
)

WALLET_WATCHLIST = _schema(
    ("entry_id", LongType()), ("address_text", StringType()), ("note", StringType()),
    ("added_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "logs": LOGS,
    "transactions": TRANSACTIONS,
    "traces": TRACES,
    "contracts": CONTRACTS,
    "tokens": TOKENS,
    "prices": PRICES,
    "trades": TRADES,
    "registrations": REGISTRATIONS,
    "address_labels": ADDRESS_LABELS,
    "asset_events": ASSET_EVENTS,
    "wallet_watchlist": WALLET_WATCHLIST,
    # The next month's delivery, in the form of the tables it continues.
    "june_logs": LOGS,
    "june_transactions": TRANSACTIONS,
    "june_traces": TRACES,
}

#: Tables that hold rows of several chains in a ``chain`` column.
CHAIN_TABLES = ("logs", "transactions", "traces", "contracts")

#: The chains the tables cover.
CHAINS = ("ethereum", "polygon", "bsc")
