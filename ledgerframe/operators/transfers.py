"""Selecting and decoding token transfer events from raw logs.

A transfer is a log whose first topic is the Keccak-256 hash of
``Transfer(address,address,uint256)``; its second and third topics carry
the sender and recipient in their last 20 bytes and ``data`` carries the
amount as an unsigned 256-bit word.  Non-fungible transfers share the
signature, carry the item id in ``topic4`` and have empty data.

Raw log tables hold exact copies of some events.  Rows that agree on
``(chain, tx_hash, log_index)`` are copies, so every operator here removes
repeats with ``distinct`` over the projected columns (which include that
key).  That runs as a hash aggregate with map-side combining, after the
filters have been pushed into the scan and unused columns pruned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.codec import address_text, padded_word, topic_address
from ledgerframe.functions.uint256 import uint256_decimal, uint256_double
from ledgerframe.functions.units import scale_amount
from ledgerframe.sources.tables import as_timestamp

# Keccak-256 of "Transfer(address,address,uint256)", the event signature.
TRANSFER_SIGNATURE = bytes.fromhex("ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef")
ZERO_ADDRESS = bytes(20)
EVENT_KEY = ("chain", "tx_hash", "log_index")


def lookback_interval(lookback: str) -> Column:
    """An interval literal such as ``"2 weeks"``, ``"7 days"`` or ``"1 month"``.

    Months and years subtract by the calendar, so one month before
    2024-03-31 is 2024-02-29.
    """
    return F.expr(f"INTERVAL {lookback}")


def filter_events(logs: DataFrame, signature: bytes = TRANSFER_SIGNATURE,
                  contract: bytes | None = None) -> DataFrame:
    """Logs of one event signature, optionally from one emitting contract."""
    cond = F.col("topic1") == F.lit(bytes(signature))
    if contract is not None:
        cond = cond & (F.col("contract_address") == F.lit(bytes(contract)))
    return logs.where(cond)


def lookback_bounds(as_of, lookback: str | None) -> tuple[Column | None, Column]:
    """(exclusive lower bound or None, inclusive upper bound) of a window."""
    upper = as_timestamp(as_of)
    lower = None if lookback is None else upper - lookback_interval(lookback)
    return lower, upper


def filter_lookback(df: DataFrame, as_of, lookback: str | None, time_col: str = "block_time",
                    date_col: str | None = None) -> DataFrame:
    """Rows with ``as_of - lookback < time <= as_of``; NULL times are dropped.

    ``date_col`` names a column that is known to hold the day of the time, as
    ``block_date`` does in ingested tables.  The window is then repeated on
    it, so whole days are pruned before any file is opened.  Raw tables may
    hold rows whose day is wrong; leave it out for them.
    """
    lower, upper = lookback_bounds(as_of, lookback)
    cond = F.col(time_col) <= upper
    if lower is not None:
        cond = cond & (F.col(time_col) > lower)
    if date_col:
        cond = cond & (F.col(date_col) <= F.to_date(upper))
        if lower is not None:
            cond = cond & (F.col(date_col) >= F.to_date(lower))
    return df.where(cond)


def filter_participant(logs: DataFrame, wallet: bytes, side: str, strict_padding: bool = True) -> DataFrame:
    """Logs whose sender (``side="from"``) or recipient (``"to"``) is the wallet.

    With strict padding the topic must equal the zero-padded word of the
    wallet, a plain binary equality that Parquet can push down.  Without
    it only the last 20 bytes are compared, whatever the padding.
    """
    topic = {"from": "topic2", "to": "topic3"}[side]
    if strict_padding:
        return logs.where(F.col(topic) == padded_word(wallet))
    return logs.where(topic_address(topic) == F.lit(bytes(wallet)))


def transfer_logs(logs: DataFrame, chain: str | None = None, contract: bytes | None = None) -> DataFrame:
    """Transfer-signature logs, optionally of one chain and one token."""
    if chain is not None:
        logs = logs.where(F.col("chain") == F.lit(chain))
    return filter_events(logs, TRANSFER_SIGNATURE, contract)


def with_amounts(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Add ``amount_raw`` (exact, NULL at or above 10^38) and ``amount_double``."""
    return (df.withColumn("amount_raw", uint256_decimal(data_col))
              .withColumn("amount_double", uint256_double(data_col)))


def decoded_transfers(logs: DataFrame) -> DataFrame:
    """Distinct transfer events of every chain, decoded.

    Columns: chain, block_time, block_date, tx_hash, log_index,
    contract_address, from, to, amount_raw, amount, has_topic4.  ``from``
    and ``to`` are the last 20 bytes of the topics (NULL when the topic
    is NULL); ``amount`` is the unscaled value as a double.
    """
    events = filter_events(logs).select(
        "chain", "block_time", "block_date", "tx_hash", "log_index", "contract_address",
        topic_address("topic2").alias("from"), topic_address("topic3").alias("to"),
        uint256_decimal("data").alias("amount_raw"), uint256_double("data").alias("amount"),
        F.col("topic4").isNotNull().alias("has_topic4"),
    )
    return events.distinct()


def token_transfer_listing(logs: DataFrame, chain: str, token: bytes, as_of,
                           decimals: int = 18, lookback: str | None = "2 weeks") -> DataFrame:
    """One token's transfers in a window, with text addresses and scaled amounts."""
    rows = filter_lookback(transfer_logs(logs, chain, token), as_of, lookback)
    return rows.select(
        "tx_hash", "log_index", "block_time",
        address_text("contract_address").alias("contract_address"),
        F.col("topic1").alias("method_identifier"),
        address_text("topic2").alias("from"), address_text("topic3").alias("to"),
        (uint256_double("data") / F.pow(F.lit(10.0), F.lit(float(decimals)))).alias("amount"),
    ).distinct()


def transfer_legs(events: DataFrame, from_col: str = "from", to_col: str = "to",
                  amount_col: str = "amount_raw", keep: tuple[str, ...] = ()) -> DataFrame:
    """Both sides of each transfer as signed legs, from a single scan.

    Each event gives an incoming leg (``address`` = recipient, ``delta`` =
    +amount, ``direction`` = "in") and an outgoing one (sender, -amount,
    "out").  A self-transfer therefore nets to zero.  Columns listed in
    ``keep`` are carried along.
    """
    def q(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    # One SQL expression: Spark parses it in a single call.
    amt = q(amount_col)
    legs = F.expr(
        f"inline(array("
        f"named_struct('address', {q(to_col)}, 'delta', {amt}, 'direction', 'in'), "
        f"named_struct('address', {q(from_col)}, "
        f"'delta', CAST(CAST(0 AS DECIMAL(38,0)) - {amt} AS DECIMAL(38,0)), 'direction', 'out')))")
    return events.select(*keep, legs)


def scaled(raw: Column | str, decimals) -> Column:
    """Raw base units to whole units as a double."""
    return scale_amount(raw, decimals)
