"""Token metadata: one row per contract, normalized symbols, checksums.

The token list can name a contract twice with different symbols.  Joining
it as is would multiply transfer rows, so joins go through
``listed_tokens``, which keeps one row per contract: the smallest symbol
by bytes (NULL last), then the smallest decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.codec import topic_address
from ledgerframe.functions.keccak import checksum_address
from ledgerframe.functions.uint256 import uint256_decimal, uint256_double
from ledgerframe.functions.units import exact_sum, scale_amount
from ledgerframe.operators.transfers import transfer_logs


def listed_tokens(tokens: DataFrame) -> DataFrame:
    """One row per contract_address: contract_address, symbol, decimals, n_listings."""
    w = Window.partitionBy("contract_address").orderBy(
        F.col("symbol").asc_nulls_last(), F.col("decimals").asc_nulls_last())
    counted = tokens.withColumn("n_listings", F.count(F.lit(1)).over(Window.partitionBy("contract_address")))
    return (counted.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("contract_address", "symbol", "decimals", "n_listings"))


def token_decimals(tokens: DataFrame, default: int = 18) -> DataFrame:
    """contract_address -> decimals: the smallest listed value, else ``default``."""
    return tokens.groupBy("contract_address").agg(
        F.coalesce(F.min("decimals"), F.lit(default)).alias("decimals"))


def token_list_clean(tokens: DataFrame) -> DataFrame:
    """One row per contract with the symbol trimmed and upper-cased.

    ``symbol_norm`` is NULL when the symbol is NULL or blank.
    """
    one = listed_tokens(tokens)
    norm = F.upper(F.regexp_replace(F.col("symbol"), r"^\s+|\s+$", ""))
    return one.select(
        "contract_address", "symbol",
        F.when(norm != F.lit(""), norm).alias("symbol_norm"),
        "decimals", F.col("n_listings").cast("bigint"),
    )


def checksum_token_addresses(tokens: DataFrame) -> DataFrame:
    """Every token row with the EIP-55 mixed-case text of its address."""
    return tokens.select("contract_address", "symbol",
                         checksum_address("contract_address").alias("checksum_address"))


def transfers_with_token_metadata(logs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Distinct transfers of listed tokens with symbol, decimals and scaled amount.

    An equality join with the token list as it stands: a contract listed
    twice yields two rows per transfer.  The token list is small next to
    the logs, so adaptive execution broadcasts it after measuring it.
    """
    events = transfer_logs(logs).select(
        "chain", "tx_hash", "log_index", "contract_address", topic_address("topic2").alias("from"),
        topic_address("topic3").alias("to"), uint256_double("data").alias("_value")).distinct()
    joined = events.join(tokens.select("contract_address", "symbol", "decimals"), "contract_address")
    return joined.select(
        "chain", "tx_hash", "log_index", "contract_address", "symbol", "decimals", "from", "to",
        (F.col("_value") / F.pow(F.lit(10.0), F.col("decimals").cast("double"))).alias("amount"))


def daily_token_transfer_volume(logs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per chain, listed token and day: transfers, scaled volume, distinct senders and recipients.

    The volume is summed exactly, or as a double where the total passes 38 digits.
    """
    listed = listed_tokens(tokens).where(F.col("decimals").isNotNull()).select("contract_address", "symbol",
                                                                              "decimals")
    events = transfer_logs(logs).select(
        "chain", "tx_hash", "log_index", "contract_address", F.to_date("block_time").alias("day"),
        topic_address("topic2").alias("s"), topic_address("topic3").alias("r"),
        uint256_decimal("data").alias("raw")).distinct()
    per_day = events.groupBy("chain", "contract_address", "day").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.coalesce(exact_sum("raw").cast("double"), F.sum(F.col("raw").cast("double")), F.lit(0.0)).alias("_raw"),
        F.count_distinct("s").alias("n_senders"), F.count_distinct("r").alias("n_recipients"))
    return per_day.join(listed, "contract_address").select(
        "chain", "contract_address", "day", "symbol", "n_transfers",
        scale_amount("_raw", "decimals").alias("volume"),
        "n_senders", "n_recipients")
