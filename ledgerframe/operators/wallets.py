"""Wallet-centred operators: transactions, ledgers, portfolios and gas.

The transfer reports take raw logs or the decoded transfer table (see
``ledgerframe.sources.ingest.write_decoded_transfers``).  On the decoded
table the wallet is an equality on plain columns with Bloom filters, so a
report on one wallet reads only the row groups that hold it.  On raw logs
the wallet is compared with the last 20 bytes of two topics, which every
transfer of the chain must be read for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.codec import topic_address
from ledgerframe.functions.uint256 import uint256_decimal, uint256_double
from ledgerframe.functions.units import exact_sum, scale_amount
from ledgerframe.operators.stats import grouped_median
from ledgerframe.operators.tokens import listed_tokens
from ledgerframe.operators.transfers import transfer_logs

_DEC = "decimal(38,0)"


def wallet_tx_hashes(transactions: DataFrame, chain: str, wallet: bytes) -> DataFrame:
    """Distinct hashes of the chain's transactions sent by or addressed to the wallet."""
    w = F.lit(bytes(wallet))
    return (transactions.where((F.col("chain") == F.lit(chain)) & ((F.col("from") == w) | (F.col("to") == w)))
            .select("hash").distinct())


def logs_for_transactions(logs: DataFrame, hashes: DataFrame, chain: str | None = None) -> DataFrame:
    """Logs emitted inside the given transactions, each log row once per input row.

    A left semi join: a hash repeated in ``hashes`` never multiplies logs.
    The hash set of a busy wallet can be large, so no broadcast is forced;
    adaptive execution picks the strategy from the measured size.
    """
    if chain is not None:
        logs = logs.where(F.col("chain") == F.lit(chain))
    return logs.join(hashes.select(F.col("hash").alias("tx_hash")), "tx_hash", "left_semi")


def _transfers(events: DataFrame, chain: str, token: bytes | None) -> DataFrame:
    """The chain's transfers in the columns of the decoded table, from that table or from raw logs."""
    if "topic1" in events.columns:
        return transfer_logs(events, chain, token).select(
            "tx_hash", "log_index", "block_time", "contract_address",
            topic_address("topic2").alias("from"), topic_address("topic3").alias("to"),
            uint256_decimal("data").alias("amount_raw"), uint256_double("data").alias("amount"))
    events = events.where(F.col("chain") == F.lit(chain))
    return events if token is None else events.where(F.col("contract_address") == F.lit(bytes(token)))


def wallet_legs(events: DataFrame, chain: str, wallet: bytes, token: bytes | None = None) -> DataFrame:
    """Signed legs of every transfer touching the wallet, from raw logs or the decoded transfer table.

    One row per distinct event and direction: ``out`` when the wallet is the
    sender, ``in`` when it is the recipient; a self-transfer gives both.
    Columns: tx_hash, log_index, direction, token_address, block_time,
    raw (signed exact amount or NULL), amount_signed_double (signed double
    of the full 256-bit value, NULL when data is missing).
    """
    w = F.lit(bytes(wallet))
    touching = _transfers(events, chain, token).where((F.col("from") == w) | (F.col("to") == w)).select(
        "tx_hash", "log_index", "block_time", F.col("contract_address").alias("token_address"),
        (F.col("from") == w).alias("_out"), (F.col("to") == w).alias("_in"),
        F.col("amount_raw").alias("_raw"), F.col("amount").alias("_dbl"),
    ).distinct()
    zero = F.lit(0).cast(_DEC)
    legs = F.array(
        F.struct(F.lit("out").alias("direction"), F.col("_out").alias("_hit"),
                 (zero - F.col("_raw")).cast(_DEC).alias("raw"), (-F.col("_dbl")).alias("amount_signed_double")),
        F.struct(F.lit("in").alias("direction"), F.col("_in").alias("_hit"),
                 F.col("_raw").cast(_DEC).alias("raw"), F.col("_dbl").alias("amount_signed_double")),
    )
    return (touching.select("tx_hash", "log_index", "block_time", "token_address", F.inline(legs))
            .where(F.col("_hit")).drop("_hit"))


def signed_wallet_transfers(events: DataFrame, tokens: DataFrame, chain: str, wallet: bytes,
                            token: bytes | None = None) -> DataFrame:
    """Signed legs of a wallet in listed tokens, scaled by each token's decimals."""
    listed = listed_tokens(tokens).select(
        F.col("contract_address").alias("token_address"), "symbol", "decimals")
    legs = wallet_legs(events, chain, wallet, token).join(listed, "token_address")
    return legs.select(
        "tx_hash", "log_index", "direction", "symbol", "token_address",
        scale_amount("raw", "decimals").alias("amount"),
        F.col("raw").alias("amount_raw"), F.lit(bytes(wallet)).alias("address"), "block_time", "decimals",
    )


def wallet_ledger(events: DataFrame, tokens: DataFrame, chain: str, wallet: bytes, token: bytes) -> DataFrame:
    """Every signed movement of one listed token for the wallet, newest first."""
    listed = listed_tokens(tokens).select(
        F.col("contract_address").alias("token_address"), "symbol", "decimals")
    legs = wallet_legs(events, chain, wallet, token).join(listed, "token_address")
    return legs.select(
        "tx_hash", "log_index", "direction", "symbol", "token_address",
        (F.col("amount_signed_double") / F.pow(F.lit(10.0), F.col("decimals").cast("double"))).alias("amount"),
        F.lit(bytes(wallet)).alias("address"), "block_time",
    ).orderBy(F.col("block_time").desc_nulls_first())


def wallet_portfolio(events: DataFrame, tokens: DataFrame, chain: str, wallet: bytes,
                     transactions: DataFrame | None = None, as_of=None) -> DataFrame:
    """Signed all-time total per listed token for a wallet.

    With ``transactions`` given, only transfers inside transactions the
    wallet sent or received count (a semi join on the wallet's hashes);
    otherwise every transfer touching the wallet counts.  Raw amounts are
    summed exactly and scaled once.  Columns: symbol, token_address,
    address, balance, balance_raw.
    """
    legs = wallet_legs(events, chain, wallet)
    if as_of is not None:
        legs = legs.where(F.col("block_time") <= F.lit(str(as_of)).cast("timestamp"))
    if transactions is not None:
        hashes = wallet_tx_hashes(transactions, chain, wallet).select(F.col("hash").alias("tx_hash"))
        legs = legs.join(hashes, "tx_hash", "left_semi")
    legs = legs.where(F.col("raw").isNotNull())
    listed = listed_tokens(tokens).select(
        F.col("contract_address").alias("token_address"), "symbol", "decimals")
    totals = legs.groupBy("token_address").agg(exact_sum("raw").alias("balance_raw"))
    return totals.join(listed, "token_address").select(
        "symbol", "token_address", F.lit(bytes(wallet)).alias("address"),
        scale_amount("balance_raw", "decimals").alias("balance"), "balance_raw",
    )


def distinct_transactions(transactions: DataFrame, *cols: str) -> DataFrame:
    """One row per (chain, hash): rows sharing that key are copies."""
    keep = ["chain", "hash", *[c for c in cols if c not in ("chain", "hash")]]
    return transactions.select(*keep).distinct()


def fee_wei(gas_price: str = "gas_price", gas_used: str = "gas_used"):
    """Exact fee in wei as DECIMAL(38,0); NULL if it would not fit."""
    return F.try_multiply(F.col(gas_price).cast(_DEC), F.col(gas_used).cast(_DEC))


def fee_native(gas_price: str = "gas_price", gas_used: str = "gas_used"):
    """Fee in native coin as a double, exact before the final division."""
    exact = fee_wei(gas_price, gas_used).cast("double") / F.lit(1e18)
    approx = F.col(gas_price).cast("double") * F.col(gas_used).cast("double") / F.lit(1e18)
    return F.coalesce(exact, approx)


def transaction_fees(transactions: DataFrame) -> DataFrame:
    """Gas price in gwei and the fee paid per distinct transaction."""
    txs = distinct_transactions(transactions, "block_time", "success", "gas_price", "gas_used")
    return txs.select(
        "chain", "hash", "block_time", "success",
        (F.col("gas_price").cast("double") / F.lit(1e9)).alias("gas_prices"),
        "gas_used", fee_native().alias("eth_paid_for_tx"),
    )


def top_gas_spenders(transactions: DataFrame, n: int = 100) -> DataFrame:
    """Per chain, the ``n`` senders who paid the most in fees.

    The per-chain top-n is a ``row_number`` filter, which Spark plans as a
    group limit applied before the shuffle as well as after it, so each
    chain's ranking never gathers more than ``n`` rows per map task.
    """
    txs = distinct_transactions(transactions, "from", "gas_price", "gas_used")
    # Summed in wei and scaled once, so equal totals are equal and the tie rule applies.
    exact = F.when(F.count(fee_wei()) == F.count(F.lit(1)), exact_sum(fee_wei())).cast("double") / F.lit(1e18)
    per_sender = txs.groupBy("chain", "from").agg(
        F.coalesce(exact, F.sum(fee_native())).alias("total_fee"), F.count(F.lit(1)).alias("n_tx"))
    w = Window.partitionBy("chain").orderBy(F.col("total_fee").desc(), F.col("from").asc())
    ranked = per_sender.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("chain", F.col("rank").cast("int"), "from", "total_fee", "n_tx")


def wallet_activity_summary(transactions: DataFrame) -> DataFrame:
    """Per (chain, sender): counts, failures, fees, active days, counterparties, span."""
    txs = distinct_transactions(transactions, "from", "to", "block_time", "success", "gas_price", "gas_used")
    return txs.groupBy("chain", "from").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count(F.when(~F.col("success"), F.lit(1))).alias("n_failed"),
        F.sum(fee_native()).alias("total_fee"),
        F.count_distinct(F.to_date("block_time")).alias("active_days"),
        F.count_distinct("to").alias("n_counterparties"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
    )


def daily_gas_spend(transactions: DataFrame) -> DataFrame:
    """Per chain and day: counts, total fee, exact median and max gas price in gwei."""
    txs = (distinct_transactions(transactions, "block_time", "success", "gas_price", "gas_used")
           .withColumn("day", F.to_date("block_time"))
           .withColumn("gwei", F.col("gas_price").cast("double") / F.lit(1e9)))
    totals = txs.groupBy("chain", "day").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count(F.when(~F.col("success"), F.lit(1))).alias("n_failed"),
        F.sum(fee_native()).alias("total_fee"),
        F.max("gwei").alias("max_gwei"),
    )
    medians = grouped_median(txs, ["chain", "day"], "gwei", median_col="median_gwei", count_col="_n")
    return totals.join(medians.drop("_n"), ["chain", "day"]).select(
        "chain", "day", "n_tx", "n_failed", "total_fee", "median_gwei", "max_gwei")


def gas_price_percentiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10/50/90/99th percentile gas price (gwei) per chain and hour.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory
    does not grow with a busy hour; ranks are within ``1/accuracy`` of the
    exact ones.
    """
    txs = (distinct_transactions(transactions, "block_time", "gas_price")
           .withColumn("hour", F.date_trunc("hour", "block_time"))
           .withColumn("gwei", F.col("gas_price").cast("double") / F.lit(1e9)))
    agg = txs.groupBy("chain", "hour").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.percentile_approx("gwei", [0.1, 0.5, 0.9, 0.99], accuracy).alias("_p"))
    return agg.select("chain", "hour", "n_tx", *[F.col("_p")[i].alias(name) for i, name in
                                                 enumerate(["p10", "p50", "p90", "p99"])])


def first_seen_addresses(transactions: DataFrame) -> DataFrame:
    """First appearance of each address per chain, as sender or recipient.

    ``min`` over a (time, hash, role) struct is an ordinary aggregate with
    map-side combining, so a busy address costs one partial row per task.
    """
    txs = transactions.select("chain", "hash", "from", "to", "block_time")
    roles = F.array(
        F.struct(F.col("from").alias("address"), F.lit("from").alias("role")),
        F.struct(F.col("to").alias("address"), F.lit("to").alias("role")),
    )
    appearances = txs.select("chain", "hash", "block_time", F.inline(roles)).where(F.col("address").isNotNull())
    first = appearances.groupBy("chain", "address").agg(
        F.min(F.struct("block_time", "hash", "role")).alias("_f"))
    return first.select("chain", "address", F.col("_f.block_time").alias("first_seen"),
                        F.col("_f.hash").alias("first_hash"), F.col("_f.role").alias("first_role"))


def daily_active_addresses(transactions: DataFrame) -> DataFrame:
    """Distinct senders, receivers and active addresses per chain and day (exact)."""
    txs = transactions.select("chain", "from", "to", F.to_date("block_time").alias("day"))
    roles = F.array(
        F.struct(F.col("from").alias("address"), F.lit(1).alias("is_from"), F.lit(0).alias("is_to")),
        F.struct(F.col("to").alias("address"), F.lit(0).alias("is_from"), F.lit(1).alias("is_to")),
    )
    per_address = (txs.select("chain", "day", F.inline(roles)).where(F.col("address").isNotNull())
                   .groupBy("chain", "day", "address").agg(F.max("is_from").alias("f"), F.max("is_to").alias("t")))
    return per_address.groupBy("chain", "day").agg(
        F.sum("f").cast("bigint").alias("n_senders"),
        F.sum("t").cast("bigint").alias("n_receivers"),
        F.count(F.lit(1)).alias("n_active"),
    )


def approx_daily_active_addresses(transactions: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of active addresses per chain and day.

    Uses Spark's DataSketches HLL aggregate: its sketch is compact and
    mergeable (partial sketches per task, merged after the shuffle), it
    counts exactly while a group is small, and ``lg_config_k=16`` gives a
    relative standard error of about 0.4%.
    """
    roles = F.array(F.col("from"), F.col("to"))
    rows = (transactions.select("chain", F.to_date("block_time").alias("day"), F.explode(roles).alias("address"))
            .where(F.col("address").isNotNull()))
    sketches = rows.groupBy("chain", "day").agg(F.hll_sketch_agg("address", lg_config_k).alias("_s"))
    return sketches.select("chain", "day", F.hll_sketch_estimate("_s").alias("approx_active"))


def contract_gas_usage(transactions: DataFrame) -> DataFrame:
    """Per chain and called address: transactions, failures, senders, gas and fees paid to call it."""
    txs = distinct_transactions(transactions, "from", "to", "success", "gas_price", "gas_used").where(
        F.col("to").isNotNull())
    return txs.groupBy("chain", "to").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count(F.when(~F.col("success"), F.lit(1))).alias("n_failed"),
        F.count_distinct("from").alias("n_senders"),
        F.sum("gas_used").alias("gas_used"),
        F.sum(fee_native()).alias("total_fee"),
    )
