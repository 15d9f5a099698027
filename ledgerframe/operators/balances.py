"""Token flows, balances and holder rankings.

Balances are sums of exact raw amounts (``DECIMAL(38,0)`` base units);
scaling to whole tokens happens once, after summing, so an emptied wallet
nets to exactly zero instead of leaving floating-point dust.  Amounts at
or above 10^38 cannot be represented exactly and are left out of every
sum here, as are events whose amount is missing.

Inflows and outflows come from one scan: each transfer is turned into a
signed incoming and outgoing leg with ``inline`` and summed in a single
aggregation keyed by address.  Partial aggregation runs before the
shuffle, so an exchange address that appears in a third of all transfers
still sends only one partial sum per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.codec import topic_address
from ledgerframe.functions.uint256 import uint256_decimal
from ledgerframe.functions.units import exact_sum, scale_amount
from ledgerframe.operators.transfers import (
    ZERO_ADDRESS,
    filter_lookback,
    transfer_legs,
    transfer_logs,
)
from ledgerframe.session import shared_dir


def _window_transfers(logs: DataFrame, chain: str | None, token: bytes | None, as_of,
                      lookback: str | None) -> DataFrame:
    rows = transfer_logs(logs, chain, token)
    if as_of is not None:
        rows = filter_lookback(rows, as_of, lookback)
    return rows


def _one_side_totals(logs: DataFrame, topic: str, chain: str, token: bytes, as_of,
                     decimals: int, lookback: str | None, raw_name: str, scaled_name: str) -> DataFrame:
    events = (_window_transfers(logs, chain, token, as_of, lookback)
              .where(F.col(topic).isNotNull())
              .select("tx_hash", "log_index", topic_address(topic).alias("address"),
                      uint256_decimal("data").alias("amount_raw"))
              .distinct())
    totals = events.groupBy("address").agg(
        F.coalesce(exact_sum("amount_raw"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias(raw_name))
    return totals.withColumn(scaled_name, scale_amount(raw_name, decimals))


def token_inflows(logs: DataFrame, chain: str, token: bytes, as_of, decimals: int = 18,
                  lookback: str | None = "1 month") -> DataFrame:
    """Total received per recipient in the window: address, amount_in_raw, amount_in."""
    return _one_side_totals(logs, "topic3", chain, token, as_of, decimals, lookback,
                            "amount_in_raw", "amount_in")


def token_outflows(logs: DataFrame, chain: str, token: bytes, as_of, decimals: int = 18,
                   lookback: str | None = "1 month") -> DataFrame:
    """Total sent per sender in the window: address, amount_out_raw, amount_out."""
    return _one_side_totals(logs, "topic2", chain, token, as_of, decimals, lookback,
                            "amount_out_raw", "amount_out")


def valid_transfer_events(logs: DataFrame, chain: str | None = None, token: bytes | None = None,
                          as_of=None, lookback: str | None = None, require_both: bool = True,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct transfers with an exact amount (present and below 10^38).

    Columns: tx_hash, log_index, from, to, amount_raw, plus ``keep``.  With
    ``require_both`` only events whose sender and recipient topics are both
    present are kept.
    """
    rows = _window_transfers(logs, chain, token, as_of, lookback)
    if require_both:
        rows = rows.where(F.col("topic2").isNotNull() & F.col("topic3").isNotNull())
    events = rows.select(
        *keep, "tx_hash", "log_index",
        topic_address("topic2").alias("from"), topic_address("topic3").alias("to"),
        uint256_decimal("data").alias("amount_raw"),
    ).where(F.col("amount_raw").isNotNull())
    return events.distinct()


def net_flows(logs: DataFrame, chain: str, token: bytes, as_of, decimals: int = 18,
              lookback: str | None = "1 month", include_senders: bool = False) -> DataFrame:
    """Received minus sent per address over the window.

    One row per address that received something (and, with
    ``include_senders``, per address that only sent).  Columns: address,
    balance_raw, balance.  With ``lookback=None`` this is the all-time
    balance up to ``as_of``.
    """
    events = valid_transfer_events(logs, chain, token, as_of, lookback, require_both=False)
    legs = transfer_legs(events).where(F.col("address").isNotNull())
    sums = legs.groupBy("address").agg(
        exact_sum("delta").alias("balance_raw"),
        F.max(F.col("direction") == F.lit("in")).alias("_received"),
    )
    if not include_senders:
        sums = sums.where(F.col("_received"))
    return sums.select("address", "balance_raw", scale_amount("balance_raw", decimals).alias("balance"))


def top_holders(balances: DataFrame, n: int = 10, decimals: int | None = None) -> DataFrame:
    """The ``n`` largest strictly positive balances, rank 1 the largest.

    Ties are broken by address bytes ascending.  ``orderBy`` + ``limit``
    plans as a per-partition top-k followed by a gather of ``n`` rows per
    partition, so no full sort or shuffle of the balances happens.
    """
    top = (balances.where(F.col("balance_raw") > 0)
           .orderBy(F.col("balance_raw").desc(), F.col("address").asc())
           .limit(n))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("balance_raw").desc(), F.col("address").asc())).cast("int"))
    cols = ["rank", "address", "balance_raw"]
    if decimals is not None:
        ranked = ranked.withColumn("balance", scale_amount("balance_raw", decimals))
        cols.append("balance")
    elif "balance" in balances.columns:
        cols.append("balance")
    return ranked.select(*cols)


def all_time_balances(logs: DataFrame, chain: str | None = None, by_chain: bool = False) -> DataFrame:
    """Balance of every sender and recipient of every token.

    Columns: [chain,] contract_address, address, balance_raw.  Mints make
    the zero address negative; self-transfers net to zero; zero and
    negative balances stay.
    """
    keep = ("chain", "contract_address") if by_chain else ("contract_address",)
    events = valid_transfer_events(logs, chain, keep=keep)
    legs = transfer_legs(events, keep=keep)
    return legs.groupBy(*keep, "address").agg(exact_sum("delta").alias("balance_raw"))


def holder_counts(logs: DataFrame) -> DataFrame:
    """Per chain and token: addresses with a positive balance, and all addresses."""
    balances = all_time_balances(logs, by_chain=True)
    positive = (F.col("balance_raw") > 0) & (F.col("address") != F.lit(ZERO_ADDRESS))
    return balances.groupBy("chain", "contract_address").agg(
        F.count(F.when(positive, F.lit(1))).alias("n_holders"),
        F.count(F.lit(1)).alias("n_addresses"),
    )


def daily_balance_history(logs: DataFrame, chain: str, token: bytes, as_of_date) -> DataFrame:
    """End-of-day balance per holder for every day from its first transfer.

    Daily net changes are aggregated per (address, day) first, so a busy
    address contributes one row per day.  A window per address then runs
    the cumulative sum and, with ``lead``, fills each quiet stretch until
    the next active day (or ``as_of_date``) with ``sequence``; the rows per
    address are bounded by the number of days in the range.
    """
    end = F.to_date(F.lit(str(as_of_date)))
    events = valid_transfer_events(logs, chain, token, keep=("block_time",))
    events = events.where(F.col("block_time") < F.date_add(end, 1).cast("timestamp"))
    legs = transfer_legs(events, keep=("block_time",))
    daily = (legs.withColumn("day", F.to_date("block_time"))
             .groupBy("address", "day").agg(exact_sum("delta").alias("delta")))
    w = Window.partitionBy("address").orderBy("day")
    daily = (daily.withColumn("balance_raw", exact_sum(
                 "delta", w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_next", F.lead("day").over(w)))
    last = F.coalesce(F.date_sub(F.col("_next"), 1), end)
    days = daily.select("address", "day", "delta", "balance_raw",
                        F.explode(F.sequence(F.col("day"), last)).alias("d"))
    return days.select(
        "address", F.col("d").alias("day"), "balance_raw",
        F.when(F.col("d") == F.col("day"), F.col("delta"))
         .otherwise(F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("day_change"),
    )


def token_supply_changes(logs: DataFrame) -> DataFrame:
    """Minted, burned, net and cumulative supply change per token and day."""
    events = valid_transfer_events(logs, require_both=False, keep=("chain", "contract_address", "block_time"))
    zero = F.lit(ZERO_ADDRESS)
    daily = (events.withColumn("day", F.to_date("block_time"))
             .where((F.col("from") == zero) | (F.col("to") == zero))
             .groupBy("chain", "contract_address", "day").agg(
                 F.coalesce(exact_sum(F.when(F.col("from") == zero, F.col("amount_raw"))),
                            F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("minted_raw"),
                 F.coalesce(exact_sum(F.when(F.col("to") == zero, F.col("amount_raw"))),
                            F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("burned_raw")))
    daily = daily.withColumn("net_raw", F.try_subtract("minted_raw", "burned_raw").cast("decimal(38,0)"))
    w = (Window.partitionBy("chain", "contract_address").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_raw", exact_sum("net_raw", w))


def transfer_counterparty_pairs(logs: DataFrame) -> DataFrame:
    """Count, raw volume and time span of transfers per sender-recipient pair."""
    events = (transfer_logs(logs)
              .where(F.col("topic2").isNotNull() & F.col("topic3").isNotNull())
              .select("chain", "tx_hash", "log_index", "contract_address", "block_time",
                      topic_address("topic2").alias("sender"), topic_address("topic3").alias("recipient"),
                      uint256_decimal("data").alias("amount_raw"))
              .distinct())
    return events.groupBy("chain", "contract_address", "sender", "recipient").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.coalesce(exact_sum("amount_raw"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("volume_raw"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
    )


def holder_concentration(logs: DataFrame, n: int = 10) -> DataFrame:
    """Share of each token's positively held supply that sits with its ``n`` largest holders.

    Per (chain, contract_address): n_holders, supply_raw (sum of positive
    balances, the zero address excluded), top_raw (sum of the ``n``
    largest) and top_share.  The per-token ranking is a ``row_number``
    filter, planned as a group limit before and after the shuffle, so a
    token with millions of holders sends at most ``n`` rows per task.
    The positive balances feed both the totals and the ranking, so they
    are checkpointed to the shared folder: the logs are scanned and
    shuffled once, and both branches read the much smaller balances.
    """
    shared_dir(logs.sparkSession)
    held = (all_time_balances(logs, by_chain=True)
            .where((F.col("balance_raw") > 0) & (F.col("address") != F.lit(ZERO_ADDRESS)))
            .checkpoint())
    totals = held.groupBy("chain", "contract_address").agg(
        F.count(F.lit(1)).alias("n_holders"), exact_sum("balance_raw").alias("supply_raw"))
    w = Window.partitionBy("chain", "contract_address").orderBy(F.col("balance_raw").desc(), F.col("address"))
    top = (held.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
           .groupBy("chain", "contract_address").agg(exact_sum("balance_raw").alias("top_raw")))
    return totals.join(top, ["chain", "contract_address"]).select(
        "chain", "contract_address", "n_holders", "supply_raw", "top_raw",
        (F.col("top_raw").cast("double") / F.col("supply_raw").cast("double")).alias("top_share"))
