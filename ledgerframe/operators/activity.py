"""How addresses behave over time: sessions, returning users, dominant and shared holders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.codec import topic_address
from ledgerframe.operators.transfers import ZERO_ADDRESS, filter_events, transfer_logs

_SENDER = ["chain", "from"]


def sender_sessions(transactions: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each sender's sessions: transactions that follow each other within ``gap``.

    ``transactions`` holds every transaction once.  Returns ``chain``,
    ``from``, ``started_at``, ``ended_at``, ``n_tx``, ``n_targets`` (distinct
    recipients) and ``fee`` in whole coins.

    Rows are only put in order within a day.  What a day needs of earlier ones
    is the last transaction and the last beginning of a session, which are
    carried over from day to day, so a busy sender is spread over its days.
    """
    at = F.unix_micros("block_time")
    rows = transactions.select(*_SENDER, "to", "block_time", F.to_date("block_time").alias("day"),
                               (F.col("gas_price").cast("double") * F.col("gas_used") / F.lit(1e18)).alias("fee"))
    order = Window.partitionBy(*_SENDER, "day").orderBy("block_time")
    ends = rows.groupBy(*_SENDER, "day").agg(F.max("block_time").alias("last"))
    ends = ends.select(*_SENDER, "day", F.lag("last").over(Window.partitionBy(*_SENDER).orderBy("day")).alias("last_before"))
    rows = rows.withColumn("earlier", F.lag("block_time").over(order)).join(ends, [*_SENDER, "day"])
    before = F.coalesce("earlier", "last_before")
    begins = before.isNull() | (F.col("block_time") > before + F.expr(f"INTERVAL {gap}"))
    rows = rows.withColumn("begin", F.when(begins, F.col("block_time")))
    begun = rows.groupBy(*_SENDER, "day").agg(F.max("begin").alias("begin"))
    days = Window.partitionBy(*_SENDER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    begun = begun.select(*_SENDER, "day", F.last("begin", ignorenulls=True).over(days).alias("begun_before"))
    so_far = F.max("begin").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("so_far", so_far).join(begun, [*_SENDER, "day"])
            .groupBy(*_SENDER, F.coalesce("so_far", "begun_before").alias("started_at"))
            .agg(F.max("block_time").alias("ended_at"), F.count("*").alias("n_tx"), F.count_distinct("to").alias("n_targets"), F.sum("fee").alias("fee")))


def weekly_retention(transactions: DataFrame) -> DataFrame:
    """Of the users who first appeared in a week, how many sent a transaction in it and in each later week.

    Weeks begin on Monday.  Returns ``chain``, ``cohort``, ``week``,
    ``cohort_size``, ``n_active`` and ``retention``, also for quiet weeks.
    """
    seen = transactions.select(*_SENDER, F.to_date(F.date_trunc("week", "block_time")).alias("week")).distinct()
    first = seen.groupBy(*_SENDER).agg(F.min("week").alias("cohort"))
    active = seen.join(first, _SENDER).groupBy("chain", "cohort", "week").agg(F.count("*").alias("n_active"))
    last = transactions.agg(F.to_date(F.date_trunc("week", F.max("block_time")))).scalar()
    weeks = (active.where("week = cohort").select("chain", "cohort", F.col("n_active").alias("cohort_size"),
                                                  F.explode(F.sequence("cohort", last, F.expr("INTERVAL 7 DAYS"))).alias("week")))
    n = F.coalesce("n_active", F.lit(0))
    return weeks.join(active, ["chain", "cohort", "week"], "left").select(
        "chain", "cohort", "week", "cohort_size", n.alias("n_active"), (n / F.col("cohort_size")).alias("retention"))


def _end(topic: str) -> Column:
    return F.when(F.octet_length(topic) >= 20, topic_address(topic))


def dominant_addresses(logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses that take part in more than ``share`` of a chain's transfers, with their exact number and ``part``."""
    events = filter_events(logs).select("chain", "tx_hash", "log_index", _end("topic2").alias("from"), _end("topic3").alias("to")).distinct()
    # The row without an address counts the chain's transfers, so that one pass gives both numbers.
    sides = F.explode(F.concat(F.array(F.lit(None).cast("binary")), F.array_compact(F.array_distinct(F.array("from", "to")))))
    counts = events.select("chain", sides.alias("address")).groupBy("chain", "address").agg(F.count("*").alias("n_transfers"))
    totals = counts.where("address IS NULL").select("chain", F.col("n_transfers").alias("all"))
    return (counts.where("address IS NOT NULL").join(F.broadcast(totals), "chain")
            .select("chain", "address", "n_transfers", (F.col("n_transfers") / F.col("all")).alias("part")).where(F.col("part") > share))


def busiest_token(logs: DataFrame, chain: str) -> bytes:
    """The contract with most distinct transfers on a chain; of equal ones the smallest address."""
    top = (transfer_logs(logs, chain).select("contract_address", "tx_hash", "log_index").distinct().groupBy("contract_address").count()
           .orderBy(F.desc("count"), "contract_address").first())
    return bytes(top["contract_address"]) if top else b""


def approx_shared_holders(logs: DataFrame, chain: str, token: bytes, precision: int = 16) -> DataFrame:
    """About how many of each other token's holders have also received ``token``.

    Each token's recipients go into a theta sketch of 2^``precision`` entries,
    and the sketches are intersected.  The standard error is 1 / sqrt(2^16),
    0.4 percent of all holders of either token; small sets are exact.
    """
    holders = (transfer_logs(logs, chain).select("contract_address", _end("topic3").alias("holder"))
               .where(F.col("holder").isNotNull() & (F.col("holder") != F.lit(ZERO_ADDRESS))))
    sketches = holders.groupBy("contract_address").agg(F.theta_sketch_agg("holder", precision).alias("sketch"))
    own = holders.where(F.col("contract_address") == F.lit(token)).agg(F.theta_sketch_agg("holder", precision)).scalar()
    return (sketches.where(F.col("contract_address") != F.lit(token))
            .select("contract_address", F.theta_sketch_estimate(F.theta_intersection("sketch", own)).cast("bigint").alias("approx_shared")))
