"""Sharing out new tokens among the users of an existing one.

A user's share follows its balance times the time it was held.  Opening
balances are worked out hour by hour, and each hour is then measured on its
own, so a busy address is spread over its hours.  Scores can pass 38 digits
and stay exact.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.wide import wide, wide_plus, wide_total, wide_unit
from ledgerframe.operators.balances import valid_transfer_events
from ledgerframe.operators.transfers import ZERO_ADDRESS, transfer_legs
from ledgerframe.session import shared_dir


def complete_transfers(logs: DataFrame, chain: str, token: bytes | None = None) -> DataFrame:
    """Distinct transfers of a chain with two whole addresses and an amount below 10^38."""
    whole = logs.where((F.octet_length("topic2") >= 20) & (F.octet_length("topic3") >= 20))
    return valid_transfer_events(whole, chain, token, keep=("contract_address", "block_time"))


def holding_scores(transfers: DataFrame, until) -> DataFrame:
    """Per address, its balance times the microseconds it was held up to ``until``, as ``high`` times 10^20 plus ``low``.

    A balance counts as 0 while it is negative.
    """
    rest = F.col("delta") % wide_unit()
    part = F.struct(((F.col("delta") - rest) / wide_unit()).cast("decimal(18,0)").alias("high"), rest.cast("decimal(20,0)").alias("low"))
    changes = (transfer_legs(transfers, keep=("block_time",)).withColumn("part", part)
               .groupBy("address", F.date_trunc("hour", "block_time").alias("hour"), F.col("block_time").alias("at"))
               .agg(wide_total(F.col("part")).alias("change")))
    shared_dir(transfers.sparkSession)
    changes = changes.checkpoint()

    by_hour = Window.partitionBy("address").orderBy("hour")
    hours = changes.groupBy("address", "hour").agg(wide_total(F.col("change")).alias("change"))
    so_far = wide_total(F.col("change"), by_hour.rowsBetween(Window.unboundedPreceding, 0))
    opening = hours.withColumn("so_far", so_far).select(
        "address", "hour", F.col("hour").alias("at"), wide_plus(F.col("so_far"), F.col("change"), -1).alias("change"),
        F.coalesce(F.lead("hour").over(by_hour), F.lit(until).cast("timestamp")).alias("end"))

    within = Window.partitionBy("address", "hour")
    in_order = within.orderBy("at")
    held = opening.unionByName(changes, allowMissingColumns=True).select(
        "address", wide_total(F.col("change"), in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("balance"),
        (F.unix_micros(F.coalesce(F.lead("at").over(in_order), F.max("end").over(within))) - F.unix_micros("at")).alias("time"))
    time = F.col("time").cast("decimal(18,0)")
    held = held.where("balance.high >= 0").select("address", wide(F.col("balance.high") * time, F.col("balance.low") * time).alias("score"))
    return held.groupBy("address").agg(wide_total(F.col("score")).alias("score")).select("address", "score.*")


def allocation(scores: DataFrame, pool: int) -> DataFrame:
    """``pool`` units dealt in proportion to ``holding_scores``: ``address``, ``score`` in digits and ``units``.

    Shares are rounded down.  What is left goes to the largest remainders, one
    unit each, and to the smaller address if they are equal.
    """
    scores = scores.where("high > 0 OR low > 0").checkpoint()
    parts = scores.agg(F.sum("high").alias("high"), F.sum("low").alias("low")).first()
    total = int(parts["high"] or 0) * 10**20 + int(parts["low"] or 0)

    @F.pandas_udf("score string, units bigint, remainder string")
    def share(high: pd.Series, low: pd.Series) -> pd.DataFrame:
        whole = [int(h) * 10**20 + int(part) for h, part in zip(high, low)]
        dealt = [divmod(pool * score, total) for score in whole]
        return pd.DataFrame({"score": [str(score) for score in whole], "units": [units for units, _ in dealt],
                             "remainder": [str(left).zfill(80) for _, left in dealt]})

    shares = scores.select("address", share("high", "low").alias("share")).select("address", "share.*").checkpoint()
    left = pool - (shares.agg(F.sum("units")).first()[0] or 0)
    extra = shares.orderBy(F.desc("remainder"), "address").limit(left).select("address", F.lit(1).alias("extra"))
    return shares.join(extra, "address", "left").select("address", "score", (F.col("units") + F.coalesce("extra", F.lit(0))).alias("units"))


def airdrop_allocation(logs: DataFrame, traces: DataFrame, chain: str, token: bytes, pool: int = 1_000_000) -> DataFrame:
    """Deal ``pool`` new units to the users of ``token`` by how much they held for how long.

    Contracts and the zero address get nothing.
    """
    until = logs.agg(F.max("block_time")).first()[0]
    contracts = traces.where((F.col("chain") == chain) & (F.col("type") == "create") & F.col("success")).select("address")
    scores = holding_scores(complete_transfers(logs, chain, token), until).where(F.col("address") != F.lit(ZERO_ADDRESS))
    return allocation(scores.join(contracts, "address", "left_anti"), pool)
