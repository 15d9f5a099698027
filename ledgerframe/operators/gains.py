"""Realised gains of every wallet and token, first in first out.

Received amounts are laid end to end on a line, and so are the amounts that
were used up; the oldest amounts are used first, so the stretch that a
sending uses lies where the receipts it came from lie.  Prices hold for an
hour, so it is enough to lay out hours.  However busy a wallet is, matching
costs it two rows an hour.

What a wallet sends beyond its holdings uses up nothing, also not what it
receives later.  This overdraft is the highest level that sent minus
received has reached, found within each hour and then over the hours.

Totals can pass 38 digits, so they are kept in two parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.codec import topic_address
from ledgerframe.functions.uint256 import uint256_decimal
from ledgerframe.functions.wide import wide, wide_double, wide_plus, wide_total, wide_unit
from ledgerframe.operators.tokens import token_decimals
from ledgerframe.operators.transfers import ZERO_ADDRESS, filter_events

_WALLET = ("chain", "address", "contract_address")


def _nothing() -> Column:
    return wide(F.lit(0), F.lit(0))


def valid_legs(logs: DataFrame) -> DataFrame:
    """Both sides of every transfer between two addresses with an amount above 0 and below 10^38."""
    events = (filter_events(logs).where((F.octet_length("topic2") >= 20) & (F.octet_length("topic3") >= 20))
              .select("chain", "contract_address", "block_time", "tx_hash", "log_index", topic_address("topic2").alias("from"),
                      topic_address("topic3").alias("to"), uint256_decimal("data").alias("amount"))
              .where("amount > 0 AND `from` != `to`").distinct())
    sides = F.inline(F.array(F.struct(F.col("to").alias("address"), F.lit(True).alias("received")),
                             F.struct(F.col("from").alias("address"), F.lit(False).alias("received"))))
    return (events.select("chain", "contract_address", "block_time", "tx_hash", "log_index", "amount", sides)
            .where(F.col("address") != F.lit(ZERO_ADDRESS)))


def _hours(legs: DataFrame, hourly_prices: DataFrame) -> DataFrame:
    """Per wallet, token and hour with transfers: the place reached on the line of receipts and on that of used amounts, and the price.

    Legs are dealt by token and hour.  That serves the order within the hour,
    the totals and the prices, so legs move once, and a busy token is spread
    over its hours.
    """
    rest = F.col("amount") % wide_unit()
    sign = F.when(F.col("received"), -1).otherwise(1)
    legs = legs.select(*_WALLET, F.date_trunc("hour", "block_time").alias("hour"), "block_time", "tx_hash", "log_index", "received",
                       F.struct(((F.col("amount") - rest) / wide_unit()).cast("decimal(18,0)").alias("high"), rest.cast("decimal(20,0)").alias("low")).alias("part"))
    wallet_hour = ("contract_address", "hour", "chain", "address")
    before = Window.partitionBy(*wallet_hour).orderBy("block_time", "tx_hash", "log_index").rowsBetween(Window.unboundedPreceding, 0)
    signed = F.struct((F.col("part.high") * sign).alias("high"), (F.col("part.low") * sign).alias("low"))
    none = F.struct(F.lit(0).alias("high"), F.lit(0).alias("low"))
    hours = legs.repartition("contract_address", "hour").withColumn("owed", wide_total(signed, before)).groupBy(*wallet_hour).agg(
        wide_total(F.when(F.col("received"), F.col("part")).otherwise(none)).alias("got"),
        wide_total(F.when(F.col("received"), none).otherwise(F.col("part"))).alias("sent"), F.max("owed").alias("peak"))
    hours = hours.join(hourly_prices.select("contract_address", "hour", "price"), ["contract_address", "hour"], "left")
    so_far = Window.partitionBy(*_WALLET).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.withColumn("all_got", wide_total(F.col("got"), so_far)).withColumn("all_sent", wide_total(F.col("sent"), so_far))
    owed_before = wide_plus(wide_plus(F.col("all_sent"), F.col("sent"), -1), wide_plus(F.col("all_got"), F.col("got"), -1), -1)
    hours = hours.withColumn("top", wide_plus(owed_before, F.col("peak")))
    hours = hours.withColumn("overdraft", F.greatest(F.max("top").over(so_far), _nothing()))
    return hours.select(*_WALLET, "hour", "price", "got", "sent", "all_got", wide_plus(F.col("all_sent"), F.col("overdraft"), -1).alias("all_used"), "overdraft")


def realised_gains(logs: DataFrame, hourly_prices: DataFrame, tokens: DataFrame) -> DataFrame:
    """What every wallet sold, still holds and gained of every token that it moved.

    ``hourly_prices`` has ``contract_address``, ``hour`` and ``price``, one
    row at most for a token and hour.  Returns ``sold``, ``uncovered`` (sent
    without holding it) and ``held``, then ``priced`` (the part of ``sold``
    with a price both when it came and when it went) with its ``cost`` and
    ``proceeds`` in USD.  Amounts are exact before they are scaled by the
    token's decimals (18 if not listed).
    """
    # The ends of all hours on the line; what lies between two neighbours came in one hour and went in one hour.
    # An hour that adds nothing to a line has no end of its own there.
    ends = _hours(valid_legs(logs), hourly_prices).select(*_WALLET, "hour", "price", F.inline(F.array(
        F.struct(F.lit(True).alias("received"), F.col("all_got").alias("at"), F.col("got").alias("added"), F.lit(None).alias("overdraft")),
        F.struct(F.lit(False).alias("received"), F.col("all_used").alias("at"), F.col("sent").alias("added"), F.col("overdraft"))))).where(F.col("added") != _nothing())

    # Read from the last end to the first, the hour in which a stretch came or went is that of the last such end passed.
    back = Window.partitionBy(*_WALLET).orderBy(F.desc("at"), F.desc("hour"))
    start = F.coalesce(F.lead("at").over(back), _nothing())

    def price_when(received: bool) -> Column:
        # Kept in a struct, so that an hour without a price is not passed over.
        quote = F.when((F.col("received") == received) & F.col("hour").isNotNull(), F.struct("price"))
        return F.last(quote, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))["price"]

    stretches = ends.select(*_WALLET, "received", "at", "overdraft", wide_double(wide_plus(F.col("at"), start, -1)).alias("amount"),
                            price_when(True).alias("bought"), price_when(False).alias("sold_for"))
    # Wallets of an unknown chain are listed without values.
    priced = F.when(F.col("chain").isNotNull() & F.col("bought").isNotNull() & F.col("sold_for").isNotNull(), F.col("amount"))
    totals = stretches.groupBy(*_WALLET).agg(
        F.max(F.when(F.col("received"), F.col("at"))).alias("got"), F.max(F.when(~F.col("received"), F.col("at"))).alias("used"), F.max("overdraft").alias("overdraft"),
        F.sum(priced).alias("priced"), F.sum(priced * F.col("bought")).alias("cost"), F.sum(priced * F.col("sold_for")).alias("proceeds"))
    totals = totals.select(*_WALLET, *[F.coalesce(name, _nothing()).alias(name) for name in ("got", "used", "overdraft")], "priced", "cost", "proceeds")
    unit = F.pow(F.lit(10.0), F.coalesce("decimals", F.lit(18)).cast("double"))
    amounts = {"sold": wide_double(F.col("used")), "uncovered": wide_double(F.col("overdraft")), "held": wide_double(wide_plus(F.col("got"), F.col("used"), -1)),
               **{name: F.coalesce(name, F.lit(0.0)) for name in ("priced", "cost", "proceeds")}}
    return (totals.join(token_decimals(tokens), "contract_address", "left")
            .select(*_WALLET, *[(amount / unit).alias(name) for name, amount in amounts.items()]))
