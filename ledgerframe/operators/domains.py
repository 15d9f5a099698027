"""Which domain name an address held at a given moment.

A registration holds from its time until it expires, and an owner can have
any number of them.  Comparing every transfer with every registration of its
address would multiply the rows of busy owners.  Instead the times at which
an owner's smallest name may change are worked out first, from registrations
alone.  For that each registration is cut into units, large ones in the
middle and ever smaller ones at its two ends, down to microseconds.  The
smallest name of every owner and unit is found by an ordinary aggregation,
and a time lies in one unit of each size.

The name of an address at a moment is then that of its last change.  Changes
and moments are dealt by address and day, so a busy address is spread over
its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.codec import topic_address
from ledgerframe.operators.transfers import filter_events

#: Microseconds in the units, each four times the one before: from one to about 200 days.
UNITS = tuple(4**k for k in range(23))
DAY = 86_400_000_000


def _floor(time: Column, size: Column) -> Column:
    return time - F.pmod(time, size)


def _units(stretches: DataFrame) -> DataFrame:
    """The fewest units that make up the time from ``start`` to ``end`` of each row, by their ``size`` and first microsecond ``unit``."""
    size = F.col("size")

    def inside(size: Column) -> tuple[Column, Column]:
        return F.col("start") + F.pmod(-F.col("start"), size), _floor(F.col("end"), size)

    def between(first: Column, end: Column) -> Column:
        return F.when(first < end, F.sequence(first, end - size, size)).otherwise(F.array().cast("array<bigint>"))

    (first, end), (larger_first, larger_end) = inside(size), inside(size * 4)
    beside = F.concat(between(first, larger_first), between(larger_end, end))
    units = F.when((size < UNITS[-1]) & (larger_first <= larger_end), beside).otherwise(between(first, end))
    return stretches.withColumn("size", _sizes()).withColumn("unit", F.explode(units)).drop("start", "end")


def _sizes() -> Column:
    return F.explode(F.array(*map(F.lit, UNITS)).cast("array<bigint>"))


def _changes(names: DataFrame) -> DataFrame:
    """``address``, ``at``, ``until`` and ``domain``: the smallest of the ``names`` held from one start or end to the next, null for none."""
    held = _units(names).groupBy("address", "size", "unit").agg(F.min("domain").alias("domain"))
    # Spark judges the size of these rows by the registrations, not by the many units of each, and would broadcast them.
    held = held.hint("merge")
    times = names.select("address", F.explode(F.array("start", "end")).alias("at")).distinct()
    found = times.withColumn("size", _sizes()).withColumn("unit", _floor(F.col("at"), F.col("size"))).join(held, ["address", "size", "unit"])
    changes = (found.select("address", "at", "domain").unionByName(times, allowMissingColumns=True)
               .groupBy("address", "at").agg(F.min("domain").alias("domain")))
    return changes.withColumn("until", F.lead("at").over(Window.partitionBy("address").orderBy("at")))


def names_at(moments: DataFrame, registrations: DataFrame, suffix: str = ".eth") -> DataFrame:
    """``address``, ``time`` and ``domain``: the smallest name, by bytes, that the address held then.

    ``moments`` has pairs of ``address`` and ``time``, which may repeat; the
    result has each pair once.  Those at which nothing was held are left out.
    Registrations without a name, owner, start or end do not count.
    """
    # Registrations may run for years; only the time of the moments matters.
    span = moments.agg(F.min("time").alias("first"), F.max("time").alias("last")).select(
        F.unix_micros("first").alias("first"), F.unix_micros("last").alias("last")).first()
    if span is None or span["first"] is None:
        return moments.select("address", "time", F.lit(None).cast("string").alias("domain")).limit(0)
    first, last = F.lit(span["first"]), F.lit(span["last"])
    # What began before or ends after that time is filled up to whole units of the largest size.
    low, high = (F.lit((span[end] // UNITS[-1] + more) * UNITS[-1]) for end, more in (("first", 0), ("last", 1)))
    start, end = F.unix_micros("evt_block_time"), F.unix_micros("expires")
    names = (registrations.where("name IS NOT NULL AND owner IS NOT NULL AND evt_block_time < expires").where((start <= last) & (end > first))
             .select(F.col("owner").alias("address"), F.concat("name", F.lit(suffix)).alias("domain"),
                     F.when(start <= first, low).otherwise(start).alias("start"), F.when(end > last, high).otherwise(end).alias("end")))

    # A name is repeated at the beginning of every day on which it is still held.
    changes = _changes(names).where(F.col("at") <= last)
    final = F.when(F.col("domain").isNull(), F.col("at")).otherwise(F.least(F.col("until") - 1, last))
    days = F.sequence(_floor(F.greatest("at", first), F.lit(DAY)), _floor(final, F.lit(DAY)), F.lit(DAY))
    known = changes.select("address", "at", F.struct("domain").alias("name"), F.explode(days).alias("day")).withColumn("at", F.greatest("at", "day"))
    at = F.unix_micros("time")
    asked = moments.select("address", at.alias("at"), _floor(at, F.lit(DAY)).alias("day"))
    so_far = Window.partitionBy("address", "day").orderBy("at", F.col("name").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (known.unionByName(asked, allowMissingColumns=True).withColumn("domain", F.last("name", ignorenulls=True).over(so_far)["domain"])
            .where("name IS NULL AND domain IS NOT NULL").select("address", "day", "at", "domain").distinct()
            .select("address", F.timestamp_micros("at").alias("time"), "domain"))


def transfers_with_domains(logs: DataFrame, registrations: DataFrame) -> DataFrame:
    """Every transfer with the names that its sender and recipient held at that moment, null for none.

    Topics shorter than 20 bytes name nobody.
    """

    def end(topic: str) -> Column:
        return F.when(F.octet_length(topic) >= 20, topic_address(topic))

    events = filter_events(logs).select("chain", "tx_hash", "log_index", "block_time", "contract_address",
                                        end("topic2").alias("from"), end("topic3").alias("to"))
    moments = events.select(F.col("block_time").alias("time"), F.explode(F.array("from", "to")).alias("address")).where("address IS NOT NULL")
    names = names_at(moments, registrations).hint("merge")

    def with_domain(rows: DataFrame, side: str) -> DataFrame:
        return rows.join(names.select(F.col("address").alias(side), F.col("time").alias("block_time"), F.col("domain").alias(f"{side}_domain")),
                         [side, "block_time"], "left")

    # The first join brings copies of a log together, so they are dropped after it.
    return with_domain(with_domain(events, "from").distinct(), "to").select(
        "chain", "tx_hash", "log_index", "block_time", "contract_address", "from", "to", "from_domain", "to_domain")
