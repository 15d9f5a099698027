"""Hourly median trade price of one token, kept current as trade files arrive.

A median is not incrementally mergeable, so each micro-batch:

1. keeps the qualifying sides of its trades, each identified by a hash of
   the whole trade row plus the side, and appends the sides not stored
   yet to a price-side store partitioned by day (repeats across batches,
   and replays of a batch, add nothing);
2. recomputes the exact hourly medians of every day the batch touched
   from the store, and overwrites just those day partitions of the
   result table.

Late trades therefore update their own hour however late they arrive,
and the work per batch is bounded by the days it touches, not by the
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerframe.operators.stats import grouped_median
from ledgerframe.operators.trades import implied_price, trade_sides
from ledgerframe.sources.ingest import write_partitioned
from ledgerframe.sources.schemas import TRADES
from ledgerframe.sources.storage import path_exists
from ledgerframe.streaming.transfers import touched_partitions_filter

RESULT_COLUMNS = ("hour", "contract_address", "median_price", "sample_size")


def _store_new_sides(spark: SparkSession, batch: DataFrame, token: bytes, decimals: int, store: str) -> DataFrame:
    sides = trade_sides(batch, token, with_identity=True).select(
        "trade_id", "side", F.date_trunc("hour", "block_time").alias("hour"),
        implied_price(decimals).alias("price"))
    sides = sides.withColumn("day", F.to_date("hour")).persist()
    fresh = sides
    if path_exists(spark, store):
        existing = (spark.read.parquet(store).where(touched_partitions_filter(sides, ("day",)))
                    .select("trade_id", "side"))
        fresh = sides.join(existing, ["trade_id", "side"], "left_anti")
    fresh.write.mode("append").partitionBy("day").parquet(store)
    return sides


def update_hourly_medians(spark: SparkSession, batch: DataFrame, token: bytes, decimals: int,
                          store: str, result: str) -> None:
    """Fold one batch of trades into the side store and refresh the touched days."""
    sides = _store_new_sides(spark, batch, token, decimals, store)
    try:
        if not path_exists(spark, store):
            return
        days = touched_partitions_filter(sides, ("day",))
        stored = spark.read.parquet(store).where(days)
        medians = grouped_median(stored, ["day", "hour"], "price", median_col="median_price",
                                 count_col="sample_size")
        out = medians.select("hour", F.lit(bytes(token)).alias("contract_address"), "median_price",
                             "sample_size", "day")
        write_partitioned(out, result, ("day",))
    finally:
        sides.unpersist()


def start_hourly_median_stream(spark: SparkSession, source: str, token: bytes, store: str, result: str,
                               checkpoint: str, decimals: int = 18, available_now: bool = True) -> StreamingQuery:
    """Start the hourly median stream over ``source`` (a folder or glob of trade files)."""
    stream = spark.readStream.schema(TRADES).parquet(source)
    writer = (stream.writeStream
              .foreachBatch(lambda b, _i: update_hourly_medians(spark, b, token, decimals, store, result))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_medians(spark: SparkSession, result: str) -> DataFrame:
    """The current hourly medians, newest hour first."""
    return spark.read.parquet(result).select(*RESULT_COLUMNS).orderBy(F.col("hour").desc())
