"""Join arriving logs with their arriving transactions, whichever comes first.

Every event is written when it arrives, and again once its transaction is
known; reading the table folds the two.  So the table answers at any
moment, and nothing waits for a partner that never comes.

Both sides are remembered without a time limit, because no row may be lost
for being late.  This state grows with the number of events and
transactions.  On a cluster, keep it on disk by setting
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
The file sink commits each batch once, so a stopped job resumes without
loss or doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerframe.operators.transfers import EVENT_KEY
from ledgerframe.operators.wallets import fee_native
from ledgerframe.sources.schemas import LOGS, TRANSACTIONS

EVENT_COLUMNS = ("block_time", "contract_address", "topic1")
CALLER_COLUMNS = ("tx_from", "tx_to", "success", "fee")


def events_with_callers(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every distinct event without its transaction, and once more with it if there is one.  Takes streams or tables."""
    events = logs.select(*EVENT_KEY, *EVENT_COLUMNS, "block_date").dropDuplicates(list(EVENT_KEY))
    callers = transactions.select(
        "chain", F.col("hash").alias("tx_hash"), F.lit(True).alias("matched"), F.col("from").alias("tx_from"),
        F.col("to").alias("tx_to"), "success", fee_native().alias("fee")).dropDuplicates(["chain", "tx_hash"])
    alone = events.withColumn("matched", F.lit(False))
    return alone.unionByName(events.join(callers, ["chain", "tx_hash"]), allowMissingColumns=True)


def start_caller_join(spark: SparkSession, logs: str, transactions: str, target: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the join over two folders (or globs) of arriving Parquet files."""
    rows = events_with_callers(spark.readStream.schema(LOGS).parquet(logs), spark.readStream.schema(TRANSACTIONS).parquet(transactions))
    # Each day is written by one task; otherwise every task would open a file for every day.
    writer = rows.repartition("chain", "block_date").writeStream.format("parquet").partitionBy("chain", "block_date").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def read_events_with_callers(spark: SparkSession, target: str) -> DataFrame:
    """One row per event, with sender, recipient, success and fee of its transaction, or nulls and ``matched`` false."""
    return latest(spark.read.parquet(target))


def latest(rows: DataFrame) -> DataFrame:
    """The most complete row of every event."""
    columns = ("matched", *EVENT_COLUMNS, *CALLER_COLUMNS)
    best = rows.groupBy(*EVENT_KEY).agg(F.max_by(F.struct(*columns), "matched").alias("best")).select(*EVENT_KEY, "best.*")
    return best.select(*EVENT_KEY, *EVENT_COLUMNS, "matched", *CALLER_COLUMNS)
