"""Decode transfer events continuously as log files arrive.

The stream reads a folder of Parquet log files with the declared schema.
Each micro-batch is decoded, de-duplicated within itself, and then
anti-joined against the rows already in the target table, restricted to
the (chain, day) partitions the batch touches, before being appended.

Using the target table as the de-duplication index keeps no streaming
state at all (a state store holding every event key ever seen would grow
with the whole history), accepts repeats and late rows however late they
are, and makes a replayed micro-batch harmless: after a failure between
the append and the checkpoint commit, the replay finds its rows already
present and appends nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerframe.sources.ingest import TRANSFER_COLUMNS
from ledgerframe.sources.schemas import LOGS
from ledgerframe.sources.storage import path_exists
from ledgerframe.operators.transfers import EVENT_KEY, decoded_transfers


def touched_partitions_filter(df: DataFrame, cols: tuple[str, ...]):
    """A predicate selecting exactly the partitions present in ``df`` (few rows come back)."""
    values = df.select(*cols).distinct().collect()
    if not values:
        return F.lit(False)
    clauses = [reduce(lambda a, b: a & b, [F.col(c) == F.lit(v[c]) for c in cols]) for v in values]
    return reduce(lambda a, b: a | b, clauses)


def append_new_transfers(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Decode one batch of logs and append the events the target does not hold yet."""
    decoded = decoded_transfers(batch).select(*TRANSFER_COLUMNS).persist()
    try:
        fresh = decoded
        if path_exists(spark, target):
            existing = (spark.read.parquet(target)
                        .where(touched_partitions_filter(decoded, ("chain", "block_date")))
                        .select(*EVENT_KEY))
            fresh = decoded.join(existing, list(EVENT_KEY), "left_anti")
        fresh.hint("rebalance", "chain", "block_date").write.mode("append").partitionBy("chain", "block_date").parquet(target)
    finally:
        decoded.unpersist()


def start_transfer_decoder(spark: SparkSession, source: str, target: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the decoder over ``source`` (a folder or glob of Parquet log files).

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running with the default trigger.
    """
    reader = spark.readStream.schema(LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (stream.writeStream
              .foreachBatch(lambda batch, _batch_id: append_new_transfers(spark, batch, target))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_transfer_table(spark: SparkSession, target: str) -> DataFrame:
    """The transfer table written by the decoder, columns in their declared order."""
    return spark.read.parquet(target).select(*TRANSFER_COLUMNS)
