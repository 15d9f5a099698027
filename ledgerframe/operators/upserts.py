"""Tables that deliveries are merged into by key: balances, the contract registry, labels.

A merge only adds files: a day's balance changes as that day's partition, or
the registry and label rows that no earlier delivery held.  Reading folds
them to one row per key with an aggregation.  A merge therefore costs as much
as its delivery, whatever the table has grown to; repeating one changes
nothing, and the order of deliveries does not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.units import exact_sum
from ledgerframe.operators.balances import valid_transfer_events
from ledgerframe.operators.identity import label_rows, latest_registry_rows, reduce_labels
from ledgerframe.operators.transfers import transfer_legs
from ledgerframe.sources.ingest import rows_not_in, write_partitioned
from ledgerframe.sources.storage import path_exists

BALANCE_KEY = ("chain", "contract_address", "address")
CHANGES = ("chain string, contract_address binary, address binary, balance_raw decimal(38,0), "
           "last_block_time timestamp, block_date date")
LABEL_ROW = ("address", "type", "name_norm", "author", "updated_at")


def daily_balance_changes(logs: DataFrame) -> DataFrame:
    """Net raw change and latest transfer time per (chain, token, address) and day."""
    keep = ("chain", "contract_address", "block_time", "block_date")
    legs = transfer_legs(valid_transfer_events(logs, keep=keep), keep=keep)
    return legs.groupBy(*BALANCE_KEY, "block_date").agg(
        exact_sum("delta").alias("balance_raw"), F.max("block_time").alias("last_block_time"))


def _days(frame: DataFrame) -> set[dt.date | None]:
    return {row[0] for row in frame.select("block_date").distinct().collect()}


def _balance_changes(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(path)


def upsert_daily_balances(spark: SparkSession, logs: DataFrame, path: str, days_per_write: int = 31) -> DataFrame:
    """Merge every day of transfers that the table at ``path`` lacks, in order; returns all balances.

    Up to ``days_per_write`` days are read and written together.  Each becomes
    a partition that appears as a whole, so a stopped run resumes at the first
    day missing.  Days already there are neither read nor changed.  Rows
    without a day are merged like a day of their own.
    """
    if days_per_write < 1:
        raise ValueError("days_per_write must be at least 1")
    pending = sorted(_days(logs) - _days(_balance_changes(spark, path)), key=lambda day: day or dt.date.min)
    for i in range(0, len(pending), days_per_write):
        days = pending[i:i + days_per_write]
        wanted = F.col("block_date").isin([day for day in days if day])
        if None in days:
            wanted = wanted | F.col("block_date").isNull()
        write_partitioned(daily_balance_changes(logs.where(wanted)), path, ("block_date",))
    return _balance_changes(spark, path).groupBy(*BALANCE_KEY).agg(
        exact_sum("balance_raw").alias("balance_raw"), F.max("last_block_time").alias("last_block_time"))


def upsert_registry(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Merge registry rows; per (chain, address, namespace) the newest row wins."""
    current = latest_registry_rows(updates)
    write_partitioned(rows_not_in(spark, current, path, None), path, (), append=True)
    return latest_registry_rows(spark.read.schema(current.schema).parquet(path))


def upsert_labels(spark: SparkSession, address_labels: DataFrame, path: str) -> DataFrame:
    """Merge label rows into one per address, type and normalized name (see ``reduce_labels``).

    ``n_rows`` counts merged rows.  A row that was delivered before counts
    once, also when it returns among new ones; copies within a delivery count
    each.
    """
    counted = label_rows(address_labels).groupBy(*LABEL_ROW).agg(F.sum("n_rows").alias("n_rows"))
    write_partitioned(rows_not_in(spark, counted, path, None), path, (), append=True)
    merged = spark.read.schema(counted.schema).parquet(path).groupBy(*LABEL_ROW).agg(F.max("n_rows").alias("n_rows"))
    return reduce_labels(merged)
