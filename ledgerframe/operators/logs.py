"""Log-level reports: data quality, orphans, event counts and decoders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.codec import topic_address
from ledgerframe.functions.uint256 import uint256_decimal, uint256_text
from ledgerframe.functions.units import time_bucket
from ledgerframe.operators.transfers import TRANSFER_SIGNATURE, transfer_logs


def _bad_padding(topic: str):
    return F.col(topic).isNotNull() & (F.substring(F.col(topic), 1, 12) != F.lit(bytes(12)))


def log_quality_report(logs: DataFrame) -> DataFrame:
    """Per chain and day: rows, repeats and counts of transfer-event problems.

    Each row is first reduced to its event key and a handful of boolean
    flags, then copies are counted per event (map-side combined), and
    finally the events are summed per chain and day.  Only narrow rows
    cross the shuffles.
    """
    is_transfer = F.col("topic1") == F.lit(TRANSFER_SIGNATURE)
    no_data = F.col("data").isNull() | (F.length("data") == 0)
    flags = logs.select(
        "chain", "block_date", "tx_hash", "log_index",
        is_transfer.alias("t"),
        (F.col("topic2").isNull() | F.col("topic3").isNull()).alias("null_topic"),
        (_bad_padding("topic2") | _bad_padding("topic3")).alias("bad_padding"),
        no_data.alias("no_data"),
        ((~no_data) & uint256_decimal("data").isNull()).alias("huge"),
        F.col("topic4").isNotNull().alias("nft"),
    )
    events = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("copies"))

    def n(cond):
        return F.count(F.when(F.col("t") & cond, F.lit(1)))

    return events.groupBy("chain", "block_date").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        n(F.lit(True)).alias("n_transfers"),
        n(F.col("null_topic")).alias("n_null_topic"),
        n(F.col("bad_padding")).alias("n_bad_padding"),
        n(F.col("no_data")).alias("n_no_data"),
        n(F.col("huge")).alias("n_huge_amount"),
        n(F.col("nft")).alias("n_nft"),
    )


def orphan_logs(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct logs whose transaction is missing on the same chain (anti join)."""
    events = logs.select("chain", "tx_hash", "log_index", "block_time", "contract_address").distinct()
    txs = transactions.select("chain", F.col("hash").alias("tx_hash"))
    return events.join(txs, ["chain", "tx_hash"], "left_anti")


def event_type_counts(logs: DataFrame) -> DataFrame:
    """Logs and distinct transactions per chain, day, emitting contract and signature."""
    events = logs.select("chain", "block_date", "contract_address", "topic1", "tx_hash", "log_index").distinct()
    return events.groupBy("chain", "block_date", "contract_address", "topic1").agg(
        F.count(F.lit(1)).alias("n_logs"), F.count_distinct("tx_hash").alias("n_tx"))


def time_bucket_counts(logs: DataFrame, chain: str, unit: str = "hour") -> DataFrame:
    """Distinct transfer events per token and minute, hour or day bucket."""
    events = transfer_logs(logs, chain).select("contract_address", "block_time", "tx_hash", "log_index").distinct()
    return (events.withColumn("bucket", time_bucket("block_time", unit))
            .groupBy("contract_address", "bucket").agg(F.count(F.lit(1)).alias("n_events")))


def approx_holder_counts(logs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct recipients per chain, token and day.

    DataSketches HLL sketches (exact while a group is small, about 0.8%
    relative standard error at ``lg_config_k=14``), built per task and
    merged after the shuffle.
    """
    rows = transfer_logs(logs).where(F.col("topic3").isNotNull()).select(
        "chain", "contract_address", F.to_date("block_time").alias("day"), topic_address("topic3").alias("r"))
    sketches = rows.groupBy("chain", "contract_address", "day").agg(F.hll_sketch_agg("r", lg_config_k).alias("_s"))
    return sketches.select("chain", "contract_address", "day", F.hll_sketch_estimate("_s").alias("approx_recipients"))


def uint256_decode(logs: DataFrame) -> DataFrame:
    """Every transfer log's amount word as exact text, exact decimal and double."""
    rows = transfer_logs(logs).select("tx_hash", "log_index", "data")
    text = uint256_text("data")
    return rows.select("tx_hash", "log_index", text.alias("value_text"),
                       uint256_decimal("data").alias("value_decimal"),
                       text.cast("double").alias("value_double"))


def nft_transfer_listing(logs: DataFrame) -> DataFrame:
    """Distinct non-fungible transfers with sender, recipient and item id."""
    events = transfer_logs(logs).where(F.col("topic4").isNotNull()).select(
        "chain", "tx_hash", "log_index", "block_time", "contract_address",
        topic_address("topic2").alias("from"), topic_address("topic3").alias("to"), "topic4").distinct()
    return events.select("chain", "tx_hash", "log_index", "block_time", "contract_address", "from", "to",
                         uint256_text("topic4").alias("token_id"))
