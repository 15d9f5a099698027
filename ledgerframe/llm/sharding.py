"""Shuffling a corpus larger than memory into evenly filled shards.

Two passes give a uniform random order.  The first scatters rows into
buckets by a seeded hash, with so many buckets that each fits in a task's
memory.  The second puts each bucket into random order with a Fisher-Yates
shuffle (Spark's ``shuffle``) and writes it.  The buckets one after another
are the shuffled corpus, whose rows are dealt to the shards in turn, so
shard sizes differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.common import saved


def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 42, text_column: str = "text",
                    bucket_bytes: int = 16 << 20) -> DataFrame:
    """All rows and columns of ``docs``, with ``shard`` and its gapless ``slot`` from 0.

    Rows are scattered by their place in the input, not by their contents, so
    repeated rows, null ids or one busy source fill no bucket.  The same files
    read with the same settings give the same shards for a seed.  A text
    longer than ``bucket_bytes`` makes its bucket that much larger.  Columns
    named ``shard`` or ``slot`` are replaced; an empty table gives no rows.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 64)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    numbered = docs.select(F.monotonically_increasing_id().alias("n"), F.struct(*columns).alias("row"))
    scattered = (numbered.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "n"), F.lit(buckets)))
                 .groupBy("bucket").agg(F.collect_list(F.struct("n", "row")).alias("rows")))
    # Rows arrive in any order, so a fixed one comes first: then a seed always gives the same shuffle.
    ordered = F.array_sort("rows", lambda a, b: F.when(a["n"] < b["n"], -1).otherwise(1))
    mixed = saved(scattered.sortWithinPartitions("bucket").select("bucket", F.shuffle(ordered, seed).alias("rows"))
                  .select("bucket", F.posexplode("rows").alias("place", "r")).select("bucket", "place", "r.row"), "shuffled")
    # One row per bucket, that is one for every ``bucket_bytes`` of text.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (mixed.groupBy("bucket").count()
               .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    # Broadcast up to 16 MB of offsets, so that the texts aren't shuffled once more; beyond that Spark chooses the join.
    offsets = F.broadcast(offsets) if buckets <= 1_000_000 else offsets
    rank = F.col("before") + F.col("place")
    return mixed.join(offsets, "bucket").select(
        "row.*", (rank % shards).cast("int").alias("shard"), F.floor(rank / shards).cast("bigint").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard; each file holds a run of slots in order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
