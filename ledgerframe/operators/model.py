"""Telling contracts from user wallets by behaviour.

Contracts are called and emit logs; user wallets sign transactions.  Each
address of a chain gets a handful of activity counts from one aggregation
(partial before the shuffle, so busy addresses cost nothing extra).
Addresses created by a successful ``create`` trace are labelled as
contracts, and a logistic regression from Spark ML learns the difference.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.codec import topic_address
from ledgerframe.operators.transfers import ZERO_ADDRESS, transfer_logs
from ledgerframe.session import shared_dir

COUNTS = ("logs_emitted", "transfers_in", "transfers_out", "txs_sent", "txs_received", "txs_failed")


def address_features(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """``chain``, ``address`` and its activity counts, for every party to a transaction or transfer.

    Repeated events and transactions count once.  The zero address and topics
    too short to hold an address are left out.
    """
    def legs(rows: DataFrame, *parts: tuple[str, list[str]]) -> DataFrame:
        def part(address: str, counted: list[str]) -> Column:
            return F.struct(F.col(address).alias("address"), F.lit(counted != ["logs_emitted"]).alias("party"),
                            *[(F.col("failed") if c == "txs_failed" else F.lit(1)).alias(c) if c in counted else F.lit(0).alias(c)
                              for c in COUNTS])
        return rows.select("chain", F.inline(F.array(*[part(*p) for p in parts])))

    emitted = logs.select("chain", "tx_hash", "log_index", "contract_address").dropDuplicates(["chain", "tx_hash", "log_index"])
    moved = transfer_logs(logs).select("chain", "tx_hash", "log_index", *[
        F.when(F.octet_length(t) >= 20, topic_address(t)).alias(t) for t in ("topic2", "topic3")]).distinct()
    sent = (transactions.select("chain", "hash", "from", "to", (~F.col("success")).cast("int").alias("failed"))
            .dropDuplicates(["chain", "hash"]))
    every = (legs(emitted, ("contract_address", ["logs_emitted"]))
             .unionByName(legs(moved, ("topic2", ["transfers_out"]), ("topic3", ["transfers_in"])))
             .unionByName(legs(sent, ("from", ["txs_sent", "txs_failed"]), ("to", ["txs_received"]))))
    return (every.where(F.col("address") != F.lit(bytes(ZERO_ADDRESS))).groupBy("chain", "address")
            .agg(F.max("party").alias("party"), *[F.sum(c).alias(c) for c in COUNTS]).where("party").drop("party"))


def with_creation_label(features: DataFrame, traces: DataFrame) -> DataFrame:
    """Add ``is_contract``: a successful create trace of the chain made the address."""
    created = (traces.where((F.col("type") == "create") & F.col("success") & F.col("address").isNotNull())
               .select("chain", "address").distinct().withColumn("is_contract", F.lit(True)))
    return (features.join(created, ["chain", "address"], "left")
            .withColumn("is_contract", F.coalesce("is_contract", F.lit(False))))


def fit_address_type_model(labelled: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """``chain``, ``address``, ``is_contract``, ``held_out`` and ``score`` (higher: likelier a contract).

    The model sees how often and whether at all an address does something.
    It does not learn from the held-out addresses, which a hash of the address
    picks, so that they are the same on every chain and in every run.
    """
    shared_dir(labelled.sparkSession)
    features = [*COUNTS, *[f"any_{c}" for c in COUNTS]]
    # Checkpointed, since fitting reads the features many times and scoring once more.
    data = labelled.select(
        "chain", "address", "is_contract", F.col("is_contract").cast("double").alias("label"),
        (F.pmod(F.xxhash64("address", F.lit(seed)), F.lit(1000)) < int(test_fraction * 1000)).alias("held_out"),
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in COUNTS],
        *[(F.col(c) > 0).cast("double").alias(f"any_{c}") for c in COUNTS]).checkpoint()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]).fit(data.where(~F.col("held_out")))
    return model.transform(data).select("chain", "address", "is_contract", "held_out",
                                        vector_to_array("probability")[1].alias("score"))
