"""Report: a behavioural contract-versus-wallet classifier for all chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import model
from ledgerframe.sources.tables import continued, read_table


def address_type_model(spark: SparkSession, root: str) -> DataFrame:
    """How much every address behaves like a contract, learned from creation traces of both deliveries."""
    def both(name: str, *key: str) -> DataFrame:
        return continued(read_table(spark, root, name), read_table(spark, root, f"june_{name}"), key)

    traces = read_table(spark, root, "traces").unionByName(read_table(spark, root, "june_traces"))
    features = model.address_features(both("logs", "chain", "tx_hash", "log_index"), both("transactions", "chain", "hash"))
    return model.fit_address_type_model(model.with_creation_label(features, traces))
