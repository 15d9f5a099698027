"""The text operators applied to the tables of a folder, one function of ``(spark, root)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import (collocations, decontamination, line_dedup, packing, quality_classifier, quality_rules, secrets,
                             sharding, simhash, suffix_dedup, toxicity)
from ledgerframe.llm.common import held_out, read


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = toxicity.train(docs, labels.where(~held_out()))
    return (toxicity.with_toxicity_score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_clauses"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts, the places as text, and a digest of the pattern-based ones."""
    found = secrets.with_secrets(read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shuffled shards whose row counts differ by one at most."""
    rows = sharding.shuffled_shards(read(spark, root, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return rows.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    weights = quality_classifier.train(docs, labels.where(~held_out()))
    return (quality_classifier.with_quality_score(docs.select("doc_id", "text"), weights)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures, the fixed rules on length and repetition, and the calibrated verdict."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    judged = quality_rules.rule_verdicts(docs, labels.where(~held_out()))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, and the items concerned."""
    found = decontamination.contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    return packing.packed_sequences(read(spark, root, "documents"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that recur on many documents of their source."""
    return line_dedup.without_boilerplate(read(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, its passages that also start earlier, and a digest of what is left."""
    found = suffix_dedup.repeated_passages(read(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", suffix_dedup.removed_bytes().alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(read(spark, root, "documents"))
