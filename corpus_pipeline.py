"""From raw documents to packed training sequences.

Five stages run one after another, each on what its predecessor kept: low
quality documents go, boilerplate lines are taken out, one document of each
near-duplicate group stays, documents that contain benchmark passages go,
and the rest is packed into sequences.  Each stage's result is written as
Parquet and read back, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import decontamination, line_dedup, packing, quality_classifier, simhash
from ledgerframe.llm.common import held_out, read, saved


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns that an operator reads, next to the whole row, so that what it adds replaces nothing."""
    return docs.select(F.struct(*docs.columns).alias("row"), *columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.3 or more."""
    labels = read(spark, sf_dir, "labels").where(~held_out())
    weights = quality_classifier.train(docs, labels)
    return quality_classifier.with_quality_score(_with_row(docs, "text"), weights).where("score >= 0.3").select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur across their source."""
    trimmed = line_dedup.without_boilerplate(_with_row(docs, "source", "text"))
    return trimmed.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark window occurs."""
    return decontamination.without_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining document, as 16-bit integers, and their place in the training sequences."""
    return packing.packed_sequences(docs, keep_ids=True, id_bytes=2)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
