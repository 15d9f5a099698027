"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.session import new_work_path
from ledgerframe.sources.tables import table_path

#: The white space that separates words, as a character list for SQL ``trim`` and ``translate``.
WHITE_SPACE = " \t\n\x0b\f\r"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``, with the schema its files carry."""
    return spark.read.parquet(table_path(root, name))


def saved(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written once under the shared folder and read back.

    Later steps read the files instead of repeating the work behind them,
    also after an executor is lost.  The files stay until the retention
    rule of ``spark.checkpoint.dir`` removes them.
    """
    path = new_work_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of the ids that no model may learn from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text`` and integer ``label`` of at most ``max_rows`` labelled documents.

    The rows are those with the smallest hash of their id, so the choice does
    not depend on file order.  At most ``max_rows`` ids are broadcast; only
    the texts picked leave the scan.
    """
    picked = (labels.where(F.col(label).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "id").select("id", "text", "label")


def fitted(sample: DataFrame, fit) -> bytes:
    """The model that ``fit(texts, labels) -> bytes`` learns in one task from a bounded sample."""

    def run(batches):
        import pandas as pd

        rows = pd.concat([pd.DataFrame({"id": [], "text": [], "label": []}), *batches])
        rows = rows.sort_values("id", kind="stable")
        yield pd.DataFrame({"model": [fit(rows["text"].tolist(), rows["label"].astype(int).tolist())]})

    learned = sample.repartition(1).mapInPandas(run, "model binary").first()
    return bytes(learned["model"]) if learned else fit([], [])  # Spark starts no task for an empty sample
