"""Removing boilerplate lines by their frequency within a site.

A menu, a licence notice or a slogan is boilerplate because it recurs on the
pages of one site.  Pages are grouped by host, the pages that contain a line
are divided by the pages of the host, and lines above a ratio are dropped.

An article that was copied many times recurs, too.  So the lines above the
ratio are taken out on trial, and pages of which hardly anything is left are
copies of each other, or of a part: for each line, they count as one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import WHITE_SPACE, saved


def _line_key(line: Column) -> Column:
    """16 bytes that stand for a line without its surrounding white space; null for a blank one."""
    bare = F.trim(line, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.unhex(F.md5(bare)))


def boilerplate_lines(docs: DataFrame, host_column: str = "source", text_column: str = "text",
                      ratio: float = 0.05, min_pages: int = 5, own_share: float = 0.2) -> DataFrame:
    """``host`` and ``keys``: its lines found on over ``ratio`` of its pages and on ``min_pages`` at least.

    Pages with less than ``own_share`` of their characters in other lines
    count as one.  ``keys`` stays short however large the host: its length is
    below the mean number of lines a page has, divided by ``ratio``.
    """
    bare = F.transform(F.split(F.coalesce(F.col(text_column), F.lit("")), "\n"),
                       lambda line: F.struct(_line_key(line).alias("key"), F.length(line).alias("n")))
    pages = saved(docs.select(F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
                              F.filter(bare, lambda line: line["key"].isNotNull()).alias("lines")), "page-lines")
    # The row with a null line counts the host's pages, so that one pass over the texts gives both numbers.
    keys = F.array_distinct(F.col("lines.key"))
    counts = pages.select("host", F.explode(F.concat(F.array(F.lit(None).cast("binary")), keys)).alias("line")).groupBy("host", "line").count()
    totals = counts.where("line is null").select("host", F.col("count").alias("pages"))

    def frequent(counted: DataFrame) -> DataFrame:
        return (counted.where((F.col("line").isNotNull()) & (F.col("count") >= min_pages)).join(totals, "host")
                .where(F.col("count") > F.col("pages") * ratio)
                .groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("keys")))

    common = saved(frequent(counts), "common-lines")
    size = F.aggregate("lines", F.lit(0).cast("bigint"), lambda n, line: n + line["n"])
    others = F.aggregate(F.filter("lines", lambda line: ~F.array_contains("keys", line["key"])), F.lit(0).cast("bigint"), lambda n, line: n + line["n"])
    judged = pages.join(common, "host").select("host", (others >= size * own_share).alias("own"), F.explode(F.array_intersect(keys, "keys")).alias("line"))
    return frequent(judged.groupBy("host", "line").agg((F.count_if("own") + F.max((~F.col("own")).cast("int"))).alias("count")))


def without_boilerplate(docs: DataFrame, host_column: str = "source", text_column: str = "text", ratio: float = 0.05,
                        min_pages: int = 5) -> DataFrame:
    """``docs`` with the boilerplate lines of each row's host taken out of its text.

    Adds ``n_lines`` and ``n_dropped`` (replacing columns of these names);
    all other columns and all rows stay, also pages of which nothing is left.
    Blank lines stay, a null text stays null, and rows with a null host are
    one host.
    """
    found = boilerplate_lines(docs, host_column, text_column, ratio, min_pages)
    # Saved, so that Spark knows its size: a small one is broadcast, and for a large one the rows of a busy
    # host can be split over tasks.
    found = saved(found.select(F.col("host").alias("_host"), F.col("keys").alias("_keys")), "boilerplate")
    lines = F.split(F.col(text_column), "\n")
    joined = docs.withColumn("_host", F.coalesce(F.col(host_column).cast("string"), F.lit(""))).join(found, "_host", "left")
    kept = F.when(F.col("_keys").isNull(), F.col("_lines")).otherwise(F.filter(
        "_lines", lambda line: ~F.coalesce(F.array_contains(F.col("_keys"), _line_key(line)), F.lit(False))))
    trimmed = joined.withColumn("_lines", lines).withColumn("_kept", kept)
    return trimmed.select(*[F.array_join("_kept", "\n").alias(c) if c == text_column else F.col(c)
                            for c in docs.columns if c not in ("n_lines", "n_dropped")],
                          F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
                          F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).alias("n_dropped"))
