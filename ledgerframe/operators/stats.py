"""Exact grouped medians that stay distributed under skew.

Spark's exact ``percentile`` aggregate keeps every distinct value of a
group in one hash map and merges a group's maps in a single task, so one
hot token-hour would have to fit in one executor.  ``grouped_median``
keeps the answer exact without that:

1. Values are counted per ``(group, value)``.  Map-side combining folds
   repeated values before the shuffle, and hashing on the value spreads a
   hot group over many tasks.  This table is the only thing read from the
   input, and it is checkpointed to the shared folder, so the input plan
   (scan, filters, de-duplication) runs exactly once however many times
   the steps below read the counts.
2. A fixed-size quantile sketch per group (``percentile_approx`` over the
   distinct values) gives equi-depth cut points, and the summed counts give
   the exact group size.  It has one row per group and is checkpointed too.
3. Bucket totals and their running offsets locate the one or two buckets
   that hold the middle ranks (a window over at most ``buckets`` rows per
   group).
4. Only the values inside those buckets' cut-point ranges are ranked
   exactly.

The joins against the per-group tables are plain equi-joins, so adaptive
execution broadcasts them when their measured size is small and splits
skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import shared_dir


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, buckets: int = 64,
                   median_col: str = "median", count_col: str = "n") -> DataFrame:
    """Interpolated median (mean of the middle two for even counts) per group.

    NULL values are ignored; groups with no value are absent.  The one or
    two buckets ranked exactly hold about ``1/buckets`` of their group's
    distinct values; raise ``buckets`` for groups so large that this
    share would not fit one task.  The value counts and the per-group
    sketch are written to ``spark.checkpoint.dir`` when this is called.
    Returns the key columns, ``median_col`` (double) and ``count_col``
    (bigint).
    """
    keys = list(keys)
    shared_dir(df.sparkSession)
    counted = (df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
               .checkpoint())
    # The cut-point fractions as one SQL array literal (one parse, not one call per fraction).
    fractions = ", ".join(repr(i / buckets) for i in range(1, buckets))
    sketch = counted.groupBy(*keys).agg(
        F.sum("_c").alias("_n"),
        F.expr(f"percentile_approx(_v, array({fractions}), {8 * buckets})").alias("_cuts"),
    ).checkpoint()

    # Bucket b holds the values v with cuts[b-1] < v <= cuts[b].
    bucket_of = F.size(F.filter("_cuts", lambda c: c < F.col("_v")))
    per_bucket = (counted.join(sketch.select(*keys, "_cuts"), keys)
                  .groupBy(*keys, bucket_of.alias("_b")).agg(F.sum("_c").alias("_bc")))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_off", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
    per_bucket = per_bucket.join(sketch, keys).withColumn("_end_b", F.col("_off") + F.col("_bc"))
    # The 0-based ranks of the middle value(s): equal for odd counts.
    lo = "floor((_n - 1) / 2)"
    hi = "floor(_n / 2)"

    def _covers(rank: str, start: str, end: str):
        return F.expr(f"{rank} >= {start} AND {rank} < {end}")

    targets = per_bucket.where(_covers(lo, "_off", "_end_b") | _covers(hi, "_off", "_end_b")).select(
        *[F.col(k).alias(f"_t_{k}") for k in keys], "_b", "_off", "_n",
        F.when(F.col("_b") > 0, F.element_at("_cuts", F.col("_b"))).alias("_lower"),
        F.when(F.col("_b") < F.size("_cuts"), F.element_at("_cuts", F.col("_b") + 1)).alias("_upper"))
    in_bucket = [counted[k] == targets[f"_t_{k}"] for k in keys]
    in_bucket.append(F.col("_lower").isNull() | (F.col("_v") > F.col("_lower")))
    in_bucket.append(F.col("_upper").isNull() | (F.col("_v") <= F.col("_upper")))
    cond = in_bucket[0]
    for c in in_bucket[1:]:
        cond = cond & c
    cand = counted.join(targets, cond).select(*keys, "_b", "_v", "_c", "_off", "_n")
    within = Window.partitionBy(*keys, "_b").orderBy("_v")
    cand = (cand.withColumn("_end", F.col("_off") + F.sum("_c").over(within))
                .withColumn("_start", F.col("_end") - F.col("_c")))
    picked = cand.groupBy(*keys).agg(
        F.max(F.when(_covers(lo, "_start", "_end"), F.col("_v"))).alias("_lo"),
        F.max(F.when(_covers(hi, "_start", "_end"), F.col("_v"))).alias("_hi"),
        F.max("_n").alias(count_col),
    )
    return picked.select(
        *keys,
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.lit(0.5)).alias(median_col),
        F.col(count_col).cast("bigint").alias(count_col),
    )
