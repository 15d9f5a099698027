"""Quality rules whose cutoffs come with a guarantee on good documents.

Each rule rejects documents in which some measure is above a cutoff.  The
cutoffs are not set by hand.  For every stratum of documents, all bad labelled
documents and a third of the good ones show which cutoff of each rule best
separates the two, and in which order the rules are worth having.  Rules then
come into force in that order, each from its highest cutoff down, as long as
an exact binomial test on the other good documents says that all rules in
force together reject less than a limit.  These documents had no part in the
choice and the rules only ever reject more, so one test level holds for the
whole order.  All strata together err with a probability of at most ``risk``.
A rule that finds no bad documents, or a stratum with too few labels to tell
(about 130 good ones among four strata), rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.common import WHITE_SPACE, saved

SYMBOLS = "#*$%&|<>"

#: Rules: what they measure, and the candidate cutoffs.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", [0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0]),
    "repeated_words": ("n_repeat_words / n_words", [0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9]),
    "repeated_lines": ("n_dup_lines / n_lines", [0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9]),
    "capitals": ("n_capitals / word_chars", [0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9]),
    "word_length": ("word_chars / n_words", [8.0, 10.0, 12.0, 15.0, 20.0, 30.0, 50.0]),
}


def text_measures(docs: DataFrame, id_column: str = "doc_id", stratum_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Counts of words, characters, symbols, capitals and repeats in every whole text.

    ``n_repeat_words`` counts the words inside three-word windows that the
    text has at least twice, the first one included; ``n_dup_lines`` counts
    lines with a word that equal an earlier line.  A null text has none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
                       text.alias("text"), F.trim(text, F.lit(WHITE_SPACE)).alias("bare"))
    split = base.select(
        "id", "stratum", F.when(F.col("bare") == "", F.array().cast("array<string>"))
        .otherwise(F.split("bare", r"[\x09-\x0D\x20]+")).alias("words"),
        F.length(F.translate("text", WHITE_SPACE, "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "").alias("lines"))
    windows = F.slice(F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("at"))),
        F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    counted = split.select(
        "id", "stratum", F.size("words").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.sort_array(windows).alias("s"))
    # In sorted order equal windows are neighbours.
    repeated = F.filter("s", lambda w, i: (w["h"] == F.get("s", i + 1)["h"]) | ((i > 0) & (w["h"] == F.get("s", i - 1)["h"])))
    covered = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return counted.select("id", "stratum", *[F.col(c).cast("bigint").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines")],
        F.size(F.array_distinct(covered)).cast("bigint").alias("n_repeat_words"))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Exact probability of at most ``k`` successes in ``n`` trials; 1 where ``k`` is above the mean."""
    none, odds = n * math.log1p(-p), math.log(p) - math.log1p(-p)

    def add(total: Column, i: Column) -> Column:
        term = total["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(total["sum"], term), F.least(total["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    start = F.struct(none.cast("double").alias("term"), none.cast("double").alias("sum"))
    return F.when(k > n * p, F.lit(1.0)).otherwise(F.exp(F.aggregate(terms, start, add)["sum"]))


def calibrated_cutoffs(measures: DataFrame, labels: DataFrame, limit: float = 0.05, risk: float = 0.05,
                       good_weight: float = 5.0, id_column: str = "doc_id", label: str = "quality") -> DataFrame:
    """``stratum``, ``rule``, ``cutoff``, ``n_good`` and ``n_good_rejected`` of every rule in force.

    ``labels`` has the id and ``label``: 1 for good documents, 0 for bad
    ones; other values are ignored.  One good document rejected weighs as much
    as ``good_weight`` bad ones kept.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("id"), (F.col(label) == 1).cast("int").alias("good"))
    steps = F.array(*[sum((F.expr(value) > c).cast("int") for c in cutoffs) for value, cutoffs in RULES.values()])
    shown = (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).cast("int")
    counts = saved(measures.where("n_words > 0").join(known, "id").groupBy("stratum", steps.alias("steps")).agg(
        F.sum(1 - F.col("good")).alias("bad"), F.sum(F.col("good") * shown).alias("shown"),
        F.sum(F.col("good") * (1 - shown)).alias("tested")), "label-counts")

    rule = Window.partitionBy("stratum", "rule")
    above = rule.orderBy(F.desc("step"))
    weight = good_weight * (F.sum("shown").over(rule) + F.sum("tested").over(rule)) / F.greatest(F.sum("shown").over(rule), F.lit(1))
    useful = (counts.select("stratum", "bad", "shown", "tested", F.posexplode("steps").alias("rule", "step"))
              .groupBy("stratum", "rule", "step").agg(*[F.sum(c).alias(c) for c in ("bad", "shown", "tested")])
              .select("stratum", "rule", "step", F.sum(F.col("shown") + F.col("tested")).over(rule).alias("n_good"),
                      F.sum(F.col("shown") + F.col("tested")).over(above).alias("n_good_rejected"),
                      (F.sum("bad").over(above) - weight * F.sum("shown").over(above)).alias("gain"))
              .where("step > 0 and gain > 0"))
    best = (useful.withColumn("best", F.row_number().over(rule.orderBy(F.desc("gain"), F.desc("step")))).where("best = 1")
            .withColumn("rank", F.row_number().over(Window.partitionBy("stratum").orderBy(F.desc("gain"), "rule"))))

    # Places in the order: those of a rule follow each other from its highest cutoff down.
    most = max(len(cutoffs) for _, cutoffs in RULES.values())
    order = best.groupBy("stratum").agg(F.collect_list(F.struct("rank", "rule", "step")).alias("order"))
    place = F.array_min(F.transform(F.filter("order", lambda o: F.get("steps", o["rule"]) >= o["step"]),
                                    lambda o: o["rank"] * most - F.get("steps", o["rule"])))
    stratum = Window.partitionBy("stratum")
    testable = counts.groupBy("stratum").agg(F.sum("tested").alias("n")).where(F.col("n") * math.log1p(-limit) <= math.log(risk)).count()
    chance = binomial_tail(F.col("n"), F.col("k"), limit)
    reached = (counts.join(order, "stratum").select("stratum", "tested", place.alias("place"))
               .withColumn("n", F.sum("tested").over(stratum))
               .withColumn("k", F.sum("tested").over(stratum.orderBy(F.asc_nulls_last("place")))).where("place is not null")
               .where(chance <= risk / max(1, testable)).groupBy("stratum").agg(F.max("place").alias("reached")))
    in_force = best.join(reached, "stratum").select(
        "stratum", "rule", F.greatest("step", F.col("rank") * most - F.col("reached")).alias("step"))
    name = F.get(F.array(*map(F.lit, RULES)), F.col("rule"))
    cutoff = F.get(F.get(F.array(*[F.array(*map(F.lit, cutoffs)) for _, cutoffs in RULES.values()]), F.col("rule")), F.col("step") - 1)
    return (useful.join(in_force, ["stratum", "rule", "step"])
            .select("stratum", name.alias("rule"), cutoff.alias("cutoff"), "n_good", "n_good_rejected"))


def rule_verdicts(docs: DataFrame, labels: DataFrame, limit: float = 0.05, risk: float = 0.05, id_column: str = "doc_id",
                  stratum_column: str = "lang", text_column: str = "text", label: str = "quality") -> DataFrame:
    """Every document's measures, with ``failed_rules`` (sorted names) by the cutoffs of its stratum.

    Null strata are one stratum of their own.  Null and repeated ids keep
    their rows; a document without words fails no calibrated rule.
    """
    measures = saved(text_measures(docs, id_column, stratum_column, text_column), "measures")
    cutoffs = (calibrated_cutoffs(measures, labels, limit, risk, id_column=id_column, label=label)
               .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    # Saved, so that Spark knows how small it is and broadcasts it: a large stratum's rows then never meet in one task.
    cutoffs = saved(cutoffs, "cutoffs")
    failed = F.array_sort(F.array_compact(F.array(*[
        F.when((F.col("n_words") > 0) & (F.expr(f"try_divide({value.replace(' / ', ', ')})") > F.col("cutoffs")[rule]), F.lit(rule))
        for rule, (value, _) in RULES.items()])))
    joined = measures.join(cutoffs, "stratum", "left")
    return joined.select(F.col("id").alias(id_column), *[c for c in measures.columns if c != "id"], failed.alias("failed_rules"))
