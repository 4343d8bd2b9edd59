"""How far each document's use of common words departs from the rest of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcensus.operators.search import closeness


def style_deviations(counts: DataFrame) -> DataFrame:
    """One row per document of ``counts(doc, word, cnt)``: ``(doc, n_kept, delta, top_word, top_z)``.

    A word's rate is its share of the document's counted words. Its standard score in a document
    says how many standard deviations the rate lies from the mean over all documents; ``delta`` is
    the mean size of these scores, ``top_word`` the word with the largest one, ``top_z``. Words that
    are equally frequent in all documents say nothing and are left out.

    A document lacks most words, and each lacking word has the same score, ``-mean / deviation``, in all documents that lack
    it. So only the counted pairs are touched: each document starts from the sum over all words
    as if it had none, and is corrected for those it has. There is one row per vocabulary word on
    the side, so the vocabulary must be bounded, as :func:`filter_vocabulary` makes it.
    """
    kept = counts.groupBy("doc").agg(F.sum("cnt").cast("bigint").alias("n_kept"))
    rates = counts.join(kept, "doc").select("doc", "word", (F.col("cnt") / F.col("n_kept")).alias("rate"))
    n = kept.agg(F.count(F.lit(1)).alias("n"))
    means = rates.groupBy("word").agg(
        F.sum("rate").alias("total"), F.count(F.lit(1)).alias("holders"), F.min("rate").alias("low"), F.max("rate").alias("high")
    ).crossJoin(F.broadcast(n)).where("holders < n OR low < high").select("word", "holders", "n", (F.col("total") / F.col("n")).alias("mean"))
    off = F.col("rate") - F.col("mean")
    spread = rates.join(F.broadcast(means), "word").groupBy("word", "mean", "holders", "n").agg(F.sum(off * off).alias("squares"))
    deviation = F.sqrt((F.col("squares") + (F.col("n") - F.col("holders")) * F.col("mean") * F.col("mean")) / F.col("n"))
    words = spread.select("word", "mean", deviation.alias("deviation")).withColumn("absent_z", -F.col("mean") / F.col("deviation"))
    entry = F.struct((-closeness(-F.col("absent_z"))).alias("order"), "word", F.col("absent_z").alias("z"))
    absent = words.agg(F.count(F.lit(1)).alias("used"), F.coalesce(F.sum(-F.col("absent_z")), F.lit(0.0)).alias("absent_sum"),
                       F.array_sort(F.collect_list(entry)).alias("absent"))
    z = off / F.col("deviation")
    present = rates.join(F.broadcast(words), "word").select("doc", "word", z.alias("z"), "absent_z").groupBy("doc").agg(
        F.sum(F.abs("z") + F.col("absent_z")).alias("correction"), F.collect_set("word").alias("present"),
        F.min(F.struct(F.coalesce(-closeness(F.abs("z")), F.lit(float("inf"))).alias("order"), "word", "z")).alias("top_present"))
    joined = kept.join(present, "doc", "left").crossJoin(F.broadcast(absent))
    lacking = F.expr("filter(absent, a -> present IS NULL OR NOT array_contains(present, a.word))")
    top = F.least(F.get(lacking, F.lit(0)), F.col("top_present"))
    delta = (F.col("absent_sum") + F.coalesce("correction", F.lit(0.0))) / F.col("used")
    return joined.withColumn("top", top).select(
        "doc", "n_kept", F.when(F.col("used") > 0, delta).otherwise(0.0).alias("delta"), F.col("top.word").alias("top_word"), F.col("top.z").alias("top_z"))
