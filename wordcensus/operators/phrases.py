"""Two-word phrases: counts of neighbouring tokens and a test of how far they exceed chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcensus.functions.text import tokens
from wordcensus.operators.search import closeness
from wordcensus.session import cut_lineage


def neighbour_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``(first, second, cnt)``: how often each two tokens stand side by side within a text, in this order."""
    split = texts.select(tokens(text).alias("t")).where(F.size("t") > 1)
    pairs = F.arrays_zip(F.expr("slice(t, 1, size(t) - 1)").alias("first"), F.expr("slice(t, 2, size(t) - 1)").alias("second"))
    return split.select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))


def likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the log-likelihood ratio of a 2x2 table: pairs with both tokens, with each one in its place, and all."""

    def cell(k: Column, row: Column, column: Column) -> Column:
        return F.when(k > 0, k * F.log(k.cast("double") * total / (row.cast("double") * column))).otherwise(0.0)

    return 2 * (cell(both, first, second) + cell(first - both, first, total - second)
                + cell(second - both, total - first, second) + cell(total - first - second + both, total - first, total - second))


def strongest_phrases(texts: DataFrame, text: str = "text", top: int = 100) -> DataFrame:
    """The ``top`` pairs of neighbouring tokens that exceed chance most: ``(rank, first, second, cnt, score)``.

    The pairs are counted once and stored; how often a token comes first or second are sums over
    them. Only pairs seen more often than chance count. Equal scores go by first, then second token.
    """
    pairs = cut_lineage(neighbour_counts(texts, text))
    firsts = pairs.groupBy("first").agg(F.sum("cnt").alias("n_first"))
    seconds = pairs.groupBy("second").agg(F.sum("cnt").alias("n_second"))
    total = pairs.agg(F.sum("cnt").alias("total"))
    tested = pairs.join(firsts, "first").join(seconds, "second").crossJoin(F.broadcast(total)).where(
        F.col("cnt").cast("double") * F.col("total") > F.col("n_first").cast("double") * F.col("n_second"))
    scored = tested.select("first", "second", "cnt", likelihood_ratio(*map(F.col, ("cnt", "n_first", "n_second", "total"))).alias("score"))
    order = [closeness("score").desc(), F.col("first"), F.col("second")]
    best = scored.orderBy(*order).limit(top)
    # One group of at most ``top`` rows.
    return best.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("bigint")).select(
        "rank", "first", "second", "cnt", "score")
