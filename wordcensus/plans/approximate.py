"""Estimates with stated error: sketches and samples where exact answers cost a full regroup.

Every estimate here is a mergeable aggregate (HyperLogLog sketches, quantile summaries) or a
sample decided by a hash of the line key, so each task summarises its own split and only the
summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.operators.counting import filter_vocabulary, term_counts, tokenize
from wordcensus.operators.lines import counted_lines, readable_lines, first_arrivals
from wordcensus.plans.line_reports import document_counts, line_table
from wordcensus.plans.sql_prelude import LINES_SQL_PRELUDE
from wordcensus.plans.tables import read_table

# HyperLogLog register count 2^14: relative standard error about 0.8%, so 5% is over 6 sigma.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: positions are off by at most n / 10,000.
QUANTILE_ACCURACY = 10_000
# Tokens a frequent-items sketch tracks: counts are off by at most about 4 / TRACKED_TOKENS of all tokens.
TRACKED_TOKENS = 100_000


def approx_distinct_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tokens per folder (within 5%), with the exact token count.

    A HyperLogLog sketch is built per file, the small per-file sketches are joined to the file
    listing and unioned per folder, so token occurrences are never joined or regrouped.
    """
    lines = counted_lines(line_table(spark, root), carry=("line",))
    toks = tokenize(lines, text="line", keep=("file_id",))
    per_file = toks.groupBy("file_id").agg(
        F.hll_sketch_agg("word", HLL_LG_K).alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    folders = read_table(spark, root, "corpus_files").select("file_id", "folder")
    per_folder = per_file.join(folders, "file_id").groupBy("folder").agg(
        F.hll_union_agg("sketch").alias("sketch"), F.sum("n").cast("bigint").alias("n_tokens")
    )
    return per_folder.select(
        "folder", F.hll_sketch_estimate("sketch").cast("double").alias("est_distinct"), "n_tokens"
    )


APPROX_DISTINCT_TOKENS_EXACT_SQL = (
    LINES_SQL_PRELUDE
    + """SELECT folder, CAST(count(DISTINCT word) AS DOUBLE) AS est_distinct, count(*) AS n_tokens
FROM tokens JOIN corpus_files USING (file_id) GROUP BY folder"""
)


def approx_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Estimated documents containing each default word (within 5%), from per-word sketches."""
    lines = counted_lines(line_table(spark, root))
    kept = filter_vocabulary(tokenize(lines, text="line", keep=("file_name",)))
    return kept.groupBy("word").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("file_name", HLL_LG_K)).cast("double").alias("est_docs")
    )


APPROX_DOCUMENT_FREQUENCY_EXACT_SQL = (
    LINES_SQL_PRELUDE + "SELECT word, CAST(count(*) AS DOUBLE) AS est_docs FROM counts GROUP BY word"
)


def approx_top_tokens(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of the corpus with their estimated counts.

    One pass with a frequent-items sketch per task; only the sketches, of bounded size, are merged.
    """
    lines = counted_lines(line_table(spark, root), carry=("line",))
    top = tokenize(lines, text="line", keep=()).agg(F.expr(f"approx_top_k(word, {k}, {TRACKED_TOKENS})").alias("top"))
    ranked = top.select(F.expr("array_sort(transform(top, x -> struct(-x.count AS neg, x.item AS word, x.count AS n)))").alias("t"))
    return ranked.select(F.posexplode("t").alias("pos", "r")).select(
        F.col("r.word").alias("word"), F.col("r.n").cast("double").alias("est_count"), (F.col("pos") + 1).cast("bigint").alias("rank")
    )


APPROX_TOP_TOKENS_EXACT_SQL = (
    LINES_SQL_PRELUDE
    + """SELECT word, count(*) AS n FROM tokens GROUP BY word"""
)


def in_sample(seed: int, fraction: float) -> F.Column:
    """A line key's membership in a seeded sample: every copy of a key gets the same answer."""
    buckets = 1_000_000
    return F.pmod(F.xxhash64("file_id", "byte_offset", F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))


def sampled_word_totals(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Each default word's corpus total estimated from a seeded 1% sample of distinct lines.

    The sample is drawn before the records are deduplicated, which is exact because the
    decision depends only on the line key; the dedup shuffle then carries 1% of the lines.
    """
    records = readable_lines(line_table(spark, root)).where(in_sample(seed, fraction))
    lines = first_arrivals(records)
    kept = filter_vocabulary(tokenize(lines, text="line", keep=()))
    return kept.groupBy("word").agg((F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("est_total"))


SAMPLED_WORD_TOTALS_EXACT_SQL = LINES_SQL_PRELUDE + "SELECT word, sum(cnt) AS total FROM counts GROUP BY word"


def approx_count_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per default word, the number of documents holding it and approximate p50 and p90 counts."""
    counts = document_counts(spark, root)
    q = F.percentile_approx("cnt", [0.5, 0.9], QUANTILE_ACCURACY)
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q")).select(
        "word", "n_docs", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


APPROX_COUNT_PERCENTILES_EXACT_SQL = LINES_SQL_PRELUDE + "SELECT word, list(cnt ORDER BY cnt) AS cnts FROM counts GROUP BY word"
