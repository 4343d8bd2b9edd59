"""A stored word index of a corpus, and ranked retrieval that reads nothing but the index.

The index is a folder of two Parquet tables:

* ``postings(word, doc, cnt)``, in folders by a hash of the word and sorted by word inside each file. A search
  reads the folders its words fall in, and the files' statistics skip most row groups of those.
* ``lengths(doc, len)``, the number of tokens of each document.

A very common word may have a posting for every document, so each hash folder is written in as
many parts as the session's shuffles have, and no part holds a word alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcensus.functions.text import tokens
from wordcensus.operators.counting import broadcast_if_small, term_counts, tokenize

WORD_FOLDERS = 16
#: Saturation of repeated words and weight of a document's length in the BM25 score.
K1, B = 1.2, 0.75


def closeness(value: str | Column) -> Column:
    """A sort key for positive scores that is equal for values within about 1e-9 of each other.

    Sums of the same terms in another order differ in their last digits; this keeps them tied.
    """
    return F.round(F.log(value), 9)


def _folder_of(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_FOLDERS)).cast("int")


def write_index(corpus: DataFrame, folder: str) -> None:
    """Index a ``(doc, text)`` corpus, any number of rows a document, in the new folder ``folder``."""
    spark = corpus.sparkSession
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // WORD_FOLDERS)
    counts = term_counts(tokenize(corpus)).withColumn("word_folder", _folder_of("word"))
    dealt = counts.repartition("word_folder", F.pmod(F.xxhash64("doc"), F.lit(parts)))
    dealt.sortWithinPartitions("word_folder", "word", "doc").write.partitionBy("word_folder").parquet(f"{folder}/postings")
    lengths = spark.read.parquet(f"{folder}/postings").groupBy("doc").agg(F.sum("cnt").alias("len"))
    lengths.write.parquet(f"{folder}/lengths")


def search_index(spark: SparkSession, folder: str, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents for each of ``queries(query, text)``: ``(query, rank, doc, score, n_terms)``.

    A query's terms are the distinct tokens of its texts, in all its rows. Scores are BM25; ``n_terms``
    is the number of the query's terms in the document. Equal scores go by document name. Queries
    without a match have no row.
    """
    terms = queries.select("query", F.explode(tokens("text")).alias("word")).distinct().withColumn("word_folder", _folder_of("word"))
    folders = [r.word_folder for r in terms.select("word_folder").distinct().collect()]
    stored = spark.read.parquet(f"{folder}/postings").where(F.col("word_folder").isin(folders))
    words = broadcast_if_small(terms.select("word_folder", "word").distinct())
    found = stored.join(words, ["word_folder", "word"], "left_semi")
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    lengths = spark.read.parquet(f"{folder}/lengths")
    corpus = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("len").alias("mean_len"))
    weights = terms.join(holders, "word").crossJoin(F.broadcast(corpus)).select(
        "query", "word", "word_folder", "mean_len", F.log(1 + (F.col("n") - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("weight"))
    cnt, length = F.col("cnt"), F.col("len") / F.col("mean_len")
    part = F.col("weight") * (K1 + 1) * cnt / (cnt + K1 * (1 - B + B * length))
    parts = found.join(broadcast_if_small(weights), ["word_folder", "word"]).join(lengths, "doc").select("query", "doc", part.alias("part"))
    # Adding up the sorted parts gives documents with equal parts exactly equal scores.
    scores = parts.groupBy("query", "doc").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        "query", "doc", F.aggregate("parts", F.lit(0.0), lambda total, x: total + x).alias("score"),
        F.size("parts").cast("bigint").alias("n_terms"))
    best = Window.partitionBy("query").orderBy(closeness("score").desc(), "doc")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("query", F.col("rank").cast("bigint").alias("rank"), "doc", "score", "n_terms")
