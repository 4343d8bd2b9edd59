"""Tokens, vocabulary filtering and term counts: the shared core of every report.

All operators take and return DataFrames and chain with ``DataFrame.transform``. Aggregations
are plain ``groupBy`` aggregates, so Spark adds a partial (map-side) aggregate before each
shuffle: a document that holds a third of all lines still reaches the final aggregate as at
most one row per word and input split.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcensus.functions.text import tokens
from wordcensus.vocabulary import COMMON_WORDS, MAX_BROADCAST_WORDS

Vocabulary = Iterable[str] | DataFrame


def tokenize(corpus: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc",)) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns plus ``word``. Null text has none."""
    return corpus.select(*keep, F.explode(tokens(text)).alias("word"))


def tokenize_with_positions(corpus: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc",)) -> DataFrame:
    """As :func:`tokenize`, with ``pos``, the 1-based position of the token in its text."""
    return corpus.select(*keep, F.posexplode(tokens(text)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("bigint")
    )


def in_vocabulary(word: Column, vocabulary: Iterable[str] = COMMON_WORDS) -> Column:
    """True when ``word`` equals a vocabulary word (a hashed set membership test)."""
    return word.isin(sorted(set(vocabulary)))


def filter_vocabulary(tokens_df: DataFrame, vocabulary: Vocabulary = COMMON_WORDS) -> DataFrame:
    """Keep the tokens that equal a vocabulary word: the list is a keep-list, not a stop list.

    A literal vocabulary becomes a hashed ``InSet`` filter fused with the tokenizer. A vocabulary
    given as a DataFrame with a ``word`` column is a semi join, so repeated entries never
    double-count; it is broadcast when its row count is within ``MAX_BROADCAST_WORDS``.
    """
    if isinstance(vocabulary, DataFrame):
        return semi_join_vocabulary(tokens_df, vocabulary)
    return tokens_df.where(in_vocabulary(F.col("word"), vocabulary))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_WORDS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows (counted first).

    For tables whose size is not bounded by construction; beyond the limit the join is left
    to the planner, which shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def semi_join_vocabulary(tokens_df: DataFrame, vocabulary: DataFrame, on: tuple[str, ...] = ("word",)) -> DataFrame:
    """Semi join tokens with a vocabulary table, broadcasting it only after checking its size."""
    vocab = broadcast_if_small(vocabulary.select(*on).distinct())
    return tokens_df.join(vocab, list(on), "left_semi")


def term_counts(kept: DataFrame, keys: tuple[str, ...] = ("doc",)) -> DataFrame:
    """Occurrences per key and word; only non-zero pairs exist. ``cnt`` is BIGINT."""
    return kept.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("cnt"))


def sum_counts(counts: DataFrame, keys: tuple[str, ...] = ("doc",)) -> DataFrame:
    """Add up finer counts (for example per file) into coarser keys (for example per base name)."""
    return counts.groupBy(*keys, "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def bag_of_words(counts: DataFrame, key: str = "doc") -> DataFrame:
    """Per document, aligned arrays of its present words and their counts, in ascending word order.

    Each array holds at most one entry per vocabulary word, so a group is bounded by the
    vocabulary size however large the document is.
    """
    pairs = F.array_sort(F.collect_list(F.struct("word", "cnt")))
    return (
        counts.groupBy(key)
        .agg(pairs.alias("_pairs"))
        .select(
            key,
            F.col("_pairs.word").alias("words"),
            F.col("_pairs.cnt").cast("array<bigint>").alias("counts"),
        )
    )


def term_max_counts(counts: DataFrame) -> DataFrame:
    """Per word, its largest count in any one document (not the sum)."""
    return counts.groupBy("word").agg(F.max("cnt").cast("bigint").alias("cnt"))


def rank_within(counts: DataFrame, key: str, value: str = "cnt") -> DataFrame:
    """Add ``rank``: 1-based position within ``key`` by ``value`` descending, then word ascending.

    Partitions are documents (or topics, roles, …) whose rows are bounded by the vocabulary size.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc(), F.col("word"))
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def rank_doc_terms(counts: DataFrame, key: str = "doc") -> DataFrame:
    """Rank each document's words by count, highest first, ties by word."""
    return rank_within(counts, key)


def rank_corpus_terms(maxima: DataFrame) -> DataFrame:
    """Rank words by their largest per-document count, highest first, ties by word.

    The input has one row per vocabulary word, so the ranking runs on a bounded set: the rows
    are gathered into one sorted array rather than a window over an unpartitioned frame.
    """
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("cnt")).alias("neg"), "word", "cnt")))
    return (
        maxima.agg(ordered.alias("_r"))
        .select(F.posexplode("_r").alias("pos", "r"))
        .select(F.col("r.word").alias("word"), F.col("r.cnt").alias("cnt"), (F.col("pos") + 1).cast("bigint").alias("rank"))
    )
