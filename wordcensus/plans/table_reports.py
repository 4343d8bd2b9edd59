"""The two jobs over other tables with a text column: documents, conversations, pages, benchmark.

Any table enters as a corpus by projecting a key to ``doc`` (cast to a decimal string, so
documents sort as strings: ``10`` before ``9``) and a text column to ``text``. Rows with a
null key are dropped; a null text has no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.functions.text import tokens
from wordcensus.operators.counting import filter_vocabulary, in_vocabulary, rank_within, term_counts, tokenize
from wordcensus.operators.reports import count_list_report, distribution_report, number_rows, sort_report
from wordcensus.plans.sql_prelude import VOCAB_SQL, tokens_sql
from wordcensus.plans.tables import read_table, spread


def table_corpus(spark: SparkSession, root: str, table: str, key: str, text: str) -> DataFrame:
    """(doc, text) from any table: ``key`` cast to string, rows with a null key dropped."""
    df = read_table(spark, root, table).select(F.col(key).cast("string").alias("doc"), F.col(text).alias("text"))
    return spread(df.where(F.col("doc").isNotNull()))


def corpus_counts(corpus: DataFrame) -> DataFrame:
    return term_counts(filter_vocabulary(tokenize(corpus)))


def bag_of_words_report(corpus: DataFrame) -> DataFrame:
    """Job 1 over a corpus: numbered count-list lines ``(line_no, doc, line)``."""
    return number_rows(count_list_report(corpus_counts(corpus))).select("line_no", "doc", "line")


def term_distribution_report(corpus: DataFrame) -> DataFrame:
    """Job 2 over a corpus: numbered ranked lines, then the ``Total`` line."""
    return sort_report(distribution_report(corpus_counts(corpus)))


def bag_of_words_documents(spark: SparkSession, root: str) -> DataFrame:
    """Job 1 over the documents table, one document per doc_id."""
    return bag_of_words_report(table_corpus(spark, root, "documents", "doc_id", "text"))


def term_distribution_documents(spark: SparkSession, root: str) -> DataFrame:
    """Job 2 over the documents table, one document per doc_id."""
    return term_distribution_report(table_corpus(spark, root, "documents", "doc_id", "text"))


def term_distribution_sources(spark: SparkSession, root: str) -> DataFrame:
    """Job 2 with all documents of a source pooled: a few very large documents.

    Partial aggregation keeps the skew harmless: each task sends at most one row per source
    and word to the shuffle, however many documents a source has.
    """
    return term_distribution_report(table_corpus(spark, root, "documents", "source", "text"))


def bag_of_words_sources(spark: SparkSession, root: str) -> DataFrame:
    """Job 1 with all documents of a source pooled: one count-list line per source."""
    return bag_of_words_report(table_corpus(spark, root, "documents", "source", "text"))


def term_distribution_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Job 2 over conversations: ranked words per conversation, then the Total maxima."""
    return term_distribution_report(table_corpus(spark, root, "conversations", "conv_id", "text"))


def bag_of_words_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Job 1 over conversations: all turns of a conversation form one document."""
    return bag_of_words_report(table_corpus(spark, root, "conversations", "conv_id", "text"))


def term_distribution_pages(spark: SparkSession, root: str) -> DataFrame:
    """Job 2 over raw web pages: markup is not parsed, so tag and attribute names count."""
    return term_distribution_report(table_corpus(spark, root, "pages", "page_id", "html"))


def bag_of_words_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Job 1 over the benchmark items, one document per item_id."""
    return bag_of_words_report(table_corpus(spark, root, "benchmark", "item_id", "text"))


def role_term_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Ranked default-word counts per speaker role across all conversations."""
    corpus = table_corpus(spark, root, "conversations", "role", "text")
    return rank_within(corpus_counts(corpus), "doc").select(F.col("doc").alias("role"), "word", "cnt", "rank")


def language_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per document language: how much of the text the default English word list covers."""
    docs = spread(read_table(spark, root, "documents").select("lang", "text"))
    toks = tokens("text")
    per_doc = docs.select(
        "lang",
        F.coalesce(F.size(toks), F.lit(0)).alias("n_tok"),
        F.coalesce(F.size(F.filter(toks, lambda t: in_vocabulary(t))), F.lit(0)).alias("n_k"),
    )
    out = per_doc.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.sum("n_k").cast("bigint").alias("n_kept"),
        F.count(F.when(F.col("n_k") > 0, 1)).alias("n_docs_matched"),
    )
    share = F.when(F.col("n_tokens") > 0, F.col("n_kept") / F.col("n_tokens"))
    return out.select("lang", "n_docs", "n_tokens", "n_kept", share.alias("share"), "n_docs_matched")


_ITEMS = "string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word)"


def _counts_sql(table: str, key: str, text: str) -> str:
    return f"""WITH corpus AS (SELECT CAST({key} AS VARCHAR) AS doc, {text} AS text FROM {table} WHERE {key} IS NOT NULL),
toks AS (SELECT doc, unnest({tokens_sql('text')}) AS word FROM corpus),
counts AS (SELECT doc, word, count(*) AS cnt FROM toks WHERE word IN ({VOCAB_SQL}) GROUP BY doc, word)
"""


def bag_of_words_sql(table: str, key: str, text: str) -> str:
    return _counts_sql(table, key, text) + """SELECT row_number() OVER (ORDER BY doc) AS line_no, doc,
       doc || ' ' || string_agg(CAST(cnt AS VARCHAR), ', ' ORDER BY word) AS line FROM counts GROUP BY doc"""


def term_distribution_sql(table: str, key: str, text: str) -> str:
    return _counts_sql(table, key, text) + f""", maxima AS (SELECT word, max(cnt) AS cnt FROM counts GROUP BY word),
report AS (SELECT 0 AS section, doc, concat_ws(' ', doc, {_ITEMS}) AS line FROM counts GROUP BY doc
           UNION ALL SELECT 1, 'Total', concat_ws(' ', 'Total', {_ITEMS}) FROM maxima)
SELECT row_number() OVER (ORDER BY section, doc) AS line_no, section, doc, line FROM report"""


BAG_OF_WORDS_DOCUMENTS_SQL = bag_of_words_sql("documents", "doc_id", "text")
TERM_DISTRIBUTION_DOCUMENTS_SQL = term_distribution_sql("documents", "doc_id", "text")
TERM_DISTRIBUTION_SOURCES_SQL = term_distribution_sql("documents", "source", "text")
BAG_OF_WORDS_CONVERSATIONS_SQL = bag_of_words_sql("conversations", "conv_id", "text")
BAG_OF_WORDS_SOURCES_SQL = bag_of_words_sql("documents", "source", "text")
TERM_DISTRIBUTION_CONVERSATIONS_SQL = term_distribution_sql("conversations", "conv_id", "text")
TERM_DISTRIBUTION_PAGES_SQL = term_distribution_sql("pages", "page_id", "html")
BAG_OF_WORDS_BENCHMARK_SQL = bag_of_words_sql("benchmark", "item_id", "text")
ROLE_TERM_DISTRIBUTION_SQL = _counts_sql("conversations", "role", "text") + """SELECT doc AS role, word, cnt,
       row_number() OVER (PARTITION BY doc ORDER BY cnt DESC, word) AS rank FROM counts"""
LANGUAGE_HIT_RATE_SQL = f"""
WITH d AS (SELECT lang, {tokens_sql('text')} AS t FROM documents),
per_doc AS (SELECT lang, coalesce(len(t), 0) AS n_tok,
                   coalesce(len(list_filter(t, lambda x: x IN ({VOCAB_SQL}))), 0) AS n_k FROM d)
SELECT lang, count(*) AS n_docs, CAST(sum(n_tok) AS BIGINT) AS n_tokens, CAST(sum(n_k) AS BIGINT) AS n_kept,
       CASE WHEN sum(n_tok) > 0 THEN sum(n_k) / sum(n_tok) END AS share,
       count(*) FILTER (WHERE n_k > 0) AS n_docs_matched
FROM per_doc GROUP BY lang
"""
