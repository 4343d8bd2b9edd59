"""The word-count jobs over the ingested line table (``file_lines``).

Each public function takes a SparkSession and the folder holding the tables and returns a
DataFrame. A document is a file's base name, so equal names in different folders merge, as in
the original MapReduce jobs. Each query's ``*_SQL`` constant states its result in DuckDB SQL
over the same tables and is used by the tests as an independent statement of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.functions.text import normalized
from wordcensus.operators.counting import (
    bag_of_words,
    filter_vocabulary,
    rank_corpus_terms,
    rank_doc_terms,
    term_counts as count_terms,
    term_max_counts as max_counts,
    tokenize,
    tokenize_with_positions,
)
from wordcensus.operators.lines import as_documents, counted_lines, first_arrivals
from wordcensus.operators.reports import (
    count_list_report,
    distribution_report,
    format_count_lines,
    format_ranked_lines,
    number_rows,
    sort_report as order_report,
    total_line as make_total_line,
)
from wordcensus.plans.sql_prelude import LINES_SQL_PRELUDE, VOCAB_SQL, lowered_sql, tokens_sql
from wordcensus.plans.tables import read_table
from wordcensus.vocabulary import COMMON_WORDS


def line_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_lines")


def document_counts(spark: SparkSession, root: str, vocabulary=COMMON_WORDS) -> DataFrame:
    """(doc, word, cnt) for the base-name documents of the line table."""
    corpus = as_documents(counted_lines(line_table(spark, root)))
    return count_terms(filter_vocabulary(tokenize(corpus), vocabulary))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each default word in each document; only non-zero pairs."""
    return document_counts(spark, root)


TERM_COUNTS_SQL = LINES_SQL_PRELUDE + "SELECT doc, word, cnt FROM counts"


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every counted line with its 1-based position in the line."""
    lines = counted_lines(line_table(spark, root))
    return tokenize_with_positions(
        lines.withColumnRenamed("file_name", "doc"), text="line", keep=("file_id", "byte_offset", "doc")
    ).select("file_id", "byte_offset", "pos", "doc", "word")


TOKENIZE_LINES_SQL = (
    LINES_SQL_PRELUDE
    + f"""SELECT file_id, byte_offset, CAST(p.pos AS BIGINT) AS pos, file_name AS doc, p.word
FROM lines, LATERAL (SELECT generate_subscripts(t, 1) AS pos, unnest(t) AS word
                     FROM (SELECT {tokens_sql('line')} AS t)) p"""
)


def vocabulary_filter(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences equal to a default word; positions count all tokens of the line."""
    return filter_vocabulary(tokenize_lines(spark, root))


VOCABULARY_FILTER_SQL = f"SELECT * FROM ({TOKENIZE_LINES_SQL}) WHERE word IN ({VOCAB_SQL})"


def normalize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each line key (all files) lower-cased, every character outside a-z, 0-9, space blanked."""
    lines = first_arrivals(line_table(spark, root), carry=("line",))
    return lines.select("file_id", "byte_offset", normalized("line").alias("text"))


NORMALIZE_LINES_SQL = f"""
SELECT file_id, byte_offset,
       regexp_replace({lowered_sql('line')}, '[^a-z0-9 ]', ' ', 'g') AS text
FROM (SELECT *, row_number() OVER (PARTITION BY file_id, byte_offset
                                   ORDER BY line IS NULL, arrived_at, line) AS rn FROM file_lines)
WHERE rn = 1
"""


def bag_of_words_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Per document, aligned arrays of its present default words and their counts."""
    return bag_of_words(document_counts(spark, root))


BAG_OF_WORDS_ARRAYS_SQL = (
    LINES_SQL_PRELUDE
    + """SELECT doc, list(word ORDER BY word) AS words, list(cnt ORDER BY word) AS counts
FROM counts GROUP BY doc"""
)


def term_max_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each default word's largest count in any one document."""
    return max_counts(document_counts(spark, root))


TERM_MAX_COUNTS_SQL = LINES_SQL_PRELUDE + "SELECT word, cnt FROM maxima"


def rank_doc_terms_query(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words ranked by count, highest first, ties by word."""
    return rank_doc_terms(document_counts(spark, root))


RANK_DOC_TERMS_SQL = (
    LINES_SQL_PRELUDE
    + "SELECT doc, word, cnt, row_number() OVER (PARTITION BY doc ORDER BY cnt DESC, word) AS rank FROM counts"
)


def rank_corpus_terms_query(spark: SparkSession, root: str) -> DataFrame:
    """Default words ranked by their largest per-document count."""
    return rank_corpus_terms(max_counts(document_counts(spark, root)))


RANK_CORPUS_TERMS_SQL = (
    LINES_SQL_PRELUDE + "SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rank FROM maxima"
)

_RANKED_ITEMS_SQL = "string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word)"


def total_line(spark: SparkSession, root: str) -> DataFrame:
    """The single ``Total`` line of maxima, present even when nothing is kept."""
    return make_total_line(max_counts(document_counts(spark, root)))


TOTAL_LINE_SQL = (
    LINES_SQL_PRELUDE
    + f"SELECT 1 AS section, 'Total' AS doc, concat_ws(' ', 'Total', {_RANKED_ITEMS_SQL}) AS line FROM maxima"
)


def count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Job 1's text line per document: the name, a space, the counts in word order."""
    return format_count_lines(bag_of_words(document_counts(spark, root)))


COUNT_LINES_SQL = (
    LINES_SQL_PRELUDE
    + "SELECT doc, doc || ' ' || string_agg(CAST(cnt AS VARCHAR), ', ' ORDER BY word) AS line FROM counts GROUP BY doc"
)


def ranked_lines(spark: SparkSession, root: str) -> DataFrame:
    """Job 2's text line per document: ``doc word,cnt …`` by count descending."""
    return format_ranked_lines(document_counts(spark, root))


RANKED_LINES_SQL = (
    LINES_SQL_PRELUDE + f"SELECT doc, concat_ws(' ', doc, {_RANKED_ITEMS_SQL}) AS line FROM counts GROUP BY doc"
)

DISTRIBUTION_REPORT_SQL = (
    LINES_SQL_PRELUDE
    + f""", report AS (
  SELECT 0 AS section, doc, concat_ws(' ', doc, {_RANKED_ITEMS_SQL}) AS line FROM counts GROUP BY doc
  UNION ALL
  SELECT 1, 'Total', concat_ws(' ', 'Total', {_RANKED_ITEMS_SQL}) FROM maxima)
SELECT row_number() OVER (ORDER BY section, doc) AS line_no, section, doc, line FROM report"""
)


def term_distribution_lines(spark: SparkSession, root: str) -> DataFrame:
    """Job 2 as a table: numbered ranked lines per document, then the ``Total`` line."""
    return order_report(distribution_report(document_counts(spark, root)))


TERM_DISTRIBUTION_LINES_SQL = DISTRIBUTION_REPORT_SQL


def sort_report(spark: SparkSession, root: str) -> DataFrame:
    """The job-2 report numbered in the order the report sort returns it."""
    return order_report(distribution_report(document_counts(spark, root)))


SORT_REPORT_SQL = DISTRIBUTION_REPORT_SQL


def bag_of_words_lines(spark: SparkSession, root: str) -> DataFrame:
    """Job 1 as a table: one numbered count-list line per document."""
    return number_rows(count_list_report(document_counts(spark, root))).select("line_no", "doc", "line")


BAG_OF_WORDS_LINES_SQL = (
    LINES_SQL_PRELUDE
    + """SELECT row_number() OVER (ORDER BY doc) AS line_no, doc,
       doc || ' ' || string_agg(CAST(cnt AS VARCHAR), ', ' ORDER BY word) AS line
FROM counts GROUP BY doc"""
)


def token_tallies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, all its tokens and its kept default-word tokens.

    Every line yields its tokens, or one empty row when it has none, so each line has exactly
    one row with position 0 or no position: counting those rows counts lines, and the token
    counts are conditional counts over the same rows, all in generated code.
    """
    lines = counted_lines(line_table(spark, root))
    toks = lines.select(F.col("file_name").alias("doc"), F.posexplode_outer(F.regexp_extract_all(F.lower("line"), F.lit("[a-z0-9]+"), 0)))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return toks.groupBy("doc").agg(
        F.count_if(first).alias("n_lines"),
        F.count("col").alias("n_tokens"),
        F.count_if(F.col("col").isin(list(COMMON_WORDS))).alias("n_kept"),
    )


def unmatched_files(spark: SparkSession, root: str) -> DataFrame:
    """Documents with lines but no default word: the reports leave them out silently."""
    return token_tallies(spark, root).where(F.col("n_kept") == 0).select("doc", "n_lines", "n_tokens")


UNMATCHED_FILES_SQL = (
    LINES_SQL_PRELUDE
    + f"""SELECT file_name AS doc, count(*) AS n_lines,
       CAST(coalesce(sum(len({tokens_sql('line')})), 0) AS BIGINT) AS n_tokens
FROM lines GROUP BY file_name
HAVING file_name NOT IN (SELECT doc FROM counts)"""
)


def kept_token_share(spark: SparkSession, root: str) -> DataFrame:
    """Per document: all tokens, kept default-word tokens and the kept share."""
    share = F.when(F.col("n_tokens") > 0, F.col("n_kept") / F.col("n_tokens"))
    return token_tallies(spark, root).select("doc", "n_tokens", "n_kept", share.alias("share"))


KEPT_TOKEN_SHARE_SQL = (
    LINES_SQL_PRELUDE
    + f""", per_doc AS (
  SELECT file_name AS doc, CAST(coalesce(sum(len({tokens_sql('line')})), 0) AS BIGINT) AS n_tokens
  FROM lines GROUP BY file_name),
kept_per_doc AS (SELECT doc, sum(cnt) AS n_kept FROM counts GROUP BY doc)
SELECT d.doc, d.n_tokens, CAST(coalesce(k.n_kept, 0) AS BIGINT) AS n_kept,
       CASE WHEN d.n_tokens > 0 THEN coalesce(k.n_kept, 0) / d.n_tokens END AS share
FROM per_doc d LEFT JOIN kept_per_doc k USING (doc)"""
)
