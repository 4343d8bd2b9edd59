"""Finding things in the corpus: search, phrases, themes, unusual documents and new words.

Each public function takes a SparkSession and the folder holding the tables. The ``*_SQL`` constants state the results in
DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcensus.operators.counting import term_counts, tokenize
from wordcensus.operators.lines import STRETCH_KEY, as_documents, counted_lines, in_stretches
from wordcensus.operators.phrases import strongest_phrases
from wordcensus.operators.search import search_index, write_index
from wordcensus.operators.style import style_deviations
from wordcensus.operators.themes import theme_mixes
from wordcensus.plans.corpus_stats import utc_date
from wordcensus.plans.learning import file_token_counts
from wordcensus.plans.line_reports import document_counts, line_table
from wordcensus.plans.sql_prelude import LINES_SQL_PRELUDE, tokens_sql
from wordcensus.plans.tables import read_table
from wordcensus.session import cut_lineage, fresh_folder


def corpus_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each word list best, answered from a word index of the line table."""
    index = fresh_folder(spark, "word-index")
    write_index(as_documents(counted_lines(line_table(spark, root))), index)
    lists = read_table(spark, root, "word_lists").select(F.col("list_id").alias("query"), F.col("word").alias("text"))
    return search_index(spark, index, lists).withColumnRenamed("query", "list_id")


CORPUS_SEARCH_SQL = LINES_SQL_PRELUDE + f""",
tf AS (SELECT doc, word, count(*) AS tf FROM tokens GROUP BY doc, word),
lens AS (SELECT doc, sum(tf) AS len FROM tf GROUP BY doc),
corpus AS (SELECT count(*) AS n, avg(len) AS mean_len FROM lens),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
terms AS (SELECT DISTINCT list_id, word FROM (SELECT list_id, unnest({tokens_sql('word')}) AS word FROM word_lists)),
parts AS (SELECT list_id, doc, ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / mean_len)) AS part
          FROM terms JOIN tf USING (word) JOIN df USING (word) JOIN lens USING (doc) CROSS JOIN corpus),
scores AS (SELECT list_id, doc, sum(part ORDER BY part) AS score, count(*) AS n_terms FROM parts GROUP BY list_id, doc),
ranked AS (SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY round(ln(score), 9) DESC, doc) AS rank, doc, score, n_terms
           FROM scores)
SELECT * FROM ranked WHERE rank <= 10"""


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 100 strongest two-word phrases of the line table."""
    return strongest_phrases(counted_lines(line_table(spark, root), carry=("line",)), text="line")


COLLOCATIONS_SQL = LINES_SQL_PRELUDE + f""",
split AS (SELECT {tokens_sql('line')} AS t FROM lines WHERE line IS NOT NULL),
pairs AS (SELECT unnest(t[:-2]) AS first, unnest(t[2:]) AS second FROM split WHERE len(t) > 1),
n AS (SELECT first, second, count(*) AS n FROM pairs GROUP BY first, second),
cells AS (SELECT *, CAST(sum(n) OVER (PARTITION BY first) AS DOUBLE) AS f, CAST(sum(n) OVER (PARTITION BY second) AS DOUBLE) AS s,
                 CAST(sum(n) OVER () AS DOUBLE) AS t FROM n),
scored AS (SELECT first, second, n AS cnt,
  2 * (n * ln(n * t / (f * s))
       + CASE WHEN f > n THEN (f - n) * ln((f - n) * t / (f * (t - s))) ELSE 0 END
       + CASE WHEN s > n THEN (s - n) * ln((s - n) * t / ((t - f) * s)) ELSE 0 END
       + CASE WHEN t - f - s + n > 0 THEN (t - f - s + n) * ln((t - f - s + n) * t / ((t - f) * (t - s))) ELSE 0 END) AS score
  FROM cells WHERE n * t > f * s),
ranked AS (SELECT row_number() OVER (ORDER BY round(ln(score), 9) DESC, first, second) AS rank, * FROM scored)
SELECT * FROM ranked WHERE rank <= 100"""


def topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Six themes found in the documents of the line table, and each document's mix of them."""
    lines = counted_lines(in_stretches(line_table(spark, root)), key=STRETCH_KEY)
    counts = fresh_folder(spark, "word-counts")
    term_counts(tokenize(as_documents(lines))).write.parquet(counts)
    return theme_mixes(spark.read.parquet(counts))


def style_outliers(spark: SparkSession, root: str) -> DataFrame:
    """How far each document's use of the default words departs from the corpus."""
    return style_deviations(cut_lineage(document_counts(spark, root)))


STYLE_OUTLIERS_SQL = LINES_SQL_PRELUDE + """,
kept_sums AS (SELECT doc, CAST(sum(cnt) AS BIGINT) AS n_kept FROM counts GROUP BY doc),
rates AS (SELECT doc, n_kept, word, coalesce(cnt, 0) / n_kept AS rate
          FROM kept_sums CROSS JOIN (SELECT DISTINCT word FROM counts) LEFT JOIN counts USING (doc, word)),
norms AS (SELECT word, avg(rate) AS mean, stddev_pop(rate) AS deviation FROM rates GROUP BY word HAVING min(rate) < max(rate)),
scores AS (SELECT doc, word, (rate - mean) / deviation AS z FROM rates JOIN norms USING (word)),
tops AS (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY CASE WHEN z = 0 THEN NULL ELSE round(ln(abs(z)), 9) END DESC NULLS LAST, word) AS rn FROM scores),
deltas AS (SELECT doc, avg(abs(z)) AS delta FROM scores GROUP BY doc)
SELECT k.doc, k.n_kept, coalesce(d.delta, 0.0) AS delta, t.word AS top_word, t.z AS top_z
FROM kept_sums k LEFT JOIN deltas d ON d.doc = k.doc LEFT JOIN tops t ON t.doc = k.doc AND t.rn = 1"""


def vocabulary_growth(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, new words and all distinct words so far, for each day on which files were last modified.

    Words are counted by file before the files' days are looked up. A word has at most one row per day when its first day is
    chosen, and the running sum goes over one row per day.
    """
    days = read_table(spark, root, "corpus_files").select("file_id", utc_date("modified_at").alias("day"))
    daily = file_token_counts(spark, root, readable_only=True).join(days, "file_id", "left").groupBy("word", "day").agg(F.sum("cnt").alias("cnt"))
    last = F.struct(F.col("day").isNull().alias("undated"), "day")
    first = F.min(last).over(Window.partitionBy("word"))
    per_day = daily.withColumn("is_new", (first == last).cast("bigint")).groupBy("day").agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"), F.sum("is_new").alias("n_new"))
    so_far = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("n_words", F.sum("n_new").over(so_far))


VOCABULARY_GROWTH_SQL = LINES_SQL_PRELUDE + """,
dated AS (SELECT t.word, coalesce(floor(epoch_us(c.modified_at) / 86400000000), 1e9) AS d
          FROM tokens t LEFT JOIN corpus_files c ON c.file_id = t.file_id),
firsts AS (SELECT d, count(*) AS n_new FROM (SELECT word, min(d) AS d FROM dated GROUP BY word) GROUP BY d),
days AS (SELECT d, count(*) AS n_tokens FROM dated GROUP BY d)
SELECT CASE WHEN d < 1e9 THEN CAST(to_timestamp(d * 86400) AT TIME ZONE 'UTC' AS DATE) END AS day, n_tokens, coalesce(n_new, 0) AS n_new,
       CAST(sum(coalesce(n_new, 0)) OVER (ORDER BY d) AS BIGINT) AS n_words
FROM days LEFT JOIN firsts USING (d)"""
