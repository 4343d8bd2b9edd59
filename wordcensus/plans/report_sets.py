"""Reports of many runs: one for each folder in a single job, and merged ones without reading the texts again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.operators.changes import current_contents
from wordcensus.operators.counting import sum_counts
from wordcensus.operators.lines import first_arrivals
from wordcensus.operators.reports import distribution_report, distribution_reports
from wordcensus.plans.corpus_stats import file_counts
from wordcensus.plans.file_jobs import REPORT_LINE_PATTERN, write_bag_of_words, write_term_distribution
from wordcensus.plans.sql_prelude import LINES_SQL_PRELUDE, VOCAB_SQL, tokens_sql
from wordcensus.plans.tables import read_table
from wordcensus.session import fresh_folder
from wordcensus.sources.files import read_report, read_reports, write_report, write_reports


def write_folder_reports(spark: SparkSession, root: str, output: str) -> None:
    """Job 2 for every folder of the file listing at once, each report in its own subfolder of the new ``output``."""
    files = read_table(spark, root, "corpus_files").select("file_id", "folder")
    counts = file_counts(spark, root).withColumnRenamed("file_name", "doc").join(files, "file_id")
    write_reports(distribution_reports(sum_counts(counts, keys=("folder", "doc")), files), output)


def folder_reports(spark: SparkSession, root: str) -> DataFrame:
    """The written reports of all folders: ``(folder, line_no, line)``."""
    output = fresh_folder(spark, "folder-reports")
    write_folder_reports(spark, root, output)
    return read_reports(spark, output)


_ITEMS = "string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word)"

_FOLDER_COUNTS_SQL = LINES_SQL_PRELUDE + """,
folder_counts AS (SELECT c.folder, k.doc, k.word, count(*) AS cnt FROM kept k JOIN corpus_files c USING (file_id) GROUP BY ALL)"""

FOLDER_REPORTS_SQL = _FOLDER_COUNTS_SQL + f""",
folder_maxima AS (SELECT folder, word, max(cnt) AS cnt FROM folder_counts GROUP BY folder, word),
report AS (
  SELECT folder, 0 AS section, doc, concat_ws(' ', doc, {_ITEMS}) AS line FROM folder_counts GROUP BY folder, doc
  UNION ALL SELECT folder, 1, 'Total', concat_ws(' ', 'Total', {_ITEMS}) FROM (SELECT DISTINCT folder FROM corpus_files)
  LEFT JOIN folder_maxima USING (folder) GROUP BY folder)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY section, doc) AS line_no, line FROM report"""


def report_counts(lines: DataFrame, by: str = "folder") -> DataFrame:
    """The counts of written job-2 reports, ``(doc, word, cnt)``, equal documents of different reports added up.

    ``lines`` are ``(by, line_no, line)``. Each report's last line is its ``Total`` and counts for nothing, and
    so do lines without counts. A document's name is all that comes before the last run of counts.
    """
    last = lines.groupBy(by).agg(F.max("line_no").alias("line_no"))
    parts = lines.join(last, [by, "line_no"], "left_anti").select(
        F.regexp_extract("line", REPORT_LINE_PATTERN, 1).alias("doc"), F.regexp_extract("line", REPORT_LINE_PATTERN, 2).alias("pairs"))
    items = parts.where("pairs <> ''").select("doc", F.explode(F.split(F.ltrim("pairs"), " ")).alias("item"))
    return sum_counts(items.select("doc", F.substring_index("item", ",", 1).alias("word"), F.substring_index("item", ",", -1).cast("bigint").alias("cnt")))


def merge_reports(spark: SparkSession, reports: str, output: str) -> None:
    """Merge the reports below ``reports`` into one, written as ordered text to the new folder ``output``."""
    write_report(distribution_report(report_counts(read_reports(spark, reports))), output)


def merged_reports(spark: SparkSession, root: str) -> DataFrame:
    """One report of all folders, made from the folders' reports alone."""
    folder = fresh_folder(spark, "reports-to-merge")
    write_folder_reports(spark, root, f"{folder}/single")
    merge_reports(spark, f"{folder}/single", f"{folder}/merged")
    return read_report(spark, f"{folder}/merged")


MERGED_REPORTS_SQL = _FOLDER_COUNTS_SQL + f""",
doc_counts AS (SELECT doc, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM folder_counts GROUP BY doc, word),
report AS (
  SELECT 0 AS section, doc, concat_ws(' ', doc, {_ITEMS}) AS line FROM doc_counts GROUP BY doc
  UNION ALL SELECT 1, 'Total', concat_ws(' ', 'Total', {_ITEMS}) FROM (SELECT word, max(cnt) AS cnt FROM doc_counts GROUP BY word))
SELECT row_number() OVER (ORDER BY section, doc) AS line_no, line FROM report"""


def current_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The corpus as it stands after the change feed: ``(doc, text)`` by file id, unchanged files line by line."""
    changes = read_table(spark, root, "file_changes")
    lines = first_arrivals(read_table(spark, root, "file_lines"), carry=("line",))
    untouched = lines.join(changes.select("file_id").distinct(), "file_id", "left_anti").select("file_id", F.col("line").alias("text"))
    texts = untouched.unionByName(current_contents(changes).select("file_id", F.col("content").alias("text")))
    return texts.select(F.col("file_id").cast("string").alias("doc"), "text")


def current_corpus_reports(spark: SparkSession, root: str) -> DataFrame:
    """Both jobs' written reports of the corpus after the change feed: ``(report, line_no, line)``."""
    corpus, folder = current_corpus(spark, root), fresh_folder(spark, "current-corpus")
    first = write_bag_of_words(corpus, f"{folder}/counts")
    second = write_term_distribution(corpus, f"{folder}/distribution")
    return first.select(F.lit(1).alias("report"), "*").unionByName(second.select(F.lit(2).alias("report"), "*"))


CURRENT_CORPUS_REPORTS_SQL = f"""
WITH lines AS (SELECT file_id, line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, byte_offset ORDER BY arrived_at, line) AS rn
    FROM file_lines WHERE line IS NOT NULL) WHERE rn = 1),
decided AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY version DESC, change_id DESC) AS rn
                           FROM (SELECT DISTINCT * FROM file_changes)) WHERE rn = 1),
texts AS (SELECT file_id, line AS text FROM lines WHERE file_id NOT IN (SELECT file_id FROM decided)
          UNION ALL SELECT file_id, content FROM decided WHERE change_type <> 'delete'),
counts AS (SELECT CAST(file_id AS VARCHAR) AS doc, word, count(*) AS cnt FROM (SELECT file_id, unnest({tokens_sql('text')}) AS word FROM texts)
           WHERE word IN ({VOCAB_SQL}) GROUP BY file_id, word),
report AS (
  SELECT 1 AS report, 0 AS section, doc, doc || ' ' || string_agg(CAST(cnt AS VARCHAR), ', ' ORDER BY word) AS line FROM counts GROUP BY doc
  UNION ALL SELECT 2, 0, doc, concat_ws(' ', doc, {_ITEMS}) FROM counts GROUP BY doc
  UNION ALL SELECT 2, 1, 'Total', concat_ws(' ', 'Total', {_ITEMS}) FROM (SELECT word, max(cnt) AS cnt FROM counts GROUP BY word))
SELECT report, row_number() OVER (PARTITION BY report ORDER BY section, doc) AS line_no, line FROM report"""
