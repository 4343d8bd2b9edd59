"""Streaming jobs over the tables folder: each runs its stream to the end and returns its table.

The line table and the change feed are read as file streams (``trigger(availableNow=True)``),
so the same code runs continuously against a growing folder. State and stream checkpoints
live in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.operators.changes import MaintainedCounts, line_file_counts
from wordcensus.operators.counting import term_max_counts
from wordcensus.operators.reports import format_ranked_lines, sort_report, total_line
from wordcensus.plans.tables import read_table
from wordcensus.session import fresh_folder
from wordcensus.streaming.alerts import WatchedWords
from wordcensus.streaming.incremental import IncrementalLineCounts, monthly_cutoffs
from wordcensus.streaming.jobs import CleanLines, DailyCounts, StreamingTermCounts, read_record_stream, run_to_end
from wordcensus.vocabulary import word_list

CHANGE_SCHEMA = "change_id BIGINT, file_id BIGINT, change_type STRING, version BIGINT, changed_at TIMESTAMP, content STRING"


def table_stream(spark: SparkSession, root: str, name: str, **options) -> DataFrame:
    """A stream over the table ``name``, stored as one Parquet file or as a folder of part files."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if [f.rpartition("/")[2] for f in spark.read.parquet(path).inputFiles()] == [f"{name}.parquet"]:
        return read_record_stream(spark, root, f"{name}.parquet", **options)
    return read_record_stream(spark, path, **options)


def line_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    return table_stream(spark, root, "file_lines", files_per_batch=files_per_batch)


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return StreamingTermCounts(spark, fresh_folder(spark, "stream-term-counts")).run(line_stream(spark, root)).counts()


def streaming_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-document default-word counts kept current from the line stream."""
    return _counts(spark, root)


def streaming_term_max(spark: SparkSession, root: str) -> DataFrame:
    """The Total line's maxima kept current from the line stream."""
    return term_max_counts(_counts(spark, root))


def report_rows(counts: DataFrame) -> DataFrame:
    """Job 2's report, made on demand from the current counts."""
    docs = format_ranked_lines(counts).select(F.lit(0).alias("section"), "doc", "line")
    return sort_report(docs.unionByName(total_line(term_max_counts(counts))))


def streaming_distribution_report(spark: SparkSession, root: str) -> DataFrame:
    """Job 2's report rows kept current from the line stream, numbered on demand."""
    return report_rows(_counts(spark, root))


def streaming_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean line table fed exactly once from the raw record stream."""
    return CleanLines(spark, fresh_folder(spark, "stream-clean-lines")).run(line_stream(spark, root)).clean()


def _daily(spark: SparkSession, root: str) -> DailyCounts:
    return DailyCounts(spark, fresh_folder(spark, "stream-daily"), read_table(spark, root, "corpus_files")).run(line_stream(spark, root))


def streaming_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Default-word counts per file-modification day, late lines left out."""
    return _daily(spark, root).counts()


def streaming_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """The line records that arrived after their day's window closed."""
    return _daily(spark, root).late_lines()


def watched_word_alerts(spark: SparkSession, root: str, list_id: int = 4) -> DataFrame:
    """When each document used a word of the list for the third time."""
    words = word_list(read_table(spark, root, "word_lists"), list_id)
    return WatchedWords(spark, fresh_folder(spark, "watched-words"), words).run(line_stream(spark, root)).alerts()


def streaming_change_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-file counts maintained by merging the change feed stream batch by batch."""
    folder = fresh_folder(spark, "stream-change-upsert")
    table = MaintainedCounts(spark, f"{folder}/state")
    table.start(line_file_counts(read_table(spark, root, "file_lines")))
    changes = table_stream(spark, root, "file_changes", schema=CHANGE_SCHEMA)
    run_to_end(changes, lambda batch, _batch_id: table.apply(batch), f"{folder}/checkpoint")
    return table.table()


def incremental_line_batches(spark: SparkSession, root: str) -> DataFrame:
    """Term counts built in arrival-time batches, one per calendar month, each committed with its cut-off."""
    lines = read_table(spark, root, "file_lines")
    job = IncrementalLineCounts(spark, fresh_folder(spark, "line-batches"))
    for cutoff in monthly_cutoffs(lines):
        job.run(lines, cutoff)
    return job.table()


_DAILY_SQL_PRELUDE = """
WITH readable AS (
  SELECT l.*, floor(epoch_us(c.modified_at) / 86400000000) AS day_no
  FROM file_lines l JOIN corpus_files c USING (file_id)
  WHERE c.modified_at IS NOT NULL
    AND NOT (starts_with(l.file_name, '_') OR starts_with(l.file_name, '.') OR suffix(l.file_name, '._COPYING_'))),
lines AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, byte_offset ORDER BY arrived_at, line NULLS FIRST, file_name, path) AS rn
  FROM readable) WHERE rn = 1),
dated AS (SELECT *, epoch_us(arrived_at) >= (day_no + 3) * 86400000000 AS late FROM lines)
"""


def _daily_counts_sql() -> str:
    from wordcensus.plans.sql_prelude import VOCAB_SQL, tokens_sql

    return _DAILY_SQL_PRELUDE + f"""
SELECT CAST(to_timestamp(day_no * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*) AS cnt
FROM (SELECT day_no, unnest({tokens_sql('line')}) AS word FROM dated WHERE NOT late)
WHERE word IN ({VOCAB_SQL}) GROUP BY 1, 2"""


STREAMING_DAILY_COUNTS_SQL = _daily_counts_sql()

STREAMING_LATE_LINES_SQL = _DAILY_SQL_PRELUDE + """
SELECT file_id, byte_offset, CAST(to_timestamp(day_no * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, arrived_at,
       CAST(floor((epoch_us(arrived_at) - (day_no + 3) * 86400000000) / 3600000000) AS BIGINT) AS lateness_hours
FROM dated WHERE late"""


def _watched_words_sql() -> str:
    from wordcensus.plans.sql_prelude import LINES_SQL_PRELUDE, tokens_sql

    return LINES_SQL_PRELUDE + f""",
uses AS (SELECT file_name AS doc, arrived_at, unnest({tokens_sql('line')}) AS word FROM lines)
SELECT doc, word, arrived_at AS reached_at FROM uses WHERE word IN (SELECT word FROM word_lists WHERE list_id = 4)
QUALIFY row_number() OVER (PARTITION BY doc, word ORDER BY arrived_at) = 3"""


WATCHED_WORD_ALERTS_SQL = _watched_words_sql()
