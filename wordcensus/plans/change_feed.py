"""Queries over the file change feed: current contents and counts kept current by merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.operators.changes import MaintainedCounts, current_contents, line_file_counts
from wordcensus.plans.sql_prelude import VOCAB_SQL, tokens_sql
from wordcensus.plans.tables import read_table
from wordcensus.session import fresh_folder


def current_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Each live file's current content after the change feed; deleted files have no row."""
    return current_contents(read_table(spark, root, "file_changes"))


CURRENT_FILE_CONTENTS_SQL = """
WITH ch AS (SELECT DISTINCT * FROM file_changes),
n AS (SELECT file_id, count(DISTINCT change_id) AS n_changes FROM ch GROUP BY file_id),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY version DESC, change_id DESC) AS rn
                     FROM ch) WHERE rn = 1)
SELECT d.file_id, d.version, d.changed_at, coalesce(d.content, '') AS content, n.n_changes
FROM d JOIN n USING (file_id) WHERE d.change_type <> 'delete'
"""


def maintained_counts(spark: SparkSession, root: str, folder: str | None = None) -> MaintainedCounts:
    """A maintained per-file count table started from the line table and merged with the feed."""
    table = MaintainedCounts(spark, folder or fresh_folder(spark, "file-counts"))
    table.start(line_file_counts(read_table(spark, root, "file_lines")))
    table.apply(read_table(spark, root, "file_changes"))
    return table


def incremental_counts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-file default-word counts after merging the change feed into the line-table counts."""
    return maintained_counts(spark, root).table()


_UPSERT_SQL = f"""
WITH lines AS (SELECT file_id, byte_offset, line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, byte_offset ORDER BY line IS NULL, arrived_at, line) AS rn
    FROM file_lines) WHERE rn = 1),
start AS (SELECT file_id, word, count(*) AS cnt FROM (SELECT file_id, unnest({tokens_sql('line')}) AS word FROM lines)
          WHERE word IN ({VOCAB_SQL}) GROUP BY file_id, word),
ch AS (SELECT DISTINCT * FROM file_changes),
dec AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY version DESC, change_id DESC) AS rn
                       FROM ch) WHERE rn = 1),
new AS (SELECT file_id, word, count(*) AS cnt FROM (
          SELECT file_id, unnest({tokens_sql('content')}) AS word FROM dec WHERE change_type <> 'delete')
        WHERE word IN ({VOCAB_SQL}) GROUP BY file_id, word),
after AS (SELECT * FROM start WHERE file_id NOT IN (SELECT file_id FROM dec) UNION ALL SELECT * FROM new)
"""

INCREMENTAL_COUNTS_UPSERT_SQL = _UPSERT_SQL + "SELECT file_id, word, cnt FROM after"


def incremental_max_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each default word's largest per-file count, and files holding it, after the feed."""
    after = incremental_counts_upsert(spark, root)
    return after.groupBy("word").agg(F.max("cnt").alias("cnt"), F.count(F.lit(1)).alias("n_files"))


INCREMENTAL_MAX_COUNTS_SQL = _UPSERT_SQL + "SELECT word, max(cnt) AS cnt, count(*) AS n_files FROM after GROUP BY word"


def change_count_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per changed file and word, the count before and after the feed, as a change set."""
    lines = read_table(spark, root, "file_lines")
    touched = read_table(spark, root, "file_changes").select("file_id").distinct()
    before = line_file_counts(lines).join(touched, "file_id", "left_semi").withColumnRenamed("cnt", "old_cnt")
    after = incremental_counts_upsert(spark, root).join(touched, "file_id", "left_semi").withColumnRenamed("cnt", "new_cnt")
    both = before.join(after, ["file_id", "word"], "full_outer").select(
        "file_id", "word",
        F.coalesce("old_cnt", F.lit(0)).cast("bigint").alias("old_cnt"),
        F.coalesce("new_cnt", F.lit(0)).cast("bigint").alias("new_cnt"),
    )
    kind = F.when(F.col("old_cnt") == 0, "insert").when(F.col("new_cnt") == 0, "delete").otherwise("update")
    return both.where(F.col("old_cnt") != F.col("new_cnt")).select(
        "file_id", "word", "old_cnt", "new_cnt", (F.col("new_cnt") - F.col("old_cnt")).alias("delta"), kind.alias("kind")
    )


CHANGE_COUNT_DELTAS_SQL = _UPSERT_SQL + """
SELECT file_id, word, CAST(coalesce(s.cnt, 0) AS BIGINT) AS old_cnt, CAST(coalesce(a.cnt, 0) AS BIGINT) AS new_cnt,
       CAST(coalesce(a.cnt, 0) - coalesce(s.cnt, 0) AS BIGINT) AS delta,
       CASE WHEN coalesce(s.cnt, 0) = 0 THEN 'insert' WHEN coalesce(a.cnt, 0) = 0 THEN 'delete' ELSE 'update' END AS kind
FROM start s FULL OUTER JOIN after a USING (file_id, word)
WHERE coalesce(s.cnt, 0) <> coalesce(a.cnt, 0)
"""
