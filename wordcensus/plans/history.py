"""The corpus in the past: reports as they would have been at earlier dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcensus.operators.timeline import monthly_maxima
from wordcensus.plans.sql_prelude import VOCAB_SQL, tokens_sql
from wordcensus.plans.tables import read_table


def total_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Each default word's largest count in one file at the end of every month with a change."""
    return monthly_maxima(read_table(spark, root, "file_lines"), read_table(spark, root, "file_changes"))


TOTAL_LINE_HISTORY_SQL = f"""
WITH lines AS (SELECT file_id, line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, byte_offset ORDER BY arrived_at, line) AS rn
    FROM file_lines WHERE line IS NOT NULL) WHERE rn = 1),
start AS (SELECT file_id, word, count(*) AS cnt FROM (SELECT file_id, unnest({tokens_sql('line')}) AS word FROM lines)
          WHERE word IN ({VOCAB_SQL}) GROUP BY file_id, word),
ch AS (SELECT DISTINCT *, CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS m FROM file_changes),
months AS (SELECT DISTINCT m AS month FROM ch),
dec AS (SELECT * FROM (SELECT months.month, ch.*, row_number() OVER (PARTITION BY month, file_id ORDER BY version DESC, change_id DESC) AS rn
                       FROM months JOIN ch ON ch.m <= months.month) WHERE rn = 1),
new AS (SELECT month, file_id, word, count(*) AS cnt FROM (
          SELECT month, file_id, unnest({tokens_sql('content')}) AS word FROM dec WHERE change_type <> 'delete')
        WHERE word IN ({VOCAB_SQL}) GROUP BY month, file_id, word),
state AS (SELECT month, s.* FROM months CROSS JOIN start s
          WHERE NOT EXISTS (SELECT 1 FROM dec d WHERE d.month = months.month AND d.file_id = s.file_id)
          UNION ALL SELECT * FROM new),
maxima AS (SELECT month, word, max(cnt) AS cnt, count(*) AS n_files FROM state GROUP BY month, word)
SELECT *, row_number() OVER (PARTITION BY month ORDER BY cnt DESC, word) AS rank FROM maxima"""
