"""How files are worded: variety of words, and words of a list in context, over the line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.operators.lines import STRETCH_KEY, counted_lines, in_stretches
from wordcensus.operators.sequences import phrases_in_context, token_sequence, wording_variety
from wordcensus.plans.line_reports import line_table
from wordcensus.plans.sql_prelude import LINES_SQL_PRELUDE, tokens_sql
from wordcensus.plans.tables import read_table
from wordcensus.vocabulary import word_list

_SEQUENCES_SQL = LINES_SQL_PRELUDE + f""",
split AS (SELECT file_id, byte_offset, file_name, {tokens_sql('line')} AS t FROM lines WHERE line IS NOT NULL),
placed AS (SELECT file_id, byte_offset, file_name, w, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset, i) AS pos
           FROM (SELECT file_id, byte_offset, file_name, unnest(t) AS w, unnest(range(len(t))) AS i FROM split)),
files AS (SELECT file_id, list(w ORDER BY pos) AS ws, count(*) AS n FROM placed GROUP BY file_id)
"""


def vocabulary_richness(spark: SparkSession, root: str) -> DataFrame:
    """How varied each file's wording is: the mean share of distinct words over windows of 100 tokens."""
    return wording_variety(token_sequence(counted_lines(in_stretches(line_table(spark, root)), key=STRETCH_KEY)))


VOCABULARY_RICHNESS_SQL = _SEQUENCES_SQL + """
SELECT file_id, n AS n_tokens, len(list_distinct(any_value(ws))) AS n_distinct, avg(len(list_distinct(ws[s:s + 99])) / least(n, 100)) AS richness
FROM (SELECT *, unnest(range(1, greatest(n - 99, 1) + 1)) AS s FROM files) GROUP BY file_id, n"""


def concordance(spark: SparkSession, root: str, list_id: int = 3) -> DataFrame:
    """Every use of a word list's words and phrases, with the five tokens before and after it."""
    sequence = token_sequence(counted_lines(in_stretches(line_table(spark, root)), key=STRETCH_KEY), keep=("file_name", "byte_offset"))
    phrases = word_list(read_table(spark, root, "word_lists"), list_id).select(F.col("word").alias("text"))
    return phrases_in_context(sequence, phrases).select(
        "file_id", "phrase", "pos", F.col("file_name").alias("doc"), "byte_offset", "before", "after")


CONCORDANCE_SQL = _SEQUENCES_SQL + f""",
phrases AS (SELECT DISTINCT p FROM (SELECT {tokens_sql('word')} AS p FROM word_lists WHERE list_id = 3) WHERE len(p) > 0)
SELECT file_id, array_to_string(p, ' ') AS phrase, pos, file_name AS doc, byte_offset,
       CASE WHEN pos > 1 THEN array_to_string(ws[greatest(pos - 5, 1):pos - 1], ' ') ELSE '' END AS before,
       CASE WHEN pos + len(p) <= n THEN array_to_string(ws[pos + len(p):pos + len(p) + 4], ' ') ELSE '' END AS after
FROM placed JOIN phrases ON w = p[1] JOIN files USING (file_id) WHERE ws[pos:pos + len(p) - 1] = p"""
