"""SQL statements (DuckDB dialect) of query results: the shared pieces the queries build on.

The views are the input tables under their own names. DuckDB lower-cases U+0130 to a plain
``i`` while Spark, like Java, gives ``i`` plus U+0307, so the SQL spells out that mapping
before lower-casing; every other character lower-cases alike for the purpose of ``[a-z0-9]``.
"""

from wordcensus.vocabulary import COMMON_WORDS

VOCAB_SQL = ", ".join(f"'{w}'" for w in COMMON_WORDS)


def lowered_sql(expr: str) -> str:
    """SQL lower-casing ``expr`` as Spark does."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def tokens_sql(expr: str) -> str:
    """SQL for the token list of ``expr``."""
    return f"regexp_extract_all({lowered_sql(expr)}, '[a-z0-9]+')"


SKIPPED_NAME_SQL = "(starts_with(file_name, '_') OR starts_with(file_name, '.') OR suffix(file_name, '._COPYING_'))"

LINES_SQL_PRELUDE = f"""
WITH readable AS (SELECT * FROM file_lines WHERE NOT {SKIPPED_NAME_SQL}),
lines AS (
  SELECT file_id, byte_offset, file_name, path, line, arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, byte_offset
                                 ORDER BY line IS NULL, arrived_at, line, file_name, path) AS rn
    FROM readable) WHERE rn = 1),
tokens AS (
  SELECT file_id, byte_offset, file_name AS doc, unnest({tokens_sql('line')}) AS word FROM lines),
kept AS (SELECT * FROM tokens WHERE word IN ({VOCAB_SQL})),
counts AS (SELECT doc, word, count(*) AS cnt FROM kept GROUP BY doc, word),
maxima AS (SELECT word, max(cnt) AS cnt FROM counts GROUP BY word)
"""
