"""Queries over the line table agree with their SQL statements, on clean and on odd tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows
from wordcensus.plans import line_reports as q

CASES = [
    (q.term_counts, q.TERM_COUNTS_SQL),
    (q.tokenize_lines, q.TOKENIZE_LINES_SQL),
    (q.vocabulary_filter, q.VOCABULARY_FILTER_SQL),
    (q.normalize_lines, q.NORMALIZE_LINES_SQL),
    (q.bag_of_words_arrays, q.BAG_OF_WORDS_ARRAYS_SQL),
    (q.term_max_counts, q.TERM_MAX_COUNTS_SQL),
    (q.rank_doc_terms_query, q.RANK_DOC_TERMS_SQL),
    (q.rank_corpus_terms_query, q.RANK_CORPUS_TERMS_SQL),
    (q.total_line, q.TOTAL_LINE_SQL),
    (q.count_lines, q.COUNT_LINES_SQL),
    (q.ranked_lines, q.RANKED_LINES_SQL),
    (q.term_distribution_lines, q.TERM_DISTRIBUTION_LINES_SQL),
    (q.sort_report, q.SORT_REPORT_SQL),
    (q.bag_of_words_lines, q.BAG_OF_WORDS_LINES_SQL),
    (q.unmatched_files, q.UNMATCHED_FILES_SQL),
    (q.kept_token_share, q.KEPT_TOKEN_SHARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)
