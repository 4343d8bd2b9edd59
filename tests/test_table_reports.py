"""Jobs over the documents, conversations, pages and benchmark tables agree with their SQL."""

from __future__ import annotations

import pytest

from support import assert_same_rows
from wordcensus.plans import table_reports as q

CASES = [
    (q.bag_of_words_documents, q.BAG_OF_WORDS_DOCUMENTS_SQL),
    (q.term_distribution_documents, q.TERM_DISTRIBUTION_DOCUMENTS_SQL),
    (q.term_distribution_sources, q.TERM_DISTRIBUTION_SOURCES_SQL),
    (q.bag_of_words_conversations, q.BAG_OF_WORDS_CONVERSATIONS_SQL),
    (q.term_distribution_pages, q.TERM_DISTRIBUTION_PAGES_SQL),
    (q.bag_of_words_benchmark, q.BAG_OF_WORDS_BENCHMARK_SQL),
    (q.bag_of_words_sources, q.BAG_OF_WORDS_SOURCES_SQL),
    (q.term_distribution_conversations, q.TERM_DISTRIBUTION_CONVERSATIONS_SQL),
    (q.role_term_distribution, q.ROLE_TERM_DISTRIBUTION_SQL),
    (q.language_hit_rate, q.LANGUAGE_HIT_RATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)
