"""Corpus statistics agree with their SQL statements, on clean and on odd tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, spark_rows
from wordcensus.plans import corpus_stats as q

CASES = [
    (q.folder_term_counts, q.FOLDER_TERM_COUNTS_SQL),
    (q.path_term_counts, q.PATH_TERM_COUNTS_SQL),
    (q.base_name_collisions, q.BASE_NAME_COLLISIONS_SQL),
    (q.dense_count_vectors, q.DENSE_COUNT_VECTORS_SQL),
    (q.tfidf_weights, q.TFIDF_WEIGHTS_SQL),
    (q.identical_bags, q.IDENTICAL_BAGS_SQL),
    (q.daily_term_counts, q.DAILY_TERM_COUNTS_SQL),
    (q.document_frequency, q.DOCUMENT_FREQUENCY_SQL),
    (q.max_count_holders, q.MAX_COUNT_HOLDERS_SQL),
    (q.corpus_word_totals, q.CORPUS_WORD_TOTALS_SQL),
    (q.word_pair_cooccurrence, q.WORD_PAIR_COOCCURRENCE_SQL),
    (q.topic_term_distribution, q.TOPIC_TERM_DISTRIBUTION_SQL),
    (q.custom_vocabulary_counts, q.CUSTOM_VOCABULARY_COUNTS_SQL),
    (q.all_lists_counts, q.ALL_LISTS_COUNTS_SQL),
    (q.corpus_top_words, q.CORPUS_TOP_WORDS_SQL),
    (q.data_vocabulary_counts, q.DATA_VOCABULARY_COUNTS_SQL),
    (q.redelivery_audit, q.REDELIVERY_AUDIT_SQL),
    (q.file_line_coverage, q.FILE_LINE_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_extended_list_counts(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(q.list_counts(spark, root, 6), root, q.custom_vocabulary_counts_sql(6))


def test_unknown_list_gives_no_rows(spark, sf001):
    assert q.list_counts(spark, sf001, 999).count() == 0


def test_next_offsets_across_byte_ranges(spark):
    from pyspark.sql import functions as F

    # A made-up file whose lines fall into several small byte ranges, some ranges empty.
    offsets = [0, 3, 4, 9, 25, 26, 40]
    keys = spark.createDataFrame([(1, o) for o in offsets] + [(2, 0)], "file_id BIGINT, byte_offset BIGINT")
    got = sorted(spark_rows(q.next_offsets(keys, bucket_bytes=5).select("file_id", "byte_offset", "next_offset")))
    want = [(1, o, n) for o, n in zip(offsets, offsets[1:] + [None])] + [(2, 0, None)]
    assert got == sorted(want, key=lambda r: (r[0], r[1]))
