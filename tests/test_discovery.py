"""Search, phrases, themes, style, vocabulary growth and history agree with their SQL and keep their laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, spark_rows
from wordcensus.operators.phrases import neighbour_counts, strongest_phrases
from wordcensus.operators.search import search_index, write_index
from wordcensus.operators.style import style_deviations
from wordcensus.operators.themes import _settle, theme_mixes
from wordcensus.operators.timeline import versions_in_force
from wordcensus.plans import change_feed, discovery, history
from wordcensus.session import fresh_folder

CASES = [
    (discovery.corpus_search, discovery.CORPUS_SEARCH_SQL),
    (discovery.collocations, discovery.COLLOCATIONS_SQL),
    (discovery.style_outliers, discovery.STYLE_OUTLIERS_SQL),
    (discovery.vocabulary_growth, discovery.VOCABULARY_GROWTH_SQL),
    (history.total_line_history, history.TOTAL_LINE_HISTORY_SQL),
]
COUNTS = "doc STRING, word STRING, cnt BIGINT"


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)


def texts(spark, rows):
    """Short texts made up for a test."""
    return spark.createDataFrame(rows, "doc STRING, text STRING")


def test_search_ranks_by_name_where_scores_tie(spark):
    index = fresh_folder(spark, "index")
    write_index(texts(spark, [("b", "Red fox"), ("a", "red"), ("a", "FOX"), ("c", "red red dog"), ("d", None), ("e", "cat cat")]), index)
    queries = spark.createDataFrame([("q", "fox-red"), ("q", "red!"), ("none", "bird"), ("empty", None)], "query STRING, text STRING")
    found = [(r.query, r["rank"], r.doc, r.n_terms) for r in search_index(spark, index, queries).orderBy("query", "rank").collect()]
    assert found == [("q", 1, "a", 2), ("q", 2, "b", 2), ("q", 3, "c", 1)]
    assert search_index(spark, index, queries, top=1).count() == 1


def test_neighbours_stay_within_a_text_and_chance_pairs_are_left_out(spark):
    rows = texts(spark, [("x", "new york is new"), ("x", "york"), ("x", ""), ("x", None), ("x", "New-York")])
    assert sorted(spark_rows(neighbour_counts(rows))) == [("is", "new", 1), ("new", "york", 2), ("york", "is", 1)]
    assert strongest_phrases(texts(spark, [("x", "a a a a")])).count() == 0
    assert strongest_phrases(rows, top=1).count() == 1


def test_style_ignores_length_and_equal_words(spark):
    rows = [("a", "the", 3), ("a", "of", 1), ("b", "the", 1), ("b", "of", 1), ("c", "the", 5)]
    got = {r.doc: r for r in style_deviations(spark.createDataFrame(rows, COUNTS)).collect()}
    longer = {r.doc: r for r in style_deviations(spark.createDataFrame([(d, w, 7 * n) for d, w, n in rows], COUNTS)).collect()}
    assert all(abs(got[d].delta - longer[d].delta) < 1e-12 for d in "abc")
    assert (got["b"].top_word, got["c"].top_word) == ("of", "of") and got["c"].top_z < 0 < got["b"].top_z
    assert tuple(style_deviations(spark.createDataFrame(rows[:2], COUNTS)).first()) == ("a", 4, 0.0, None, None)


def test_a_version_is_in_force_until_a_newer_one_is_recorded(spark):
    # File changes made up for the test: (change, file, type, version, month of the record).
    made = [(1, 7, "create", 1, 1), (2, 7, "update", 5, 3), (3, 7, "update", 2, 4), (4, 7, "delete", 6, 6),
            (4, 7, "delete", 6, 6), (5, 8, "create", 1, 4), (6, 8, "update", 2, 4)]
    changes = spark.createDataFrame([(c, f, t, v, dt.datetime(2026, m, 15)) for c, f, t, v, m in made],
                                    "change_id BIGINT, file_id BIGINT, change_type STRING, version BIGINT, changed_at TIMESTAMP")
    base = 2026 * 12 - 1
    got = {(r.file_id, r.change_id, r.since - base, r.until and r.until - base) for r in versions_in_force(changes).collect()}
    assert got == {(7, 1, 1, 3), (7, 2, 3, 6), (7, 4, 6, None), (8, 6, 4, None)}


def test_the_last_month_is_the_current_state(spark, odd):
    past = history.total_line_history(spark, odd)
    last = past.where(F.col("month") == past.agg(F.max("month")).first()[0]).select("word", "cnt", "n_files")
    assert sorted(spark_rows(last)) == sorted(spark_rows(change_feed.incremental_max_counts(spark, odd)))


def test_mixes_do_not_depend_on_how_the_counts_are_dealt(spark):
    # Documents made up for the test: each has words of one of two themes, the last has both.
    words = {f"d{d}": [f"{'ab'[d % 2]}{(d + i) % 26}" for i in range(6)] for d in range(48)} | {"both": ["a1", "a2", "a3", "b1", "b2", "b3"]}
    counts = spark.createDataFrame([(d, w, 4) for d, found in words.items() for w in found], COUNTS)
    one, many = ({(r.doc, r.theme): r.share for r in theme_mixes(counts.repartition(n, "word"), themes=2, passes=12).collect()} for n in (1, 7))
    assert len(one) == 98 and one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) < 1e-6 for k in one)


def test_inference_goes_on_where_it_stopped():
    rng = np.random.default_rng(1)
    sizes = np.array([3, 1, 5])
    weights, times, even = rng.random((2, 9)), rng.integers(1, 5, 9), np.full((2, 3), 4.0)
    twice = _settle(_settle(even, sizes, weights, times, 2), sizes, weights, times, 3)
    assert np.allclose(twice, _settle(even, sizes, weights, times, 5), atol=2e-3)
    settled = _settle(even, sizes, weights, times, None)
    assert np.allclose(settled, _settle(settled, sizes, weights, times, 1), atol=2e-3)
    assert np.allclose(settled.sum(axis=0), np.add.reduceat(times, [0, 3, 4]) + 1)
