"""Line ingest matches its SQL; estimates stay within their stated errors of exact values."""

from __future__ import annotations

import math

import pytest

from support import assert_same_rows, duck_rows, spark_rows
from wordcensus.plans import approximate as q
from wordcensus.plans import line_ingest
from wordcensus.plans.tables import read_table
from wordcensus.session import fresh_folder


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_validated_line_ingest(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(line_ingest.validated_line_ingest(spark, root), root, line_ingest.VALIDATED_LINE_INGEST_SQL)


def test_ingest_rerun_replaces_and_quarantines(spark, odd):
    folder = fresh_folder(spark, "ingest")
    records = read_table(spark, odd, "file_lines")
    first = sorted(spark_rows(line_ingest.ingest_lines(records, folder)))
    second = sorted(spark_rows(line_ingest.ingest_lines(records, folder)))
    assert first == second
    bad = line_ingest.ingested(spark, folder, "quarantine")
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons == {"skipped_name", "undecodable"}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_distinct_tokens(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = {r[0]: r[1:] for r in spark_rows(q.approx_distinct_tokens(spark, root))}
    want = {r[0]: r[1:] for r in duck_rows(root, q.APPROX_DISTINCT_TOKENS_EXACT_SQL)}
    assert got.keys() == want.keys()
    for folder, (est, n) in got.items():
        assert n == want[folder][1]
        assert abs(est - want[folder][0]) <= 0.05 * want[folder][0]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_document_frequency(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = dict(spark_rows(q.approx_document_frequency(spark, root)))
    want = dict(duck_rows(root, q.APPROX_DOCUMENT_FREQUENCY_EXACT_SQL))
    assert got.keys() == want.keys()
    assert all(abs(got[w] - want[w]) <= 0.05 * want[w] for w in want)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_top_tokens(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = spark_rows(q.approx_top_tokens(spark, root))
    true = dict(duck_rows(root, q.APPROX_TOP_TOKENS_EXACT_SQL))
    c20 = sorted(true.values(), reverse=True)[min(19, len(true) - 1)]
    assert len(got) == min(20, len(true))
    words = {w for w, _, _ in got}
    assert all(true[w] >= 0.99 * c20 for w in words)
    assert all(w in words for w, n in true.items() if n > 1.01 * c20)
    assert all(abs(est - true[w]) <= 0.01 * true[w] for w, est, _ in got)
    assert [r for _, _, r in got] == list(range(1, len(got) + 1)) or sorted(r for *_, r in got) == list(range(1, len(got) + 1))


def test_sampled_word_totals(spark, data_root):
    root = f"{data_root}/sf0.1"
    a = dict(spark_rows(q.sampled_word_totals(spark, root, seed=7)))
    b = dict(spark_rows(q.sampled_word_totals(spark, root, seed=7)))
    assert a == b
    exact = dict(duck_rows(root, q.SAMPLED_WORD_TOTALS_EXACT_SQL))
    big = [w for w, t in exact.items() if t >= 100_000]
    assert big
    for w in big:
        assert abs(a.get(w, 0.0) - exact[w]) <= 0.1 * exact[w]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_count_percentiles(spark, request, tables):
    root = request.getfixturevalue(tables)
    exact = dict(duck_rows(root, q.APPROX_COUNT_PERCENTILES_EXACT_SQL))
    for word, n_docs, p50, p90 in spark_rows(q.approx_count_percentiles(spark, root)):
        cnts = list(exact[word])
        assert n_docs == len(cnts)
        slack = max(1, math.floor(0.01 * n_docs))
        for p, frac in ((p50, 0.5), (p90, 0.9)):
            target = math.ceil(frac * n_docs)
            lo, hi = max(1, target - slack), min(n_docs, target + slack)
            assert p in cnts[lo - 1 : hi]
