"""Reports of many folders, merged reports and reports of the current corpus."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from support import assert_same_rows, spark_rows
from wordcensus.plans import report_sets as q
from wordcensus.session import fresh_folder
from wordcensus.sources.files import read_reports, read_text_files, write_reports

CASES = [
    (q.folder_reports, q.FOLDER_REPORTS_SQL),
    (q.merged_reports, q.MERGED_REPORTS_SQL),
    (q.current_corpus_reports, q.CURRENT_CORPUS_REPORTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)


def test_reports_come_back_in_order_and_are_never_overwritten(spark):
    # Folder names that look like numbers, dates or escapes are kept as they are.
    names = ["01", "1", "2026-01-01", "a/b c", "100%"]
    rows = [(n, 0, f"d{i:03}", f"line {i}") for n in names for i in range(50)] + [(n, 1, "Total", "Total") for n in names]
    reports, folder = spark.createDataFrame(rows, "folder STRING, section INT, doc STRING, line STRING"), fresh_folder(spark, "many")
    write_reports(reports, folder)
    got = sorted(spark_rows(read_reports(spark, folder)))
    assert got == sorted((n, i + 1, f"line {i}" if i < 50 else "Total") for n in names for i in range(51))
    with pytest.raises(AnalysisException):
        write_reports(reports, folder)


def test_merging_reads_names_that_end_like_counts(spark):
    # Report lines made up for the test; the last one of each report is its total.
    lines = [("a", 1, "my the,notes the,2 of,1"), ("a", 2, "Total the,2 of,1"), ("b", 1, "Total the,1"), ("b", 2, "empty"),
             ("b", 3, "my the,notes the,3"), ("b", 4, "Total the,3")]
    counts = q.report_counts(spark.createDataFrame(lines, "folder STRING, line_no BIGINT, line STRING"))
    assert sorted(spark_rows(counts)) == [("Total", "the", 1), ("my the,notes", "of", 1), ("my the,notes", "the", 5)]


def test_byte_order_marks_are_dropped_on_any_line(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("﻿one\n﻿two\nth﻿ree\n", encoding="utf-8")
    assert sorted(r.text for r in read_text_files(spark, str(tmp_path / "in")).collect()) == ["one", "th﻿ree", "two"]
