"""The two jobs from folders of files to one ordered text file, on small hand-made corpora."""

from __future__ import annotations

import gzip
import os

import pytest

from support import duck_rows, spark_rows
from wordcensus.plans import file_jobs
from wordcensus.plans.line_reports import TERM_DISTRIBUTION_LINES_SQL
from wordcensus.session import fresh_folder
from wordcensus.sources.files import read_text_corpus, write_report

# Small corpora made up for the test, with the report lines the two jobs must write.
GOLDEN = {
    "no_ties": (
        {"f10.txt": "the the the the of\n", "f2.txt": "of of of the the and\n"},
        ["f10.txt 1, 4", "f2.txt 1, 3, 2"],
        ["f10.txt the,4 of,1", "f2.txt of,3 the,2 and,1", "Total the,4 of,3 and,1"],
    ),
    "prose": (
        {
            "a.txt": "The cat and the dog.\nTHE end, and a start.\n",
            "b.txt": "To be, or not to be: the question.\nAnd, and AND!\n",
            "c.txt": "zebra 123\n",
            "d.txt": "",
        },
        ["a.txt 1, 2, 3", "b.txt 3, 2, 1, 1, 1, 2"],
        ["a.txt the,3 and,2 a,1", "b.txt and,3 be,2 to,2 not,1 or,1 the,1", "Total and,3 the,3 be,2 to,2 a,1 not,1 or,1"],
    ),
    "prefix_order": (
        {"p.txt": "they they they their the the\n"},
        ["p.txt 2, 1, 3"],
        ["p.txt they,3 the,2 their,1", "Total they,3 the,2 their,1"],
    ),
    "no_matches": ({"z.txt": "zebra is quick\n"}, [], ["Total"]),
    "file_named_total": (
        {"Total": "the\n", "z.txt": "of of\n"},
        ["Total 1", "z.txt 2"],
        ["Total the,1", "z.txt of,2", "Total of,2 the,1"],
    ),
    "awkward_names": (
        {"50%.txt": "the\n", "a b.txt": "the the\n", "a+b.txt": "the the the\n", "_skip": "of\n", ".skip": "of\n",
         "x.txt._COPYING_": "of\n", "résumé.txt": "to\n"},
        ["50%.txt 1", "a b.txt 2", "a+b.txt 3", "résumé.txt 1"],
        ["50%.txt the,1", "a b.txt the,2", "a+b.txt the,3", "résumé.txt to,1", "Total the,3 to,1"],
    ),
    "at_sign": (
        {"x@1.txt": "the the\n", "x@2.txt": "the of\n"},
        ["x@1.txt 2", "x@2.txt 1, 1"],
        ["x@1.txt the,2", "x@2.txt of,1 the,1", "Total the,2 of,1"],
    ),
    "line_ends_and_bom": (
        {"e.txt": "﻿the\rof\r\nand\n", "z.txt.gz": b"to be\n"},
        ["e.txt 1, 1, 1", "z.txt.gz 1, 1"],
        ["e.txt and,1 of,1 the,1", "z.txt.gz be,1 to,1", "Total and,1 be,1 of,1 the,1 to,1"],
    ),
}


def make_folder(spark, files: dict) -> str:
    folder = fresh_folder(spark, "corpus").removeprefix("file:")
    os.makedirs(folder)
    for name, body in files.items():
        data = gzip.compress(body) if isinstance(body, bytes) else body.encode("utf-8")
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    return folder


@pytest.mark.parametrize("case", sorted(GOLDEN))
def test_golden_reports(spark, case):
    files, job1, job2 = GOLDEN[case]
    folder = make_folder(spark, files)
    out1 = file_jobs.bag_of_words_job(spark, [folder], fresh_folder(spark, "out"))
    assert [r.line for r in out1.orderBy("line_no").collect()] == job1
    out2 = fresh_folder(spark, "out")
    rows = file_jobs.term_distribution_job(spark, [folder], out2)
    assert [r.line for r in rows.orderBy("line_no").collect()] == job2
    assert len([f for f in os.listdir(out2.removeprefix("file:")) if f.startswith("part-")]) == 1


def test_same_base_name_in_two_folders_merges(spark):
    a = make_folder(spark, {"a.txt": "the\n"})
    b = make_folder(spark, {"a.txt": "the of\n"})
    rows = file_jobs.term_distribution_job(spark, [a, b], fresh_folder(spark, "out"))
    assert [r.line for r in rows.orderBy("line_no").collect()] == ["a.txt the,2 of,1", "Total the,2 of,1"]


def test_subfolders_are_not_read(spark):
    top = make_folder(spark, {"top.txt": "the\n"})
    os.makedirs(os.path.join(top, "sub"))
    with open(os.path.join(top, "sub", "n.txt"), "w") as fh:
        fh.write("of\n")
    assert sorted(spark_rows(read_text_corpus(spark, [top]))) == [("top.txt", "the")]


def test_missing_folder_raises(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_text_corpus(spark, [fresh_folder(spark, "missing")]).collect()


def test_existing_output_fails_and_is_kept(spark):
    folder = make_folder(spark, {"a.txt": "the\n"})
    out = fresh_folder(spark, "out")
    file_jobs.bag_of_words_job(spark, [folder], out)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        file_jobs.bag_of_words_job(spark, [make_folder(spark, {"b.txt": "of\n"})], out)
    assert [r.line for r in file_jobs.read_report(spark, out).collect()] == ["a.txt 1"]


def test_report_sink_matches_the_report(spark, odd):
    got = [r.line for r in file_jobs.report_sink(spark, odd).orderBy("line_no").collect()]
    want = [r[3] for r in sorted(duck_rows(odd, TERM_DISTRIBUTION_LINES_SQL))]
    assert got == want


def test_multi_file_report_keeps_order(spark, odd):
    from wordcensus.operators.reports import distribution_report
    from wordcensus.plans.line_reports import document_counts

    out = fresh_folder(spark, "parts")
    write_report(distribution_report(document_counts(spark, odd)), out)
    got = [r.line for r in file_jobs.read_report(spark, out).orderBy("line_no").collect()]
    want = [r[3] for r in sorted(duck_rows(odd, TERM_DISTRIBUTION_LINES_SQL))]
    assert got == want


def test_parse_rejects_lines_without_label(spark):
    # Report lines made up for the test; the second has no label.
    lines = spark.createDataFrame([(1, "a.txt the,2 of,1"), (2, " the,1"), (3, "Total the,2 of,1")], "line_no BIGINT, line STRING")
    rows, rejected = file_jobs.parse_distribution_report(lines)
    assert [r.line_no for r in rejected.collect()] == [2]
    assert sorted(spark_rows(rows)) == [(0, "a.txt", "of", 1, 2), (0, "a.txt", "the", 2, 1), (1, "Total", "of", 1, 2), (1, "Total", "the", 2, 1)]


def test_names_with_unicode_line_separators_survive_the_report(spark):
    from wordcensus.plans.file_jobs import parse_report_file, write_term_distribution
    from wordcensus.session import fresh_folder

    # The file names below are made up for the test.
    names = ["next\u0085line", "line\u2028separator the,1x"]
    corpus = spark.createDataFrame([(n, "the cat of the house") for n in names], "doc STRING, text STRING")
    path = fresh_folder(spark, "separators")
    write_term_distribution(corpus, path)
    docs = {r.doc for r in parse_report_file(spark, path).where("section = 0").collect()}
    assert docs == set(names)
