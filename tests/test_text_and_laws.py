"""Tokenizer cases, laws the counts obey, and the shape of the physical plans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from support import spark_rows
from wordcensus.functions.text import normalized, skipped_file_name, tokens
from wordcensus.operators.counting import filter_vocabulary, term_counts, term_max_counts, tokenize
from wordcensus.operators.reports import count_list_report, distribution_report
from wordcensus.plans import line_reports, table_reports

# Each case: a text and the tokens the default vocabulary keeps from it.
TOKEN_CASES = [
    ("It's", ["it"]),
    ("don't", []),
    ("to-do", ["to", "do"]),
    ("a_b", ["a"]),
    ("the2 2the", []),
    ("THE\tEnd", ["the"]),
    ("  the  the ", ["the", "the"]),
    ("is was years", []),
    ("<a href>", ["a"]),
    ("año", ["a"]),
    ("thé", []),
    ("MAKE", ["make"]),
    ("İT", ["i"]),
    ("the﻿of​in on", ["the", "of", "in", "on"]),
    ("ＴＨＥ the", ["the"]),
    ("\U0001d400 the", ["the"]),
    ("", []),
    (None, []),
]


def test_tokenizer_cases(spark):
    rows = [(i, t) for i, (t, _) in enumerate(TOKEN_CASES)]
    df = spark.createDataFrame(rows, "doc INT, text STRING")
    kept = filter_vocabulary(tokenize(df, keep=("doc",)))
    got = {}
    for r in kept.collect():
        got.setdefault(r.doc, []).append(r.word)
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert sorted(got.get(i, [])) == sorted(want), TOKEN_CASES[i]


def test_token_order_and_normal_form(spark):
    df = spark.createDataFrame([("It's a To-Do: ÀB the2\r",)], "text STRING")
    row = df.select(tokens("text").alias("t"), normalized("text").alias("n")).first()
    assert row.t == ["it", "s", "a", "to", "do", "b", "the2"]
    assert row.n == "it s a to do   b the2 "


def test_skipped_names(spark):
    names = ["_x", ".x", "x._COPYING_", "x_", "a.txt", "README"]
    df = spark.createDataFrame([(n,) for n in names], "name STRING")
    skipped = [r.name for r in df.where(skipped_file_name("name")).collect()]
    assert sorted(skipped) == sorted(["_x", ".x", "x._COPYING_"])


def _random_corpus(seed: int, n_docs: int = 40):
    # Random text made up for the test from common words, invented words and separators.
    rng = random.Random(seed)
    words = ["the", "of", "and", "a", "to", "their", "they", "zork", "Blip", "THE", "it's", "x2", "año"]
    seps = [" ", "  ", "\t", ", ", "-", "\n"]
    docs = []
    for d in range(n_docs):
        text = "".join(rng.choice(words) + rng.choice(seps) for _ in range(rng.randint(0, 60)))
        docs.append((f"d{rng.randint(0, 25)}", text))
    return docs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_counts_do_not_depend_on_partitioning_or_line_splits(spark, seed):
    docs = _random_corpus(seed)
    whole = spark.createDataFrame(docs, "doc STRING, text STRING")
    lines = spark.createDataFrame([(d, part) for d, t in docs for part in t.split("\n")], "doc STRING, text STRING")

    def counts(df):
        return sorted(spark_rows(term_counts(filter_vocabulary(tokenize(df)))))

    base = counts(whole)
    assert counts(whole.repartition(7)) == base
    assert counts(lines.repartition(3)) == base
    kept = filter_vocabulary(tokenize(whole)).count()
    assert sum(c for _, _, c in base) == kept


@pytest.mark.parametrize("seed", [4, 5])
def test_both_jobs_list_the_same_documents_and_maxima_hold(spark, seed):
    df = spark.createDataFrame(_random_corpus(seed), "doc STRING, text STRING")
    counts = term_counts(filter_vocabulary(tokenize(df)))
    job1 = {r.doc for r in count_list_report(counts).collect()}
    job2 = {r.doc for r in distribution_report(counts).where("section = 0").collect()}
    assert job1 == job2
    maxima = dict(spark_rows(term_max_counts(counts)))
    per_doc = spark_rows(counts)
    for word, top in maxima.items():
        values = [c for _, w, c in per_doc if w == word]
        assert max(values) == top


def test_empty_input_gives_a_bare_total_line(spark):
    df = spark.createDataFrame([("z.txt", "zebra is quick")], "doc STRING, text STRING")
    report = distribution_report(term_counts(filter_vocabulary(tokenize(df))))
    assert [tuple(r) for r in report.collect()] == [(1, "Total", "Total")]


def test_all_words_case(spark):
    from wordcensus.vocabulary import COMMON_WORDS

    ordered = sorted(COMMON_WORDS)
    text = " ".join(" ".join([w] * (i + 1)) for i, w in enumerate(ordered))
    counts = term_counts(filter_vocabulary(tokenize(spark.createDataFrame([("all.txt", text)], "doc STRING, text STRING"))))
    line = count_list_report(counts).first().line
    assert line == "all.txt " + ", ".join(str(i) for i in range(1, 101))
    total = distribution_report(counts).where("section = 1").first().line
    assert total.split(" ")[1:] == [f"{w},{i + 1}" for i, w in reversed(list(enumerate(ordered)))]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_aggregate_before_shuffling(spark, sf001):
    for df in (line_reports.term_counts(spark, sf001), table_reports.table_corpus(spark, sf001, "documents", "doc_id", "text")
               .transform(tokenize).transform(filter_vocabulary).transform(term_counts)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
        assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    import re

    plan = _plan(line_reports.term_counts(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<file_id:bigint,file_name:string,byte_offset:bigint,line:string,arrived_at:timestamp>"]
    assert "StringStartsWith(file_name,_)" in plan
