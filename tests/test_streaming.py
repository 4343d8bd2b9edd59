"""Streaming jobs: final tables equal the batch results, whatever the order, batching or restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, spark_rows
from wordcensus.plans import change_feed, line_ingest, line_reports
from wordcensus.plans.tables import read_table
from wordcensus.session import fresh_folder
from wordcensus.streaming import queries as q
from wordcensus.streaming.incremental import IncrementalLineCounts, monthly_cutoffs
from wordcensus.streaming.jobs import CleanLines, DailyCounts, StreamingTermCounts, read_record_stream

CASES = [
    (q.streaming_term_counts, line_reports.TERM_COUNTS_SQL),
    (q.streaming_term_max, line_reports.TERM_MAX_COUNTS_SQL),
    (q.streaming_distribution_report, line_reports.TERM_DISTRIBUTION_LINES_SQL),
    (q.streaming_clean_lines, line_ingest.VALIDATED_LINE_INGEST_SQL),
    (q.streaming_daily_counts, q.STREAMING_DAILY_COUNTS_SQL),
    (q.streaming_late_lines, q.STREAMING_LATE_LINES_SQL),
    (q.streaming_change_upsert, change_feed.INCREMENTAL_COUNTS_UPSERT_SQL),
    (q.incremental_line_batches, line_reports.TERM_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)


def shuffled_parts(spark, root, n_parts: int, seed: int) -> str:
    """The line table rewritten as ``n_parts`` files in a random order of rows."""
    folder = fresh_folder(spark, "stream-input")
    lines = read_table(spark, root, "file_lines").withColumn("_r", F.rand(seed))
    lines.repartition(n_parts, "_r").sortWithinPartitions("_r").drop("_r").write.parquet(folder)
    return folder


@pytest.mark.parametrize("seed", [3, 11])
def test_order_and_batching_do_not_matter(spark, odd, seed):
    src = shuffled_parts(spark, odd, 5, seed)
    job = StreamingTermCounts(spark, fresh_folder(spark, "s")).run(read_record_stream(spark, src, files_per_batch=2))
    assert sorted(spark_rows(job.counts())) == sorted(spark_rows(line_reports.term_counts(spark, odd)))
    report = sorted(spark_rows(q.report_rows(job.counts())))
    assert report == sorted(spark_rows(line_reports.term_distribution_lines(spark, odd)))


def grown_in_two_steps(spark, root: str):
    """A stream's folder that holds a part of the line table, and a function that adds the rest, repeated rows included."""
    folder = fresh_folder(spark, "growing")
    lines = read_table(spark, root, "file_lines")
    first, second = lines.where("pmod(hash(byte_offset, arrived_at), 2) = 0"), lines.where("pmod(hash(byte_offset, arrived_at), 3) <> 0 OR pmod(hash(byte_offset, arrived_at), 2) = 1")
    first.write.parquet(folder)
    return folder, lambda: second.write.mode("append").parquet(folder)


def test_jobs_go_on_after_a_stop(spark, odd):
    src, add_rest = grown_in_two_steps(spark, odd)
    root, files = fresh_folder(spark, "restart"), read_table(spark, odd, "corpus_files")
    jobs = {
        "counts": lambda: StreamingTermCounts(spark, f"{root}/counts"),
        "clean": lambda: CleanLines(spark, f"{root}/clean"),
        "daily": lambda: DailyCounts(spark, f"{root}/daily", files),
    }
    for job in jobs.values():
        job().run(read_record_stream(spark, src, files_per_batch=1))
    add_rest()
    counts, clean, daily = (job().run(read_record_stream(spark, src, files_per_batch=1)) for job in jobs.values())
    assert sorted(spark_rows(counts.counts())) == sorted(spark_rows(line_reports.term_counts(spark, odd)))
    assert_same_rows(clean.clean(), odd, line_ingest.VALIDATED_LINE_INGEST_SQL)
    assert {r.reason for r in clean.quarantine().collect()} == {"skipped_name", "undecodable"}
    assert_same_rows(daily.counts(), odd, q.STREAMING_DAILY_COUNTS_SQL)
    assert_same_rows(daily.late_lines(), odd, q.STREAMING_LATE_LINES_SQL)
    assert 0 < daily.closed.read().count() <= daily.counts().count()


def test_repeated_batch_changes_nothing(spark):
    # Line changes made up for the test.
    job = StreamingTermCounts(spark, fresh_folder(spark, "repeat"))
    changes = spark.createDataFrame([("a.txt", "the of the", 1), ("a.txt", "of", -1), ("b.txt", None, 1)], "file_name STRING, line STRING, sign INT")
    for _ in range(2):
        job.write_batch(changes, 0)
    assert spark_rows(job.counts()) == [("a.txt", "the", 2)]


def test_arrival_batches_repeat_a_stopped_run(spark, odd):
    lines = read_table(spark, odd, "file_lines")
    folder = fresh_folder(spark, "stopped")
    first, *others = monthly_cutoffs(lines)
    IncrementalLineCounts(spark, folder).run(lines, first)
    stopped = IncrementalLineCounts(spark, folder)
    # The next run stops after it wrote its counts, before its cut-off.
    write = stopped._write
    stopped._write = lambda rows, name, upto: None if name == "cutoffs" else write(rows, name, upto)
    stopped.run(lines, others[0])
    again = IncrementalLineCounts(spark, folder)
    for cutoff in (first, *others):
        again.run(lines, cutoff)
    assert sorted(spark_rows(again.table())) == sorted(spark_rows(line_reports.term_counts(spark, odd)))
