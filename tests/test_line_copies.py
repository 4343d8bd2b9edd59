"""Which copy of a redelivered line counts, in batch jobs, in streams and in files' lines."""

from __future__ import annotations

import datetime as dt

from support import spark_rows
from wordcensus.operators.lines import first_arrivals
from wordcensus.plans import line_reports
from wordcensus.session import fresh_folder
from wordcensus.streaming.jobs import StreamingTermCounts, read_record_stream
from wordcensus.streaming.line_changes import LINE_SCHEMA

T0 = dt.datetime(2026, 1, 1)

# Records made up for the test: (file, offset, line, minute of arrival).
RECORDS = [
    (1, 0, None, 0), (1, 0, "the of", 5), (1, 0, "the the the", 9),
    (1, 10, "and", 3), (1, 10, None, 3),
    (2, 0, None, 1), (2, 0, None, 2),
    (2, 7, "of b", 4), (2, 7, "of a", 4),
]
COUNTS = [("1.txt", "and", 1), ("1.txt", "of", 1), ("1.txt", "the", 1), ("2.txt", "a", 1), ("2.txt", "of", 1)]


def records(spark, rows=RECORDS):
    made = [(f, f"s3a://b/{f}.txt", f"{f}.txt", o, line, T0 + dt.timedelta(minutes=m)) for f, o, line, m in rows]
    return spark.createDataFrame(made, LINE_SCHEMA)


def test_an_earlier_null_copy_never_hides_a_text(spark):
    folder = fresh_folder(spark, "copies")
    records(spark).write.parquet(f"{folder}/file_lines.parquet")
    assert sorted(spark_rows(line_reports.term_counts(spark, folder))) == COUNTS
    assert line_reports.vocabulary_filter(spark, folder).count() == sum(c for *_, c in COUNTS)


def test_without_text_first_the_earliest_record_counts(spark):
    kept = {(r.file_id, r.byte_offset): r.line for r in first_arrivals(records(spark), text_first=False).collect()}
    assert kept == {(1, 0): None, (1, 10): None, (2, 0): None, (2, 7): "of a"}


def test_streams_choose_the_same_copy_in_any_order(spark):
    for order in (RECORDS, RECORDS[::-1]):
        source, job = fresh_folder(spark, "copies-source"), StreamingTermCounts(spark, fresh_folder(spark, "copies-stream"))
        for start in range(0, len(order), 3):
            records(spark, order[start:start + 3]).coalesce(1).write.mode("append").parquet(source)
            job.run(read_record_stream(spark, source))
        assert sorted(spark_rows(job.counts())) == COUNTS
