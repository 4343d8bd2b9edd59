"""Streams give the same rows for a table in one file and for the same table in several part files."""

from __future__ import annotations

import pytest

from support import spark_rows
from wordcensus.streaming import queries


@pytest.fixture(scope="module")
def in_parts(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name in ("file_lines", "file_changes", "corpus_files"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [
    queries.streaming_term_counts, queries.streaming_term_max, queries.streaming_distribution_report, queries.streaming_clean_lines,
    queries.streaming_daily_counts, queries.streaming_change_upsert,
])
def test_folder_and_single_file_agree(spark, data_root, in_parts, query):
    want = sorted(spark_rows(query(spark, f"{data_root}/sf0.001")), key=repr)
    assert want and sorted(spark_rows(query(spark, in_parts)), key=repr) == want
