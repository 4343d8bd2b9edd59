"""The change feed: current contents, merged counts and their laws (batching, order, replay)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, spark_rows
from wordcensus.operators.changes import MaintainedCounts, line_file_counts
from wordcensus.plans import change_feed as q
from wordcensus.plans.tables import read_table
from wordcensus.session import fresh_folder

CASES = [
    (q.current_file_contents, q.CURRENT_FILE_CONTENTS_SQL),
    (q.incremental_counts_upsert, q.INCREMENTAL_COUNTS_UPSERT_SQL),
    (q.incremental_max_counts, q.INCREMENTAL_MAX_COUNTS_SQL),
    (q.change_count_deltas, q.CHANGE_COUNT_DELTAS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_order_and_replay_do_not_matter(spark, odd, seed):
    changes = read_table(spark, odd, "file_changes")
    ids = sorted(r.change_id for r in changes.select("change_id").distinct().collect())
    rng = random.Random(seed)
    rng.shuffle(ids)
    cuts = sorted(rng.sample(range(1, len(ids)), 3))
    groups = [ids[a:b] for a, b in zip([0, *cuts], [*cuts, len(ids)])]
    table = MaintainedCounts(spark, fresh_folder(spark, "law"))
    table.start(line_file_counts(read_table(spark, odd, "file_lines")))
    for i, group in enumerate(groups):
        batch = changes.where(F.col("change_id").isin(group))
        table.apply(batch)
        if i == 1:
            table.apply(batch)
    table.apply(changes.where(F.col("change_id").isin(groups[0])))
    assert sorted(spark_rows(table.table())) == sorted(spark_rows(q.incremental_counts_upsert(spark, odd)))


def test_older_change_is_ignored(spark):
    # The change events and counts below are made up for the test.
    folder = fresh_folder(spark, "older")
    table = MaintainedCounts(spark, folder)
    table.start(spark.createDataFrame([(1, "the", 5)], "file_id BIGINT, word STRING, cnt BIGINT"))
    schema = "change_id BIGINT, file_id BIGINT, change_type STRING, version BIGINT, changed_at TIMESTAMP, content STRING"
    new = spark.createDataFrame([(10, 1, "update", 3, None, "of of")], schema)
    old = spark.createDataFrame([(9, 1, "update", 2, None, "and")], schema)
    table.apply(new)
    table.apply(old)
    assert sorted(spark_rows(table.table())) == [(1, "of", 2)]
    gone = spark.createDataFrame([(11, 1, "delete", 4, None, None)], schema)
    table.apply(gone)
    assert table.table().count() == 0


def test_restart_keeps_applied_changes(spark):
    # The change event and counts below are made up for the test.
    folder = fresh_folder(spark, "restart")
    counts = spark.createDataFrame([(1, "the", 5), (2, "and", 1)], "file_id BIGINT, word STRING, cnt BIGINT")
    schema = "change_id BIGINT, file_id BIGINT, change_type STRING, version BIGINT, changed_at TIMESTAMP, content STRING"
    change = spark.createDataFrame([(10, 1, "update", 3, None, "of of")] * 2, schema)
    first = MaintainedCounts(spark, folder)
    first.start(counts)
    first.apply(change)
    again = MaintainedCounts(spark, folder)
    again.start(counts)
    again.apply(change)
    assert sorted(spark_rows(again.table())) == [(1, "of", 2), (2, "and", 1)]
