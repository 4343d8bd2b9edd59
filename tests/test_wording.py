"""Files as token sequences, and alerts on watched words. All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from support import assert_same_rows, spark_rows
from wordcensus.operators import sequences
from wordcensus.plans import wording
from wordcensus.session import fresh_folder
from wordcensus.streaming import queries
from wordcensus.streaming.alerts import WatchedWords
from wordcensus.streaming.jobs import read_record_stream
from wordcensus.streaming.line_changes import LINE_SCHEMA

CASES = [
    (wording.vocabulary_richness, wording.VOCABULARY_RICHNESS_SQL),
    (wording.concordance, wording.CONCORDANCE_SQL),
    (queries.watched_word_alerts, queries.WATCHED_WORD_ALERTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)


def test_stretches_of_a_sequence_do_not_show(spark, monkeypatch):
    rows = [(1, i * 40, f"w{i % 7} and w{i % 5} the end") for i in range(60)] + [(2, 0, "one"), (3, 0, None), (3, 9, "")]
    lines = spark.createDataFrame(rows, "file_id BIGINT, byte_offset BIGINT, line STRING")
    phrases = spark.createDataFrame([("The end",), ("the-end",), ("end w3 and",), ("one",), (None,), ("!",)], "text STRING")

    def results():
        sequence = sequences.token_sequence(lines)
        return sorted(spark_rows(sequences.wording_variety(sequence, 12))), sorted(spark_rows(sequences.phrases_in_context(sequence, phrases)))

    whole = results()
    assert (2, 1, 1, 1.0) in whole[0] and len(whole[0]) == 2
    assert (2, 1, "one", "", "") in whole[1] and sum(r[2] == "the end" for r in whole[1]) == 60
    monkeypatch.setattr(sequences, "STRETCH_TOKENS", 7)
    monkeypatch.setattr(sequences, "STRETCH_BYTES", 100)
    assert results() == whole


def test_tokens_travel_in_pieces_and_each_is_owned_once(spark, monkeypatch):
    monkeypatch.setattr(sequences, "STRETCH_TOKENS", 50)
    monkeypatch.setattr(sequences, "STRETCH_BYTES", 1000)
    rows = [(1, i * 40, f"a{i} b{i} c{i}") for i in range(60)] + [(2, 0, "one two"), (2, 9, "three")]
    lines = spark.createDataFrame(rows, "file_id BIGINT, byte_offset BIGINT, line STRING")
    pieces = sequences.overlapping_pieces(sequences.token_sequence(lines), 4, 2).orderBy("file_id", "start").collect()
    words = {f: [w for i, _, line in rows if i == f for w in line.split()] for f in (1, 2)}
    assert [p.own for p in pieces] == [50, 25, 50, 25, 30, 3]
    for p in pieces:
        assert p.n_tokens == len(words[p.file_id]) and p.skip == min(p.start, 4)
        assert [t.word for t in p.tokens] == words[p.file_id][p.start - p.skip:p.start + p.own + 2]


def test_a_phrase_list_of_many_words_finds_the_same(spark, monkeypatch):
    lines = spark.createDataFrame([(1, 0, "red fox and"), (1, 20, "blue fox")], "file_id BIGINT, byte_offset BIGINT, line STRING")
    phrases = spark.createDataFrame([("fox and blue",), ("red",), ("fox",)], "text STRING")
    few = sorted(spark_rows(sequences.phrases_in_context(sequences.token_sequence(lines), phrases)))
    monkeypatch.setattr(sequences, "FEW_WORDS", 1)
    assert sorted(spark_rows(sequences.phrases_in_context(sequences.token_sequence(lines), phrases))) == few and len(few) == 4


def test_alerts_are_corrected_and_taken_back(spark):
    source, words = fresh_folder(spark, "watched-lines"), spark.createDataFrame([("red",), ("blue",)], "word STRING")
    job = WatchedWords(spark, fresh_folder(spark, "watched"), words)
    at = lambda minute: dt.datetime(2026, 1, 1, 0, minute)

    def after(*rows):
        made = [(1, "p", "a.txt", offset, line, at(minute)) for offset, line, minute in rows]
        spark.createDataFrame(made, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        return sorted(spark_rows(job.run(read_record_stream(spark, source)).alerts()))

    assert after((0, "red red", 10), (9, "Blue", 11)) == []
    assert after((20, "red red", 30)) == [("a.txt", "red", at(30))]
    assert after((30, "red", 20)) == [("a.txt", "red", at(20))]
    assert after((0, "none", 5), (20, "none", 6)) == []
