"""Periodic runs, shards and token alignment against plain versions on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import struct
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from wordcensus.llm import periodic_runs, sharding, token_alignment
from wordcensus.session import fresh_folder

# Texts made up for the tests: looping, odd, repeated, empty and missing ones.
TEXTS = [
    "to be or not to be", "buy now " * 30, "a " * 40 + "b", None, "", " \t\n", "to be or not to be",
    "x y z " * 9 + "x y x y x y x y x y x y x y x y x y x y x y x y x y", "naïve – ‘quoted’ 東京 🙂 " * 8, "tab\there\x0band\x0cthere",
    "w" * 30_000, " ".join(f"w{i % 7000}" for i in range(30_000)), "<|endoftext|> </s> <0x41>", "  two  spaces ",
]
SCHEMA = "doc_id BIGINT, text STRING, runs STRING, links STRING, Shard STRING"


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "r", "l", "s") for i, t in enumerate(texts)], SCHEMA)


def plain_runs(words, min_words, min_repeats):
    """All runs by walking over the text once for each period."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end > start and length >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_words,min_repeats", [(1, 2), (6, 3), (24, 3), (8, 4)])
def test_runs_equal_a_walk_for_each_period(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(300):
        texts = []
        for _ in range(3):
            words = []
            for _ in range(rng.randint(0, 6)):
                words += [rng.choice("abc") for _ in range(rng.randint(1, 5))] * rng.randint(1, 6)
            texts.append(" ".join(words))
        for text, (runs, kept) in zip(texts, periodic_runs.collapsed(texts, min_words, min_repeats)):
            words = text.split()
            assert runs == plain_runs(words, min_words, min_repeats)
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert kept == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_loop_report(spark):
    rows = {r.doc_id: r for r in periodic_runs.loop_report(documents(spark)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS[:10]):
        words = (text or "").encode().split()
        runs = plain_runs(words, 24, 3)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        assert (rows[i].n_runs, rows[i].start, rows[i].length, rows[i].period) == (len(runs), *best)
        assert rows[i].runs_sha256 == sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
    assert rows[1].exponent_milli == 30_000 and rows[3].exponent_milli is None
    assert rows[1].collapsed_sha256 == sha256(b"buy now").hexdigest()
    assert rows[3].collapsed_sha256 == rows[5].collapsed_sha256 == sha256(b"").hexdigest()
    assert (rows[11].length, rows[11].period) == (30_000, 7000)
    assert periodic_runs.loop_report(documents(spark).limit(0)).count() == 0


def plain_shard(key: str, weights: dict[int, float]) -> int:
    def draw(shard):
        number = xxhash.xxh64_intdigest(struct.pack("<i", shard), xxhash.xxh64_intdigest(key.encode(), 42))
        return -weights[shard] / math.log(((number >> 11) + 0.5) / 2**53), shard

    return max(map(draw, weights))[1]


def test_shards_equal_plain_draws_and_slots_have_no_gaps(spark):
    docs = documents(spark, [f"text {i % 50}" for i in range(600)] + [None, ""])
    docs = docs.union(docs.limit(20)).union(spark.createDataFrame([(None, "lost", "", "", ""), (None, "lost", "", "", ""), (None, None, "", "", "")], SCHEMA))
    weights = {n: 1.0 for n in range(5)}
    rows = sharding.shard_slots(docs, 5, grown=6).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is not None:
            assert r.shard == plain_shard(str(r.doc_id), weights)
            assert r.grown_shard == plain_shard(str(r.doc_id), weights | {5: 1.0})
            text = f"text {r.doc_id % 50}" if r.doc_id < 600 else ""
            assert (r.size, r.text_crc32) == (len(text) + 1, crc32(text.encode()))
        assert r.grown_shard in (r.shard, 5)
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 60
    assert len({r.shard for r in rows if r.doc_id is None and r.size == 5}) == 1
    assert sharding.shard_slots(docs.limit(0), 5).count() == 0


def test_weights_share_out_and_files_hold_all_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_FILE", 200)
    docs, folder = documents(spark, ["same text"] * 3000), fresh_folder(spark, "shards")
    sharding.write_shards(docs, folder, {0: 1.0, 7: 3.0})
    back = spark.read.parquet(folder)
    assert back.count() == 3000 and set(docs.columns) <= set(back.columns)
    counts = Counter(r[0] for r in back.select(back.columns[-1]).collect())
    assert 0.7 < counts[7] / 3000 < 0.8
    with pytest.raises(ValueError):
        sharding.shard_of(docs.text, {0: 0.0})


def plain_alignments(texts, folder):
    """Every pair of tokens compared, text by text, with the tokenizers' own libraries."""
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    rows, counts = [], Counter()
    for text in texts:
        whole, spans = b" " + (text or "").encode(), []
        a = a_model.encode(" " + text, add_special_tokens=False) if text else None
        b = b_model.encode(text) if text else []
        pieces = [b_model.id_to_piece(i) for i in b]
        b_sizes = [1 if b_model.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(b, pieces)]
        a_sizes = [len(t) for t in a.tokens] if text else []
        for ids, sizes in ((a.ids if text else [], a_sizes), (b, b_sizes)):
            at, found = 0, []
            for i, size in zip(ids, sizes):
                found.append((i, at, at + size))
                at += size
            assert not text or at == len(whole)
            spans.append(found)
        links = [(x[0], y[0]) for x in spans[0] for y in spans[1] if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in spans[0]} & {y[2] for y in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if lo <= s < hi) for side in spans) for lo, hi in zip([0, *cuts], cuts))
        rows.append((len(spans[0]), len(spans[1]), len(cuts), links, groups))
        counts.update(links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(na, nb, ng, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), groups)
            for na, nb, ng, links, groups in rows]


def test_alignment_equals_comparing_all_pairs(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [t if t is None or len(t) < 1000 else t[:700] for t in TEXTS]
    want = plain_alignments(texts, folder)
    monkeypatch.setattr(token_alignment, "PORTION", 300)
    got = token_alignment.token_alignment(documents(spark, texts), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    rows = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    assert [rows[i] for i in range(len(texts))] == want
    assert rows[3] == rows[4] == (0, 0, 0, 0, 0, 0, "")


def test_alignment_of_an_empty_table_and_long_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    assert token_alignment.token_alignment(documents(spark).limit(0), *files).count() == 0
    rows = token_alignment.token_alignment(documents(spark, TEXTS), *files, digest=True).collect()
    assert len(rows) == len(TEXTS) and all(r.n_links >= max(r.n_a, r.n_b) and len(r.groups) in (0, 64) for r in rows)
