"""Discovering the themes of a corpus, and each document's mix of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from wordcensus.session import cut_lineage, fresh_folder

#: Words the themes are made of at most: the model keeps a weight for each one and theme on the driver.
THEME_WORDS = 20_000
#: Documents whose mixes are worked out together; this bounds a task's memory.
TOGETHER = 64
#: How far a mix may still move, in words for each theme, when it counts as settled.
SETTLED = 1e-3
_PACKED = StructType().add("numbers", "binary").add("times", "binary").add("mix", ArrayType(DoubleType()))


def telling_words(counts: DataFrame, min_docs: int = 3, max_share: float = 0.25, most: int = THEME_WORDS) -> list[str]:
    """Words that can tell themes apart: in at least ``min_docs`` documents and at most ``max_share`` of them, commonest first."""
    n = counts.select("doc").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs").between(min_docs, max(n * max_share, min_docs)))
    return [r.word for r in spread.orderBy(F.desc("docs"), "word").limit(most).collect()]


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """``exp(digamma(x))`` for positive numbers."""
    y = x + 6
    z = 1 / (y * y)
    return np.exp(np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - sum(1 / (x + i) for i in range(6)))


def _word_weights(theme_words: np.ndarray) -> np.ndarray:
    """What each word says for each theme, given how often the themes have it."""
    return _exp_digamma(theme_words) / _exp_digamma(theme_words.sum(axis=1, keepdims=True))


def _word_shares(mix: np.ndarray, sizes: np.ndarray, weights: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How many of its ``times`` each word of the documents owes to each theme."""
    shares = np.repeat(_exp_digamma(mix), sizes, axis=1) * weights
    return shares * (times / (shares.sum(axis=0) + 1e-100))


def _settle(mix: np.ndarray, sizes: np.ndarray, weights: np.ndarray, times: np.ndarray, steps: int | None) -> np.ndarray:
    """The documents' mixes after ``steps`` more steps of inference, or fewer where they settle before; None: until all have settled."""
    found, open_, done = mix.copy(), np.arange(len(sizes)), 0
    while len(open_) and done != steps:
        starts = np.cumsum(sizes) - sizes
        new = np.add.reduceat(_word_shares(mix, sizes, weights, times), starts, axis=1) + 1 / len(mix)
        moving = np.abs(new - mix).mean(axis=0) > SETTLED
        found[:, open_] = mix = new
        done += 1
        if not moving.all():
            kept = np.repeat(moving, sizes)
            open_, mix, sizes, weights, times = open_[moving], mix[:, moving], sizes[moving], weights[:, kept], times[kept]
    return found


def _documents(batches: Iterator[pa.RecordBatch], themes: int) -> Iterator[tuple]:
    """Few documents at a time: their rows, mixes by theme, numbers of words, and all their words and times."""
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            rows = batch.slice(start, TOGETHER)
            words, times = rows.column("numbers").to_pylist(), rows.column("times").to_pylist()
            yield (rows, rows.column("mix").flatten().to_numpy().reshape(-1, themes).T, np.array([len(t) for t in times]),
                   np.frombuffer(b"".join(words), np.int32), np.frombuffer(b"".join(times), np.uint8))


def _lists(mix: np.ndarray) -> pa.ListArray:
    """One list for each document from mixes by theme."""
    themes, n = mix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * themes), pa.array(mix.T.ravel()))


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each document's part of ``values``."""
    return pa.array([part.tobytes() for part in np.split(values, ends[:-1])], pa.binary())


def _even_mixes(docs: DataFrame, themes: int) -> DataFrame:
    """``docs(doc, found)``, where ``found`` has each word's number and times, in the form that passes go over: packed, with even mixes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = batch.column("found").flatten()
                numbers, times = (found.field(f).to_numpy(zero_copy_only=False) for f in ("number", "times"))
                ends = np.cumsum(batch.column("found").value_lengths().to_numpy())
                mean = 1 / themes + np.diff(np.cumsum(times, dtype=float)[ends - 1], prepend=0) / themes
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc"), _cut(numbers.astype(np.int32), ends), _cut(times.astype(np.uint8), ends), _lists(np.tile(mean, (themes, 1)))],
                    ["doc", "numbers", "times", "mix"])

    packed = StructType([docs.schema["doc"], *_PACKED])
    return docs.mapInArrow(pack, packed)


def _next_mixes(docs: DataFrame, weights: np.ndarray, steps: int | None) -> DataFrame:
    """``docs`` with mixes that fit the themes' word ``weights`` better, starting from those they have."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, mix, sizes, numbers, times in _documents(batches, len(shared.value)):
            mix = _settle(mix, sizes, shared.value.take(numbers, axis=1), times, steps)
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], _lists(mix)], rows.schema.names)

    return docs.mapInArrow(infer, docs.schema)


def _theme_words(docs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """How often each theme has each word, over all ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    themes = [f"theme{t}" for t in range(len(weights))]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(shared.value)
        for _, mix, sizes, numbers, times in _documents(batches, len(total)):
            for theme, shares in zip(total, _word_shares(mix, sizes, shared.value.take(numbers, axis=1), times)):
                theme += np.bincount(numbers, shares, len(theme))
        met = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), *map(pa.array, total[:, met])], ["number", *themes])

    parts = docs.mapInArrow(add, ", ".join(["number INT", *(f"{t} DOUBLE" for t in themes)]))
    sums = parts.groupBy("number").agg(*(F.sum(t).alias(t) for t in themes)).toPandas()
    whole = np.zeros_like(weights)
    whole[:, sums["number"]] = sums[themes].to_numpy().T
    return whole


def theme_mixes(counts: DataFrame, themes: int = 6, words: int = 10, passes: int = 40, seed: int = 7, steps: int = 10) -> DataFrame:
    """``(doc, theme, share, words)``: the share of each theme in every document of ``counts(doc, word, cnt)``.

    Themes are found by latent Dirichlet allocation (variational Bayes, each pass over all documents) and have no names; ``words`` lists
    the theme's most typical words. A word that occurs ``n`` times in a document counts about ``log2(n)``
    times, so that one very long document neither sets a theme by itself nor outgrows a task. The shares of a document add up to 1.
    Documents without a word of the model have no row.

    A document keeps its mix from pass to pass: each pass takes it up to ``steps`` steps further, as the themes still change, and
    after the last pass every mix is followed until it has settled.
    """
    vocabulary = telling_words(counts)
    if not vocabulary:
        return counts.select("doc", F.lit(0).alias("theme"), F.lit(1.0).alias("share"), F.array().cast("array<string>").alias("words")).limit(0)
    listed = counts.sparkSession.createDataFrame(list(enumerate(vocabulary)), "number INT, word STRING")
    times = (F.floor(F.log2("cnt")) + 1).cast("int")
    found = F.array_sort(F.collect_list(F.struct("number", times.alias("times")))).alias("found")
    # Read back from files, the documents are in as few tasks as their size and the cores call for, whatever the shuffle before.
    packed = fresh_folder(counts.sparkSession, "themes")
    _even_mixes(counts.join(F.broadcast(listed), "word").groupBy("doc").agg(found), themes).write.parquet(packed)
    docs = counts.sparkSession.read.parquet(packed)
    theme_words = np.random.default_rng(seed).gamma(100, 1 / 100, (themes, len(vocabulary)))
    try:
        for n in range(1, passes + 1):
            weights = _word_weights(theme_words)
            before, docs = docs, _next_mixes(docs, weights, steps).persist()
            rate = (10 + n) ** -0.51
            theme_words = (1 - rate) * theme_words + rate * (_theme_words(docs, weights) + 1 / themes)
            before.unpersist()
        inferred = cut_lineage(_next_mixes(docs, _word_weights(theme_words), None).select("doc", "mix"))
    finally:
        docs.unpersist()
    typical = [[vocabulary[i] for i in np.argsort(-theme, kind="stable")[:words]] for theme in theme_words]
    names = F.array(*(F.array(*map(F.lit, t)) for t in typical))
    whole = F.aggregate("mix", F.lit(0.0), lambda total, part: total + part)
    mixes = inferred.select("doc", whole.alias("whole"), F.posexplode("mix").alias("theme", "part"))
    return mixes.select("doc", "theme", (F.col("part") / F.col("whole")).alias("share"), F.get(names, F.col("theme")).alias("words"))
