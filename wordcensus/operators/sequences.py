"""Files read as one sequence of tokens across line ends: wording variety and words in context.

A file is cut into stretches of bytes, and what needs the tokens around a token works on pieces of a stretch that overlap by as many
tokens as needed. So a file of any length is spread over many tasks, and texts leave a task as lines, never as single
tokens. Only files of several stretches need the ends of the neighbouring ones and the number of tokens before.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcensus.functions.text import tokens
from wordcensus.operators.counting import broadcast_if_small
from wordcensus.operators.lines import in_stretches

STRETCH_BYTES = 1 << 20
STRETCH_TOKENS = 10_000
#: Phrase lists with more first words than this are only looked up by a join.
FEW_WORDS = 1000


def token_sequence(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``lines``, which have one row a line, as sequences of tokens: by ``file_id`` and ``stretch``, in the order of ``place``.

    Lines that are in stretches already stay where they are. The ``keep`` columns are kept for each token.
    """
    near = lines if "stretch" in lines.columns else in_stretches(lines, STRETCH_BYTES)
    return near.where("line IS NOT NULL").select("file_id", "stretch", F.col("byte_offset").alias("place"), "line", *keep)


def _kept(sequence: DataFrame) -> list[str]:
    return [c for c in sequence.columns if c not in ("file_id", "stretch", "place", "line")]


def _stretches(sequence: DataFrame) -> DataFrame:
    """``(file_id, stretch, tokens)``: all tokens of each stretch in order, each with its line's kept columns."""
    kept = _kept(sequence)
    lines = F.array_sort(F.collect_list(F.struct("place", "line", *[F.col(c).alias(f"kept_{c}") for c in kept])))
    split = F.flatten(F.transform("lines", lambda line: F.transform(
        tokens(line.line), lambda word: F.struct(word.alias("word"), *[line[f"kept_{c}"].alias(c) for c in kept]))))
    return sequence.groupBy("file_id", "stretch").agg(lines.alias("lines")).select("file_id", "stretch", split.alias("tokens")).where("size(tokens) > 0")


def overlapping_pieces(sequence: DataFrame, before: int, after: int) -> DataFrame:
    """The tokens of a :func:`token_sequence` in pieces, each with the tokens ``before`` and ``after`` it.

    Returns ``(file_id, n_tokens, start, skip, own, tokens)``: the tokens of the file and of those before the piece; in ``tokens`` the piece's
    ``own`` ones follow ``skip`` earlier ones.
    """
    long = broadcast_if_small(sequence.where("stretch > 0").select("file_id").distinct())
    in_file = Window.partitionBy("file_id").orderBy("stretch")
    size = F.size("tokens")
    ends = _stretches(sequence.join(long, "file_id", "left_semi")).select(
        "file_id", "stretch", size.alias("n"), F.slice("tokens", 1, after).alias("head"),
        F.slice("tokens", F.greatest(size - before, F.lit(0)) + 1, before).alias("tail"))
    around = ends.select(
        "file_id", "stretch", F.sum("n").over(Window.partitionBy("file_id")).alias("n_tokens"),
        F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        F.flatten(F.collect_list("tail").over(in_file.rowsBetween(-max(before, 1), -1))).alias("earlier"),
        F.flatten(F.collect_list("head").over(in_file.rowsBetween(1, max(after, 1)))).alias("later"))
    none = F.slice("tokens", 1, 0)
    whole = _stretches(sequence).join(around, ["file_id", "stretch"], "left").select(
        "file_id", F.coalesce("n_tokens", size).alias("n_tokens"), F.coalesce("start", F.lit(0)).alias("start"), size.alias("n"),
        F.coalesce(F.size("earlier"), F.lit(0)).alias("begin"),
        F.concat(F.coalesce("earlier", none), "tokens", F.coalesce("later", none)).alias("tokens"))

    def piece(first):
        own = F.least(F.lit(STRETCH_TOKENS), F.col("n") - first)
        skip = F.least(F.lit(before), F.col("begin") + first)
        return F.struct(
            (F.col("start") + first).alias("start"), skip.alias("skip"), own.alias("own"),
            F.slice("tokens", F.col("begin") + first - skip + 1, skip + own + after).alias("tokens"))

    firsts = F.sequence(F.lit(0), F.col("n") - 1, F.lit(STRETCH_TOKENS))
    return whole.select("file_id", "n_tokens", F.explode(F.transform(firsts, piece)).alias("piece")).select("file_id", "n_tokens", "piece.*")


def _added(text: str, skip: int, start: int, n_tokens: int, window: int) -> tuple[int, list[str]]:
    """Distinct words that a piece's own tokens add to the file's windows, summed up, and its different words."""
    numbers = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, text.split(" ")), np.int64)
    order = np.argsort(ids, kind="stable")
    last = np.full(len(ids), -1 - start + skip - 1)
    again = ids[order[1:]] == ids[order[:-1]]
    last[order[1:][again]] = order[:-1][again]
    pos = np.arange(len(ids)) + start - skip + 1
    last = np.maximum(last + start - skip + 1, 0)
    first = np.maximum(pos - min(n_tokens, window) + 1, last + 1)
    added = np.maximum(np.minimum(pos, max(n_tokens - window + 1, 1)) - first + 1, 0)
    return int(added[skip:].sum()), list(numbers)


def wording_variety(sequence: DataFrame, window: int = 100) -> DataFrame:
    """``(file_id, n_tokens, n_distinct, richness)`` of each file of a :func:`token_sequence`.

    ``richness`` is the mean share of distinct tokens over all windows of ``window`` successive tokens; a shorter
    file is one window. No window is built: a token adds one distinct word to each window that
    holds it but not the same word's occurrence before it.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [_added(*row, window) for row in zip(b["text"], b["skip"], b["start"], b["n_tokens"])]
            whole = b["own"] == b["n_tokens"]
            yield pd.DataFrame({
                "file_id": b["file_id"], "n_tokens": b["n_tokens"], "added": [added for added, _ in found],
                "n_distinct": [len(words) if w else 0 for (_, words), w in zip(found, whole)],
                "words": [None if w else words for (_, words), w in zip(found, whole)],
            })

    pieces = overlapping_pieces(sequence, window - 1, 0)
    text = F.array_join(F.col("tokens.word"), " ").alias("text")
    parts = pieces.select("file_id", F.col("n_tokens").cast("long"), F.col("start").cast("long"), "skip", "own", text).mapInPandas(
        measure, "file_id long, n_tokens long, added long, n_distinct long, words array<string>")
    # The words of files in several pieces are counted once for the file.
    words = parts.select("file_id", "n_tokens", "n_distinct", "added", F.posexplode_outer("words").alias("i", "word")).groupBy("file_id", "n_tokens", "word").agg(
        F.sum(F.when(F.coalesce("i", F.lit(0)) == 0, F.col("added")).otherwise(0)).alias("added"), F.max("n_distinct").alias("n_distinct"))
    windows, length = F.greatest(F.col("n_tokens") - window + 1, F.lit(1)), F.least("n_tokens", F.lit(window))
    return words.groupBy("file_id", "n_tokens").agg(
        F.sum("added").alias("added"), (F.max("n_distinct") + F.count("word")).alias("n_distinct")
    ).select("file_id", "n_tokens", "n_distinct", (F.col("added") / (windows * length)).alias("richness"))


def phrases_in_context(sequence: DataFrame, phrases: DataFrame, around: int = 5) -> DataFrame:
    """Every place of each of ``phrases(text)`` in a :func:`token_sequence`, with the tokens ``before`` and ``after`` it.

    A text is split into tokens like the files; texts without tokens give nothing, and equal phrases count once.
    Returns ``file_id``, ``pos``, the token's number in its file from 1, the sequence's kept columns, and ``phrase``, ``before`` and
    ``after``, joined by spaces.
    """
    wanted = phrases.select(tokens("text").alias("parts")).where("size(parts) > 0").distinct()
    longest = wanted.agg(F.max(F.size("parts"))).first()[0] or 1
    firsts = [r[0] for r in wanted.select(F.col("parts")[0]).distinct().limit(FEW_WORDS + 1).collect()]

    def at(i):
        return F.get("tokens", F.col("skip") + i)

    def place(i):
        here = F.col("skip") + i + 1
        return F.struct(
            (F.col("start") + i + 1).cast("long").alias("pos"), at(i).alias("token"), F.slice("tokens", here, longest + around)["word"].alias("ahead"),
            F.slice("tokens", F.greatest(here - around, F.lit(1)), F.least(here - 1, F.lit(around)))["word"].alias("before"))

    places = F.sequence(F.lit(0), F.col("own") - 1)
    if len(firsts) <= FEW_WORDS:
        places = F.filter(places, lambda i: at(i)["word"].isin(firsts))
    placed = overlapping_pieces(sequence, around, longest - 1 + around).select("file_id", F.explode(F.transform(places, place)).alias("p")).select(
        "file_id", "p.pos", "p.token.*", "p.ahead", "p.before")
    size = F.size("parts")
    found = placed.join(broadcast_if_small(wanted.withColumn("word", F.col("parts")[0])), "word").where(F.slice("ahead", 1, size) == F.col("parts"))
    return found.select(
        "file_id", "pos", *_kept(sequence), F.array_join("parts", " ").alias("phrase"), F.array_join("before", " ").alias("before"),
        F.array_join(F.slice("ahead", size + 1, around), " ").alias("after"))
