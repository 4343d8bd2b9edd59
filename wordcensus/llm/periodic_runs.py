"""Passages that repeat themselves: finding all periodic runs of words and collapsing them.

A run is a stretch of words with period ``p`` (words ``p`` apart are equal) that can't be extended
to either side. Generated and scraped texts hold such loops. All runs of a text are found with an enhanced suffix array:

* Neighbours in the suffix array share as many words as the LCP array says. Its intervals stand for
  the repeated phrases of the text: an interval of depth ``d`` holds all suffixes that begin with a phrase of ``d`` words.
* A run of period ``d`` ends in a square, a phrase of ``d`` words that stands twice in a row and then
  goes on differently. Both suffixes, ``i`` and ``i + d``, lie in the phrase's interval, in different children of it.
  So it is enough to take the suffixes of all children but the largest and to look whether the inverse suffix array
  puts ``i + d`` or ``i - d`` in the interval: at most n log n look-ups.
* Rotating the square to the left, as long as the words agree, gives the start of the run.

The arrays hold the texts of a whole portion at once: words are numbered anew in each text, so suffixes
of different texts share nothing. No tree is built, and each step is a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcensus.llm.columns import text_or_empty
from wordcensus.llm.words import portions

MIN_WORDS = 24
MIN_REPEATS = 3
_BLOCK = 1 << 12


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, place, lcp)``: suffixes in order, each one's place in it, and words shared with the one before.

    By prefix doubling: each round sorts by twice as many words, and only suffixes that still tie.
    Suffixes must not tie at the end of ``words``, so its last number must occur once.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    first = np.r_[True, words[order[1:]] != words[order[:-1]]]
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(first)[np.cumsum(first) - 1]
    ranks, width = [rank.copy()], 1
    while len(tied := np.flatnonzero(~(first & np.r_[first[1:], True]))):
        suffixes = order[tied]
        group, following = rank[suffixes], rank[suffixes + width]
        by = np.lexsort((following, group))
        order[tied], group, following = suffixes[by], group[by], following[by]
        first[tied] = np.r_[True, (group[1:] != group[:-1]) | (following[1:] != following[:-1])]
        starts = np.maximum.accumulate(np.where(first[tied], tied, 0))
        rank[order[tied]] = starts
        ranks.append(rank.copy())
        width *= 2
    lcp = np.zeros(n + 1, np.int64)
    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    left, right, shared = order[near - 1], order[near], np.zeros(len(near), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][left + shared] == ranks[level][right + shared]
        shared[same] += 1 << level
    lcp[near] = shared
    return order, rank, lcp


def _nearest(lcp: np.ndarray, step: int, smaller: bool) -> np.ndarray:
    """For each place the nearest one before (``step`` -1) or after (1) with a smaller LCP, or one not larger.

    Each round follows the places found so far, so the distance covered doubles.
    """
    found = np.arange(len(lcp)) + step
    todo = np.flatnonzero(lcp > 0)
    while len(todo):
        at = found[todo]
        todo = todo[lcp[at] >= lcp[todo] if smaller else lcp[at] > lcp[todo]]
        found[todo] = found[found[todo]]
    return found


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges of ``sizes`` from ``starts`` on, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def branching_repeats(words: np.ndarray, repeats: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """``(end, period)`` of each place where a phrase has stood ``repeats`` times in a row, and its period breaks.

    ``words`` must end with a number that occurs once. Sorted by end, then period.
    """
    order, place, lcp = suffix_array(words)
    low, high, after = _nearest(lcp, -1, True), _nearest(lcp, 1, True), _nearest(lcp, 1, False)
    # Each place with an LCP starts a child of its interval; the child before the first of them starts the interval.
    splits = np.flatnonzero(lcp > 0)
    heads = splits[np.unique(low[splits] * np.int64(len(lcp)) + high[splits], return_index=True)[1]]
    depth, low_of, high_of = (np.r_[a[splits], a[heads]] for a in (lcp, low, high))
    start, end = np.r_[splits, low[heads]], np.r_[after[splits], heads]
    sizes = end - start
    ranked = np.lexsort((-sizes, high_of, low_of))
    largest = np.r_[True, (low_of[ranked][1:] != low_of[ranked][:-1]) | (high_of[ranked][1:] != high_of[ranked][:-1])][:len(ranked)]
    small = ranked[~largest]
    suffix = order[_spread(start[small], sizes[small])]
    d, lo, hi = (np.repeat(a[small], sizes[small]) for a in (depth, low_of, high_of))

    def inside(at: np.ndarray) -> np.ndarray:
        known = (at >= 0) & (at < len(words))
        where = place[np.where(known, at, 0)]
        return known & (where >= lo) & (where < hi)

    ends, periods = [], []
    for first in (suffix, suffix - d):
        hit = inside(first) & inside(first + d)
        for earlier in range(1, repeats - 1):
            hit &= inside(first - earlier * d)
        i, p = first[hit], d[hit]
        breaks = words[i + p] != words[i + 2 * p]
        ends.append((i + 2 * p)[breaks])
        periods.append(p[breaks])
    both = np.unique(np.stack([np.concatenate(ends), np.concatenate(periods)]), axis=1)
    return both[0], both[1]


def _agreeing(words: np.ndarray, end: int, period: int) -> int:
    """How many words before ``end`` equal the word ``period`` before them, without a break."""
    count = 0
    while True:
        stop = end - count
        start = max(stop - _BLOCK, period)
        if start >= stop:
            return count
        differ = np.flatnonzero(words[start:stop] != words[start - period:stop - period])
        if len(differ):
            return count + stop - start - 1 - int(differ[-1])
        count += stop - start


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of at least ``min_words`` and ``min_repeats`` periods, by start, then period.

    ``words`` are numbers, the last of which must occur once. ``min_repeats`` is 2 or more.
    """
    runs, here, before = [], -1, []
    for end, period in zip(*(a.tolist() for a in branching_repeats(words, min_repeats))):
        if end != here:
            here, before = end, []
        # A multiple of a shorter period that already covers the square isn't the smallest period.
        if any(period % shorter == 0 and length >= 2 * period for shorter, length in before):
            continue
        length = period + _agreeing(words, end, period)
        before.append((period, length))
        if length >= max(min_words, min_repeats * period):
            runs.append((end - length, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(texts: list[str], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text, and its words joined by one space with only the first period of each run left."""
    split = [text.encode("utf-8", "replace").split() for text in texts]
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for words in split for w in words), np.int64)
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    bounds = np.r_[0, np.cumsum(sizes)]
    apart = ids + np.repeat(np.arange(len(split)) * max(len(numbers), 1), sizes)
    found = periodic_runs(np.r_[apart, -1], min_words, min_repeats) if len(ids) else []
    at = np.searchsorted(bounds, [start for start, _, _ in found], "right") - 1
    by_text: dict[int, list[tuple[int, int, int]]] = {}
    for text, (start, length, period) in zip(at.tolist(), found):
        by_text.setdefault(text, []).append((start - int(bounds[text]), length, period))
    for i, words in enumerate(split):
        runs = by_text.get(i, [])
        if runs:
            edges = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                edges[start + period] += 1
                edges[start + length] -= 1
            words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        yield runs, b" ".join(words).decode("utf-8")


_COLLAPSED = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def without_loops(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with a column ``loops``: the text's ``runs`` and its ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0. A null text counts as empty: no
    runs and an empty text. Every row is judged by itself, so repeated rows get equal results. A column named ``loops`` is replaced.
    """

    @F.pandas_udf(_COLLAPSED)
    def collapse(texts: pd.Series) -> pd.DataFrame:
        rows = [row for part in portions(texts) for row in collapsed(part, min_words, min_repeats)]
        return pd.DataFrame(rows, columns=["runs", "collapsed"], dtype=object)

    return docs.withColumn("loops", collapse(text_or_empty(text_col)))


def loop_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row the number of runs, the run of most repeats, and digests of all runs and of the collapsed text.

    Columns: ``id_col, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``. The run with
    the greatest length by period counts, of equal ones the first, then the one with the shorter period; without runs its columns are null.
    """
    found = without_loops(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))).select("id", "loops.*")
    top = F.expr("""aggregate(runs, CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>),
        (best, run) -> IF(best IS NULL OR run.length * best.period > best.length * run.period, run, best))""")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("top", top).select(
        F.col("id").alias(id_col), F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
