"""Quality classifier: ordinal regression on graded ratings.

A cumulative-link (proportional odds) model: one weight per hashed text feature is shared by
all grades, and ordered thresholds cut the score into grades, so that
``P(grade > j) = sigmoid(score - threshold_j)``. From it each document gets its expected grade
and the probability of reaching the grade asked for, by which documents are selected.

The model is fitted on at most ``max_rated`` rated documents, chosen by a hash of their id; the
scores cover every document and its whole text, one row at a time, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.llm.columns import free_name, text_or_empty
from wordcensus.llm.words import plain_words
from wordcensus.plans.tables import read_table

FEATURE_BITS = 18
MAX_RATED = 20_000
#: A feature gets a weight if it occurs in this many rated documents, and their grades differ from chance by so many standard deviations.
MIN_DOCUMENTS = 8
MIN_DEVIATIONS = 3.0


def text_features(text: str, bits: int = FEATURE_BITS) -> np.ndarray:
    """Hashed features of a whole text, each once: its words, their last two bytes, repetition and length.

    Words are lower-cased (A-Z) and taken without punctuation, endings with it. The share of distinct words and
    the logarithm of the word count enter as bands.
    """
    words = text.encode("utf-8", "replace").lower().split()
    distinct, whole = set(plain_words(text)), set(words)
    endings = {w[-2:] for w in whole}
    bands = (b"\0v%d" % (10 * len(whole) // max(len(words), 1)), b"\0n%d" % len(words).bit_length())
    hashed = np.fromiter(
        (h for group in (map(crc32, distinct), (crc32(e, 1) for e in endings), map(crc32, bands)) for h in group),
        np.uint32,
        len(distinct) + len(endings) + 2,
    )
    return np.unique(hashed & np.uint32((1 << bits) - 1))


@dataclass(frozen=True)
class OrdinalModel:
    """Shared feature weights and ascending thresholds between ``len(thresholds) + 1`` grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    bits: int = FEATURE_BITS

    def above(self, text: str) -> np.ndarray:
        """For each threshold, the probability that the text's grade lies above it."""
        score = self.weights[text_features(text, self.bits)].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def _telling(seen: np.ndarray, rated: np.ndarray) -> np.ndarray:
    """How much each feature tells of the grade, 0 if it could be chance.

    For any way to part the grades in two, it is the log ratio of the feature's frequency in
    lower and higher grades. ``seen`` counts documents by grade and feature, ``rated`` by grade.
    """
    total, telling = seen.sum(0), np.zeros(seen.shape[1])
    for low, n in zip(np.cumsum(seen, axis=0)[:-1], np.cumsum(rated)[:-1]):
        p = n / rated.sum()
        sure = np.abs(low - p * total) > MIN_DEVIATIONS * np.sqrt(p * (1 - p) * total)
        ratio = np.log((low + 1) / (n + 2)) - np.log((total - low + 1) / (rated.sum() - n + 2))
        telling = np.maximum(telling, np.where(sure, np.abs(ratio), 0))
    return np.where(total >= MIN_DOCUMENTS, telling, 0)


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, n_grades: int, bits: int = FEATURE_BITS,
                steps: int = 300, rate: float = 0.05, penalty: float = 1e-3) -> OrdinalModel:
    """Fit weights and thresholds by full-batch Adam steps on the penalised log-likelihood."""
    seen = np.zeros((n_grades, 1 << bits))
    for f, grade in zip(features, grades):
        seen[grade, f] += 1
    telling = _telling(seen, np.bincount(grades, minlength=n_grades))
    used = np.flatnonzero(telling)
    strength = telling[used]
    slot = np.full(1 << bits, -1, np.int32)
    slot[used] = np.arange(len(used))
    # Documents are taken in parts, so that a step needs little memory.
    parts = []
    for at in range(0, len(features), 1000):
        columns = [c[c >= 0] for c in (slot[f] for f in features[at:at + 1000])]
        parts.append((np.concatenate(columns), np.array([len(c) for c in columns]), slice(at, at + len(columns))))

    # Thresholds are a first value and the logarithms of the gaps, which keeps them in order.
    share = np.cumsum(np.bincount(grades, minlength=n_grades) + 1.0)[:-1] / (len(grades) + n_grades)
    start = np.log(share / (1 - share))
    theta = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    k = len(used)
    at = np.arange(len(grades))
    for step in range(1, steps + 1):
        cuts = np.cumsum(np.concatenate([theta[k:k + 1], np.exp(theta[k + 1:])]))
        score = np.concatenate([np.diff(np.concatenate([[0.0], np.cumsum((strength * theta[:k])[c])])[np.cumsum([0, *n])]) for c, n, _ in parts])
        above = 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -500, 500)))
        padded = np.hstack([np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))])
        chance = np.maximum(padded[at, grades] - padded[at, grades + 1], 1e-12)
        slope = padded * (1 - padded)
        by_score = (slope[at, grades] - slope[at, grades + 1]) / chance / len(grades)
        by_cut = np.zeros_like(padded)
        by_cut[at, grades] -= slope[at, grades] / chance
        by_cut[at, grades + 1] += slope[at, grades + 1] / chance
        by_cut = by_cut[:, 1:-1].sum(0) / len(grades)
        gaps = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([
            strength * sum(np.bincount(c, weights=np.repeat(by_score[rows], n), minlength=k) for c, n, rows in parts) - penalty * theta[:k],
            gaps[:1],
            gaps[1:] * np.exp(theta[k + 1:]),
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(1 << bits, np.float32)
    weights[used] = strength * theta[:k]
    return OrdinalModel(weights, np.cumsum(np.concatenate([theta[k:k + 1], np.exp(theta[k + 1:])])), bits)


def fit_quality(docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text",
                max_rated: int = MAX_RATED) -> OrdinalModel | None:
    """Fit the model on rated documents; ``ratings`` has ``id_col`` and ``grade`` (0 is worst).

    At most ``max_rated`` ratings are used, those with the smallest hash of their id. Ratings
    without an id or with a grade outside ``0 … n_grades - 1`` are left out. Returns None if no
    rated document is left.
    """
    chosen = (
        ratings.select(F.col(id_col).alias("rated_id"), F.col("grade").cast("int").alias("rated_grade"))
        .where(F.col("rated_id").isNotNull() & F.col("rated_grade").between(0, n_grades - 1))
        .groupBy("rated_id").agg(F.min("rated_grade").alias("rated_grade"))
        .orderBy(F.xxhash64("rated_id"), "rated_id").limit(max_rated)
    )

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_features(t).tobytes())

    texts = docs.select(F.col(id_col).alias("rated_id"), text_or_empty(text_col).alias("rated_text"))
    # At most max_rated pairs of two numbers: a bounded broadcast.
    rows = (
        texts.join(F.broadcast(chosen), "rated_id")
        .select("rated_grade", packed("rated_text").alias("features"))
        .limit(2 * max_rated).collect()
    )
    if not rows:
        return None
    features = [np.frombuffer(r.features, np.uint32) for r in rows]
    return fit_ordinal(features, np.array([r.rated_grade for r in rows]), n_grades)


def score_quality(docs: DataFrame, model: OrdinalModel | None, at_least: int, text_col: str = "text",
                  min_probability: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of ``at_least`` or more) and ``accepted``.

    A null text is scored as the empty text. Without a model (no ratings) the two figures are
    null and every document is accepted. New columns take a free name where theirs is taken.
    Each row is judged by itself, so repeated rows get the same result.
    """
    grade, tail, accepted = (free_name(docs, c) for c in ("expected_grade", "tail_probability", "accepted"))
    if model is None:
        return docs.withColumns({grade: F.lit(None).cast("double"), tail: F.lit(None).cast("double"), accepted: F.lit(True)})

    @F.pandas_udf("struct<grade double, tail double>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        above = np.array([model.above(t) for t in texts]).reshape(len(texts), len(model.thresholds))
        return pd.DataFrame({"grade": above.sum(1), "tail": above[:, at_least - 1]})

    judged = free_name(docs, "judged")
    return (
        docs.withColumn(judged, judge(text_or_empty(text_col)))
        .withColumns({grade: F.col(f"{judged}.grade"), tail: F.col(f"{judged}.tail")})
        .withColumn(accepted, F.col(tail) >= min_probability)
        .drop(judged)
    )


#: Grades of the ratings table: 0 is abusive text, 1 is other text of low quality, 2 is sound text.
SOUND = 2


def rated_documents(labels: DataFrame) -> DataFrame:
    """Grades from the quality and toxicity marks; a row with a missing mark has no grade."""
    return labels.select(
        "doc_id",
        F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), SOUND).alias("grade"),
    )


def graded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with their grades by a model fitted on the rated documents among them."""
    model = fit_quality(docs, rated_documents(read_table(spark, root, "labels")), SOUND + 1)
    return score_quality(docs, model, SOUND)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade, probability of sound text and the verdict for every document."""
    docs = read_table(spark, root, "documents")
    return graded_documents(spark, docs, root).select("doc_id", "expected_grade", "tail_probability", "accepted")
