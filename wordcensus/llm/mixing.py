"""Mixing documents to target weights with soft domain membership.

A naive Bayes classifier, trained on a bounded sample of documents whose domain is known, gives
every document a probability for each domain. Each document then gets a rate, how often it
should be taken on average, such that the expected words of every domain meet the target:

    minimise  sum over domains d of (sum_i rate_i * words_i * p_id - target_d)^2 / (2 * size_d),  rate_i >= 0

by projected gradient steps from rate 1. A step needs one number for each domain, summed where
the documents lie; a document's rate follows from its own probabilities and the steps so far,
so nothing is written or shuffled between steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.llm.columns import text_or_empty
from wordcensus.llm.words import plain_words
from wordcensus.plans.tables import read_table
from wordcensus.session import cut_lineage

MAX_LABELLED = 5_000
MAX_WORDS = 20_000
#: A text's words aren't independent; together they count as this many at most.
EVIDENCE = 20
#: Languages and their share of the words in the mix that ``document_rates`` aims at.
LANGUAGE_MIX = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


@dataclass(frozen=True)
class DomainModel:
    """Domains, their log priors, and each word's log probability by domain; the last line is for unknown words."""

    domains: list[str]
    priors: np.ndarray
    words: dict[bytes, int]
    weights: np.ndarray

    def posterior(self, words: list[bytes]) -> np.ndarray:
        ids = np.fromiter(map(self.words.get, words, repeat(len(self.words))), np.int64, len(words))
        known = ids[ids < len(self.words)]
        score = self.priors.copy()
        if len(known):
            score += self.weights[known].mean(0) * min(len(known), EVIDENCE)
        chance = np.exp(score - score.max())
        return chance / chance.sum()


def fit_domains(docs: DataFrame, domain_col: str, id_col: str = "doc_id", text_col: str = "text",
                max_labelled: int = MAX_LABELLED) -> DomainModel:
    """Train on at most ``max_labelled`` documents with a known domain, those with the smallest hash of their id."""
    labelled = docs.where(F.col(domain_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = labelled.select(F.col(id_col).alias("chosen")).orderBy(F.xxhash64(id_col), id_col).limit(max_labelled).distinct()
    sample = (
        labelled.select(F.col(id_col).alias("chosen"), F.col(domain_col).cast("string").alias("domain"), text_or_empty(text_col).alias("text"))
        # At most max_labelled ids: a bounded broadcast.
        .join(F.broadcast(chosen), "chosen").select("domain", "text")
    )

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, texts = Counter(), Counter(batch["domain"])
            for domain, text in zip(batch["domain"], batch["text"]):
                counts.update((domain, w) for w in plain_words(text))
            keys = [*counts, *((d, None) for d in texts)]
            yield pd.DataFrame({
                "domain": pd.Series([d for d, _ in keys], dtype=object), "word": pd.Series([w for _, w in keys], dtype=object),
                "n": pd.Series([*counts.values(), *texts.values()], dtype="int64"),
            })

    counts = cut_lineage(sample.mapInPandas(tally, "domain string, word binary, n long").groupBy("domain", "word").agg(F.sum("n").alias("n")))
    texts = {r.domain: r.n for r in counts.where("word IS NULL").collect()}
    top = counts.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "word").limit(MAX_WORDS)
    rows = counts.join(F.broadcast(top), "word").select("domain", "word", "n").limit(MAX_WORDS * max(len(texts), 1)).collect()
    domains = sorted(texts)
    words = {w: i for i, w in enumerate(sorted({bytes(r.word) for r in rows}))}
    table = np.full((len(words), len(domains)), 0.5)
    for r in rows:
        table[words[bytes(r.word)], domains.index(r.domain)] += r.n
    priors = np.log(np.array([texts[d] for d in domains], float) / max(sum(texts.values()), 1))
    return DomainModel(domains, priors, words, np.log(table / np.maximum(table.sum(0), 1)))


def word_count(text: Column) -> Column:
    """The number of words that :func:`plain_words` finds."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: len(plain_words(t))).astype("int64")

    return count(text)


def memberships(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, membership)``: the probabilities follow the order of ``model.domains``."""

    @F.pandas_udf("struct<n long, p array<double>>")
    def member(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(words := plain_words(t)), model.posterior(words)) for t in texts]
        return pd.DataFrame(rows, columns=["n", "p"])

    return docs.select(F.col(id_col), member(text_or_empty(text_col)).alias("m")).select(
        id_col, F.col("m.n").alias("n_words"), F.col("m.p").alias("membership"))


def _rates(membership: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after the steps so far; a step is the gradient by domain."""
    rate = np.ones(len(membership))
    for step in steps:
        rate = np.maximum(0.0, rate - membership @ step)
    return rate


def fit_rates(members: DataFrame, domains: list[str], targets: dict[str, float], max_steps: int = 60,
              tolerance: float = 1e-3) -> DataFrame:
    """Add ``rate`` to ``members``; the mix keeps the number of words the documents have.

    ``targets`` are weights by domain. Domains without a target get weight 0; targets of domains
    that no document belongs to are left out. Without domains, words or targets every rate is 1.
    """

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(domains))
            for batch in batches:
                if len(batch):
                    p = np.stack(batch["membership"])
                    total += (batch["n_words"].to_numpy() * _rates(p, steps)) @ p
            yield pd.DataFrame({"domain": np.arange(len(domains)), "n": total})

        rows = members.select("n_words", "membership").mapInPandas(sums, "domain int, n double").groupBy("domain").agg(F.sum("n").alias("n")).collect()
        out = np.zeros(len(domains))
        for r in rows:
            out[r.domain] = r.n
        return out

    weights = np.array([max(targets.get(d, 0.0), 0.0) for d in domains])
    if not weights.sum():
        return members.withColumn("rate", F.lit(1.0))
    size = totals([])
    weights = np.where(size > 0, weights, 0)
    steps: list[np.ndarray] = []
    if size.sum() and weights.sum():
        aim, now = size.sum() * weights / weights.sum(), size
        while len(steps) < max_steps and np.abs(now - aim).sum() > tolerance * aim.sum():
            steps.append((now - aim) / np.maximum(size, 1e-9))
            now = totals(steps)

    @F.pandas_udf("double")
    def rate(membership: pd.Series) -> pd.Series:
        return pd.Series(_rates(np.stack(membership), steps) if len(membership) else [], dtype="float64")

    return members.withColumn("rate", rate("membership"))


def mixed(docs: DataFrame, targets: dict[str, float], domain_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, n_words, domains, rate)`` per document; ``domains`` maps each domain to its probability.

    Null texts count as empty: they get the prior probabilities and weigh nothing. Documents
    without a known domain are judged by their text like all others.
    """
    model = fit_domains(docs, domain_col, id_col, text_col)
    if not model.domains:
        nothing = F.create_map().cast("map<string,double>")
        return docs.select(id_col, word_count(text_or_empty(text_col)).alias("n_words"), nothing.alias("domains"), F.lit(1.0).alias("rate"))
    members = cut_lineage(memberships(docs, model, id_col, text_col))
    names = F.array(*map(F.lit, model.domains))
    return fit_rates(members, model.domains, targets).select(
        id_col, "n_words", F.map_from_arrays(names, "membership").alias("domains"), "rate")


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Sampling rates of all documents for the language mix ``LANGUAGE_MIX``."""
    return mixed(read_table(spark, root, "documents"), LANGUAGE_MIX, "lang")
