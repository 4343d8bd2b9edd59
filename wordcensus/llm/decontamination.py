"""Benchmark decontamination by latent semantic retrieval.

Documents are read as overlapping passages of words. A randomised SVD of the passages' TF-IDF
vectors, computed where the documents lie, gives a latent space in which the passages of benchmark
items are compared with every passage by cosine. A passage that is close to one of an item is then checked word
by word: the longest common subsequence with the item must cover most of it, and most of the
item's answer must occur there. So reworded copies are found and chance likeness is not.

Terms are those of the benchmark, so the model's size follows the benchmark and not the
corpus. Large benchmarks are taken in blocks of about ``BLOCK_PASSAGES``; each block reads the documents
three times (term frequencies, SVD, search) and shuffles only sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.llm.columns import free_name, text_or_empty
from wordcensus.llm.words import plain_words, portions
from wordcensus.plans.tables import read_table

#: Passages are two strides long and begin at every stride.
STRIDE = 24
RANK = 128
BLOCK_PASSAGES = 4_000
MIN_COSINE = 0.4
MIN_COMMON = 0.6
MIN_ANSWER = 0.5
#: Terms in more than this share of passages are left out, but for the RAREST rarest terms of each passage of an item.
COMMON_SHARE = 0.02
RAREST = 8
#: Passages multiplied at once.
PART_PASSAGES = 64


@dataclass(frozen=True)
class Item:
    """A benchmark item: its words, each word's positions as bits, and the words of its answer."""

    item_id: object
    words: list[bytes]
    places: dict[bytes, int]
    answer: set[bytes]


def as_item(item_id: object, text: str, answer: str | None = None) -> Item:
    """Prepare an item; without a separate answer the last sentence of the text counts as such."""
    words = plain_words(text)
    places: dict[bytes, int] = {}
    for i, w in enumerate(words):
        places[w] = places.get(w, 0) | 1 << i
    if answer is None:
        answer = next((s for s in reversed(re.split(r"[.!?\n]", text)) if plain_words(s)), "")
    return Item(item_id, words, places, set(plain_words(answer)))


def passage_count(words: list[bytes]) -> int:
    """How many passages cover an item; a last one that lies within the one before it doesn't count."""
    return max(-(-len(words) // STRIDE) - 1, 1)


def common_length(hits: list[int], n: int) -> int:
    """Length of the longest common subsequence of a stretch of text and an item of ``n`` words.

    ``hits`` has, for each word of the stretch that the item holds, its positions in the item as bits.
    """
    free = (1 << n) - 1
    for hit in hits:
        met = free & hit
        free = (free + met) | (free & ~hit)
    return n - (free & ((1 << n) - 1)).bit_count()


def shared_part(words: list[bytes], at: int, item: Item, min_common: float = 0.0, min_answer: float = MIN_ANSWER) -> float:
    """Largest share of the item found, in order, in a stretch of words around the passage at ``at``.

    Stretches are half as long again as the item. One in which too few words of the answer occur,
    or a smaller share than ``min_common`` is found, counts as 0. A stretch can't share more words
    than it has words of the item, so most stretches need no comparison in order.
    """
    n = len(item.words)
    length, step = n + n // 2 + 1, max(n // 4, 1)
    first, last = max(0, at - n), min(len(words), at + 2 * STRIDE + n)
    end = max(last - length, first) + step
    hits = list(map(item.places.get, words[first:end + length]))
    best, least = 0, min_common * n
    if len(hits) - hits.count(None) < least:
        return 0.0
    for begin in range(first, end, step):
        stretch = [h for h in hits[begin - first:begin - first + length] if h]
        if len(stretch) <= best or len(stretch) < least:
            continue
        common = common_length(stretch, n)
        if common > best and common >= least:
            if len(item.answer.intersection(words[begin:begin + length])) >= min_answer * len(item.answer):
                best = common
    return best / n


def passage_terms(texts: list[list[bytes]], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Term counts by passage over a batch: aligned passage, term and count, then each text's first passage."""
    lengths = np.array([len(t) for t in texts], np.int64)
    terms = np.fromiter(chain.from_iterable(map(vocabulary.get, t, repeat(-1)) for t in texts), np.int64, lengths.sum())
    cells = np.maximum(-(-lengths // STRIDE), 1)
    starts = np.concatenate([[0], np.cumsum(cells)])
    known = np.flatnonzero(terms >= 0)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    owner = np.searchsorted(begins, known, "right") - 1
    inside = (known - begins[owner]) // STRIDE
    cell, terms = starts[owner] + inside, terms[known]
    # A stretch of STRIDE words ends the passage that began before it, unless the text begins there.
    passage = np.concatenate([cell, cell[inside > 0] - 1])
    keys, counts = np.unique(passage * len(vocabulary) + np.concatenate([terms, terms[inside > 0]]), return_counts=True)
    return keys // len(vocabulary), keys % len(vocabulary), counts, starts


def _dense_parts(passage: np.ndarray, term: np.ndarray, weight: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The passage-term matrix in small dense parts, as ``(rows, terms, weights)``.

    ``passage`` is in order; its distinct numbers are the rows. A few passages use few of the
    terms, so a dense part is small and its products are quick.
    """
    row = np.cumsum(np.diff(passage, prepend=-1) > 0) - 1
    edges = np.flatnonzero(np.diff(row, prepend=-1))[::PART_PASSAGES].tolist() + [len(row)]
    for a, b in zip(edges, edges[1:]):
        terms, column = np.unique(term[a:b], return_inverse=True)
        part = np.zeros((row[b - 1] - row[a] + 1, len(terms)), np.float32)
        part[row[a:b] - row[a], column] = weight[a:b]
        yield slice(row[a], row[b - 1] + 1), terms, part


@dataclass(frozen=True)
class LatentModel:
    """Terms with their weights (idf), latent directions (terms by rank) and latent vectors of the items' passages.

    ``owners`` has the number of the item that each vector belongs to.
    """

    vocabulary: dict[bytes, int]
    idf: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    owners: np.ndarray
    items: list[Item]

    def latent(self, passage: np.ndarray, term: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit latent vectors of the passages that hold any term."""
        weight = ((1 + np.log(count)) * self.idf[term]).astype(np.float32)
        rows = passage[np.diff(passage, prepend=-1) > 0]
        sums = np.zeros((len(rows), self.directions.shape[1]), np.float32)
        for at, terms, part in _dense_parts(passage, term, weight):
            sums[at] = part @ self.directions[terms]
        return rows, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)

    def matches(self, texts: list[str], min_cosine: float, min_common: float) -> list[list[tuple[int, float, float]]]:
        """For each text the items found in it, as (item number, cosine, shared part)."""
        words = [plain_words(t) for t in texts]
        passage, term, count, starts = passage_terms(words, self.vocabulary)
        best: dict[tuple[int, int], tuple[float, float]] = {}
        edges = np.flatnonzero(np.diff(passage, prepend=-1))[::8192].tolist() + [len(passage)]
        for a, b in zip(edges, edges[1:]):
            rows, vectors = self.latent(passage[a:b], term[a:b], count[a:b])
            cosines = vectors @ self.vectors.T
            near: dict[tuple[int, int], float] = {}
            for r, v in zip(*np.nonzero(cosines >= min_cosine)):
                near[r, self.owners[v]] = max(cosines[r, v], near.get((r, self.owners[v]), 0.0))
            for (r, i), cosine in near.items():
                doc = int(np.searchsorted(starts, rows[r], "right")) - 1
                shared = shared_part(words[doc], int(rows[r] - starts[doc]) * STRIDE, self.items[i], min_common)
                if shared >= min_common and (shared, cosine) > best.get((doc, i), (0.0, 0.0)):
                    best[doc, i] = (shared, float(cosine))
        found: list[list[tuple[int, float, float]]] = [[] for _ in texts]
        for (doc, i), (shared, cosine) in sorted(best.items()):
            found[doc].append((int(i), cosine, shared))
        return found


def fit_latent(texts: DataFrame, items: list[Item], rank: int = RANK) -> LatentModel:
    """Randomised SVD of the TF-IDF vectors of all passages of ``texts(text)`` and of the items.

    One pass counts in how many passages each term occurs; one pass multiplies the
    passage matrix, from both sides, with a random matrix (the Nyström form of the randomised
    SVD). Each task returns sums of the model's size.
    """
    terms = {t: i for i, t in enumerate(sorted(set(chain.from_iterable(x.words for x in items))))}

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, passages = np.zeros(len(terms), np.int64), 0
        for texts in chain.from_iterable(portions(batch["text"]) for batch in batches):
            _, term, _, starts = passage_terms([plain_words(t) for t in texts], terms)
            seen += np.bincount(term, minlength=len(terms))
            passages += int(starts[-1])
        yield pd.DataFrame({"term": np.arange(-1, len(terms)), "n": np.concatenate([[passages], seen])})

    counted = dict(texts.mapInPandas(frequencies, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    passages = counted.get(-1, 0) + len(items)
    share = {t: (counted.get(i, 0) + 1) / passages for t, i in terms.items()}
    kept = {t for t in terms if share[t] <= COMMON_SHARE}
    for x in items:
        for at in range(0, STRIDE * passage_count(x.words), STRIDE):
            kept.update(sorted(set(x.words[at:at + 2 * STRIDE]), key=lambda t: (share[t], t))[:RAREST])
    vocabulary = {t: i for i, t in enumerate(sorted(kept))}
    idf = np.log(1 / np.array([share[t] for t in vocabulary])) + 0.1

    size = min(rank, len(vocabulary))
    probe = np.random.default_rng(0).standard_normal((len(vocabulary), size)).astype(np.float32)

    def product(passage: np.ndarray, term: np.ndarray, count: np.ndarray, total: np.ndarray) -> None:
        """Add A'(A probe) for the rows A of these passages, scaled to unit length."""
        weight = ((1 + np.log(count)) * idf[term]).astype(np.float32)
        row = np.cumsum(np.diff(passage, prepend=-1) > 0) - 1
        weight /= np.sqrt(np.bincount(row, weights=weight**2)).astype(np.float32)[row]
        for _, terms, part in _dense_parts(passage, term, weight):
            total[terms] += part.T @ (part @ probe[terms])

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(vocabulary), size))
        for texts in chain.from_iterable(portions(batch["text"]) for batch in batches):
            passage, term, count, _ = passage_terms([plain_words(t) for t in texts], vocabulary)
            product(passage, term, count, total)
        for at in range(0, len(vocabulary), 512):
            yield pd.DataFrame({"part": [at], "sums": [total[at:at + 512].astype(np.float32).tobytes()]})

    def added(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in group["sums"])
        return pd.DataFrame({"part": group["part"][:1], "sums": [total.tobytes()]})

    parts = texts.mapInPandas(sketches, "part int, sums binary").groupBy("part").applyInPandas(added, "part int, sums binary").collect()
    sketch = np.zeros((len(vocabulary), size))
    for p in parts:
        sums = np.frombuffer(p.sums).reshape(-1, size)
        sketch[p.part:p.part + len(sums)] += sums
    own = passage_terms([x.words for x in items], vocabulary)
    of_items = np.zeros_like(sketch)
    product(*own[:3], of_items)
    # Items weigh as much as all passages, so that the directions they need are among those kept.
    sketch += of_items * max(1.0, np.linalg.norm(sketch) / max(np.linalg.norm(of_items), 1e-9))
    core = probe.T.astype(np.float64) @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-9 * max(values.max(initial=0), 1e-30)
    directions, singular, _ = np.linalg.svd(sketch @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    directions = directions[:, singular > 1e-6 * singular.max(initial=1e-30)].astype(np.float32)

    model = LatentModel(vocabulary, idf, directions, np.zeros((0, directions.shape[1]), np.float32), np.zeros(0, np.int64), items)
    rows, vectors = model.latent(*own[:3])
    owners = np.searchsorted(own[3], rows, "right") - 1
    whole = rows - own[3][owners] < np.array([passage_count(x.words) for x in items])[owners]
    return replace(model, vectors=vectors[whole], owners=owners[whole])


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None,
                 min_cosine: float = MIN_COSINE, min_common: float = MIN_COMMON) -> DataFrame:
    """The benchmark items found in documents: ``(id_col, item_id, cosine, shared)``, a row per pair.

    ``shared`` is the part of the item's words found in order. Null or empty documents hold no
    item, items without words are in no document, and repeated rows are found each time. An
    empty benchmark gives an empty table. Item ids are returned as text if they aren't integers.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    id_type = "long" if dict(benchmark.dtypes)[item_id_col] in ("tinyint", "smallint", "int", "bigint") else "string"
    source = benchmark.select(F.col(item_id_col).cast(id_type).alias("i"), text_or_empty(item_text_col).alias("t"), answer.alias("a"))
    found = None
    block: list[Item] = []
    passages = 0

    def search(items: list[Item]) -> DataFrame:
        model = fit_latent(texts, items)
        kind = f"array<struct<{item_id_col}:{id_type},cosine:double,shared:double>>"

        @F.pandas_udf(kind)
        def hits(column: pd.Series) -> pd.Series:
            out = []
            for part in portions(column):
                for row in model.matches(part, min_cosine, min_common):
                    out.append([(model.items[i].item_id, cosine, shared) for i, cosine, shared in row])
            return pd.Series(out, dtype=object)

        return docs.select(F.col(id_col), F.explode(hits(text_or_empty(text_col))).alias("hit")).select(id_col, "hit.*")

    for row in chain(source.toLocalIterator(), [None]):
        if row is not None and plain_words(row.t):
            block.append(as_item(row.i, row.t, row.a))
            passages += passage_count(block[-1].words)
        if block and (row is None or passages >= BLOCK_PASSAGES):
            part = search(block)
            found, block, passages = (part if found is None else found.unionByName(part)), [], 0
    if found is None:
        return docs.select(id_col, F.lit(None).cast(id_type).alias(item_id_col), F.lit(None).cast("double").alias("cosine"),
                           F.lit(None).cast("double").alias("shared")).limit(0)
    return found


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item; documents without an id stay."""
    leaked = free_name(docs, "leaked_id")
    hits = contaminated(docs, read_table(spark, root, "benchmark")).select(F.col("doc_id").alias(leaked)).distinct()
    return docs.join(hits, F.col("doc_id") == F.col(leaked), "left_anti")
