"""Scoring texts with an n-gram language model kept as Elias-Fano tries.

The model predicts a word from the two before it and is learned from the training texts. It holds every pair and
triple of words that occurs at least ``MIN_COUNT`` times; rarer ones are left to the shorter context. Probabilities are
smoothed by absolute discounting, mixed with those of the shorter context, and stored in one byte each.

The model is built in shards, one task each, and the texts' words are sent to their shard, so it
grows with the corpus and no task holds all of it. A word's predictions depend on the word before, so that word chooses
the shard: it has all pairs that begin with the word and all triples with the word in the middle. A word too common for
one shard is dealt to several by the word before it; each of them gets the word's pairs, counted beforehand.

A shard's trie has three levels of rising numbers in Elias-Fano code. A pair's number joins its words, so a word's
successors lie side by side. A context's number joins a word with the one before it. A triple's number joins its context with the place
of the last word among the middle word's successors, which is much smaller than a word's own number.

Words are told apart by a 64-bit hash. The most frequent ones, a bounded table known to every task, have short numbers
instead, and their counts need not be sent. Texts travel as packets: the different words of a stretch of
text once, then the triples as short indexes into them. The counts that a shard can't know from its own triples travel in packets too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.llm.columns import text_or_empty
from wordcensus.llm.elias_fano import EliasFano
from wordcensus.plans.tables import read_table
from wordcensus.session import cut_lineage

#: Pairs and triples that occur less often aren't stored.
MIN_COUNT = 2
DISCOUNT = 0.5
#: Added to every word's count.
ADDED = 0.1
#: The tokens before a text's first word and after its last; no word is empty or holds white space.
START, END = b"", b"\n"
#: Tokens that are packed at once, and tokens for each shard.
BLOCK, SHARD = 1 << 21, 1 << 22
#: Words with short numbers: 16 bytes each in every task.
NUMBERED = 1 << 19


def tokens(text: str) -> list[bytes]:
    """Words in lower case (A-Z), separated by ASCII white space, then the end."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


@dataclass(frozen=True)
class Block:
    """Triples of successive texts: indexes into ``words`` (names in order), and for each triple the index of its text."""

    words: np.ndarray
    first: np.ndarray
    second: np.ndarray
    third: np.ndarray
    text: np.ndarray
    training: np.ndarray
    rows: pd.DataFrame


#: The words of some texts: their hashes in order, and how many each text has.
Split = tuple[np.ndarray, np.ndarray]


def hashed(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of bytes, taken eight bytes at a time from all of them together."""
    eights = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), 0, (1,))
    masks = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)
    out = (sizes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    left, at = np.arange(len(begins)), 0
    while len(left):
        x = out[left] ^ eights[begins[left] + at] & masks[np.minimum(sizes[left] - at, 8)]
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            x = (x ^ x >> np.uint64(31)) * np.uint64(factor)
        out[left] = x ^ x >> np.uint64(32)
        at += 8
        left = left[sizes[left] > at]
    return out.view(np.int64)


def split_words(texts: pa.Array) -> Split:
    """The words of each text, as in :func:`tokens` but without the end."""
    lower = pc.ascii_lower(texts)
    ends = np.cumsum(pc.binary_length(lower).to_numpy(), dtype=np.int64)
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[:ends[-1]]
    inner = np.append((data != 32) & (data - np.uint8(9) > 4), False)
    # Places after white space or another text.
    fresh = np.append(True, ~inner[:-1])
    fresh[ends] = True
    begins = np.flatnonzero(inner & fresh)
    after = np.flatnonzero(inner[:-1] & (~inner[1:] | fresh[1:])) + 1
    return hashed(data, begins, after - begins), np.diff(np.searchsorted(begins, ends), prepend=0)


def _block(read: list[pa.RecordBatch], split: list[Split], named: Callable[[np.ndarray], np.ndarray]) -> Block:
    hashes, sizes = (np.concatenate(x) for x in zip(*split))
    # Each text is two starts, its words and the end.
    after = np.cumsum(sizes + 3)
    inner = np.ones(after[-1], bool)
    inner[after - sizes - 3] = inner[after - sizes - 2] = inner[after - 1] = False
    word, found = pd.factorize(np.concatenate([MARKS, hashes]))
    names = named(found)
    order = np.argsort(names)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    ids = np.full(len(inner), place[0])
    ids[inner] = place[word[2:]]
    ids[after - 1] = place[1]
    inner[after - 1] = True
    whole = inner[2:]
    rows = pa.Table.from_batches(read).to_pandas()
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 1)
    return Block(names[order], ids[:-2][whole], ids[1:-1][whole], ids[2:][whole], text, ~rows["held_out"].to_numpy(bool)[text], rows.assign(n_tokens=sizes + 1))


#: The hashes of a text's start and end.
MARKS = hashed(np.frombuffer(START + END, np.uint8), np.array([0, 0]), np.array([len(START), len(END)]))


def _blocks(batches: Iterator[pa.RecordBatch], named: Callable[[np.ndarray], np.ndarray] = np.asarray) -> Iterator[Block]:
    """Number the words of the texts, about ``BLOCK`` tokens at a time; ``named`` turns hashes into the words' names."""
    read, split, size = [], [], 0
    for batch in batches:
        # Some megabytes of text at once, or a single longer text.
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // (2 * BLOCK)
        for begin, end in pairwise([0, *np.flatnonzero(np.diff(ends)) + 1, len(ends)]):
            if begin < end:
                part = batch.slice(begin, end - begin)
                read.append(part.drop_columns("text"))
                split.append(split_words(part["text"]))
                size += len(split[-1][0])
            if size >= BLOCK:
                yield _block(read, split, named)
                read, split, size = [], [], 0
    if read:
        yield _block(read, split, named)


_TYPES = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}


def _batch(schema: str, size: int, **columns) -> pa.RecordBatch:
    """``size`` rows of a Spark schema; columns that aren't given are null."""
    fields = [(name, _TYPES[kind]) for name, kind in map(str.split, schema.split(", "))]
    return pa.record_batch({name: pa.array(columns[name], kind) if name in columns else pa.nulls(size, kind) for name, kind in fields})


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n, uses)``: how often each word occurs in training texts, and how often another follows it in any text."""

    schema = "word long, n long, uses long"

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            size = len(b.words)
            yield _batch(schema, size, word=b.words, n=np.bincount(b.third[b.training], minlength=size), uses=np.bincount(b.second, minlength=size))

    return texts.mapInArrow(tally, schema).groupBy("word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


@dataclass(frozen=True)
class Deal:
    """Which shard a triple belongs to. ``common`` words (sorted) are dealt to ``parts`` shards each.

    ``frequent`` has the hashes of the most frequent words in order, ``n`` their counts; such a word's name is its place there.
    """

    frequent: np.ndarray
    n: np.ndarray
    shards: int
    common: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, uses: int) -> Deal:
        """Words that would fill half a shard by themselves are common, so there are at most two for each shard."""
        top = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(NUMBERED).select("word", "n").toArrow().sort_by("word")
        shards = max(-(-uses // SHARD), 1)
        rows = counts.where(F.col("uses") > SHARD // 2).select("word", "uses").toArrow() if shards > 1 else top.slice(0, 0).rename_columns(["word", "uses"])
        deal = cls(top["word"].to_numpy(), top["n"].to_numpy(), shards, np.zeros(0, np.int64), np.zeros(0, np.int64))
        common, size = deal.named(rows["word"].to_numpy()), rows["uses"].to_numpy()
        order = np.argsort(common)
        return replace(deal, common=common[order], parts=np.minimum(-(-size[order] // SHARD) + 1, shards))

    def named(self, hashes: np.ndarray) -> np.ndarray:
        """Names of words: short numbers for frequent ones, else their hashes."""
        if not len(self.frequent):
            return hashes
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, at, hashes)

    def is_frequent(self, names: np.ndarray) -> np.ndarray:
        return (names >= 0) & (names < len(self.frequent))

    def is_common(self, words: np.ndarray) -> np.ndarray:
        return np.isin(words, self.common)

    def shard(self, words: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The shards of triples whose first and second words are given by their places in ``words``."""
        out = (words % self.shards).astype(np.int32)[second]
        at = np.flatnonzero(self.is_common(words)[second])
        parts = self.parts[np.searchsorted(self.common, words[second[at]])]
        out[at] = (out[at] + words[first[at]] % parts) % self.shards
        return out

    def group(self, second: np.ndarray) -> np.ndarray:
        """A common word itself, else its shard's number, counted down from -1."""
        return np.where(self.is_common(second), second, -1 - second % self.shards)

    def receivers(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shards that have triples of each group: places in ``group``, repeated for a common word, and a shard for each."""
        common, times = self.is_common(group), np.ones(len(group), np.int64)
        times[common] = self.parts[np.searchsorted(self.common, group[common])]
        at = np.repeat(np.arange(len(group)), times)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        return at, np.where(common[at], (group[at] % self.shards + nth) % self.shards, -1 - group[at])


def packed(numbers: np.ndarray) -> bytes:
    """Numbers, compressed: all lowest bytes first, so that the higher ones, mostly alike, take little room."""
    return zstandard.compress(b"".join((numbers >> 8 * i).astype(np.uint8).tobytes() for i in range(numbers.itemsize)), 1)


def unpacked(data: bytes, kind: type = np.uint32) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    out = planes[0].astype(kind)
    for i, plane in enumerate(planes[1:], 1):
        if plane.any():
            out |= plane.astype(kind) << kind(8 * i)
    return out


def order_of(keys: np.ndarray) -> np.ndarray:
    """The places of the numbers in rising order. Sorting numbers that carry their place is much quicker than sorting places."""
    bits = len(keys).bit_length()
    if keys.min(initial=0) < 0 or keys.max(initial=0) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def summed(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in order, and how often each occurs or the sum of its ``n``."""
    order = None if n is None else order_of(keys)
    keys = np.sort(keys) if n is None else keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[begins], np.diff(begins, append=len(keys)) if n is None else np.diff(np.append(0, np.cumsum(n[order]))[np.append(begins, len(keys))])


def places(of: np.ndarray, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each different number in ``of`` and its places; ``order`` must sort the numbers."""
    found, begins = np.unique(of[order], return_index=True)
    return zip(found.tolist(), np.split(order, begins[1:]))


def _successors(texts: DataFrame, deal: Deal) -> DataFrame:
    """``(shard, counted)``: packets of groups, words that follow them, how often in training texts, and how often after any group.

    Frequent words are listed after common ones only, since their counts are known. What a shard counts itself isn't sent.
    The words are dealt to tasks that each add up some of them.
    """
    parts = -(-deal.shards // 4)
    listed, sent = "part int, counted binary", "shard int, counted binary"

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches, deal.named):
            groups, number = np.unique(deal.group(b.words), return_inverse=True)
            told = deal.is_common(b.words)[b.second] | ~deal.is_frequent(b.words)[b.third]
            met, n = summed(number[b.second[told]] * len(b.words) + b.third[told], b.training[told])
            rows = np.stack([groups[met // len(b.words)], b.words[met % len(b.words)], n])
            part = rows[1] % parts
            packets = [(p, packed(rows[:, own])) for p, own in places(part, order_of(part))]
            yield _batch(listed, len(packets), part=[p for p, _ in packets], counted=[x for _, x in packets])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = [unpacked(x, np.int64).reshape(3, -1) for batch in batches for x in batch["counted"].to_pylist()]
        if packets:
            group, word, n = np.concatenate(packets, axis=1)
            groups, group = np.unique(group, return_inverse=True)
            words, word = np.unique(word, return_inverse=True)
            met, n = summed(word * len(groups) + group, n)
            group, word = groups[met % len(groups)], met // len(groups)
            rows = np.stack([group, words[word], n, np.bincount(word, weights=n).astype(np.int64)[word]])
            rows = rows[:, deal.is_common(group) | (n != rows[3])]
            at, shard = deal.receivers(rows[0])
            packets = [(s, packed(rows[:, at[own]])) for s, own in places(shard, order_of(shard))]
            yield _batch(sent, len(packets), shard=[s for s, _ in packets], counted=[x for _, x in packets])

    return texts.mapInArrow(tally, listed).repartitionById(parts, "part").mapInArrow(add_up, sent)


_PACKETS = "shard int, block long, row long, id string, held_out boolean, n_tokens long, words binary, triples binary, texts binary"


def _packets(texts: DataFrame, deal: Deal) -> DataFrame:
    """The triples of each block by shard, and a row without triples for each text.

    ``row`` is the text's number, ``block`` that of its block's first text. ``texts`` holds for each triple its
    text's distance from ``block``, doubled, plus 1 in training texts.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches, deal.named):
            row = b.rows["row"].to_numpy()
            yield _batch(_PACKETS, len(row), shard=row % deal.shards, block=np.full(len(row), row[0]), **b.rows)
            shard = deal.shard(b.words, b.first, b.second)
            # Triples with the same last words side by side compress well.
            order = order_of(b.second.astype(np.int64) * len(b.words) + b.third)
            order = order[order_of(shard[order])]
            texts_of = ((row - row[0]) * 2).astype(np.uint32)[b.text] + b.training
            index, packets = np.zeros(len(b.words), np.uint32), []
            for s, own in places(shard, order):
                mine, used = np.stack([b.first[own], b.second[own], b.third[own]]), np.zeros(len(b.words), bool)
                used[mine] = True
                used = np.flatnonzero(used)
                index[used] = np.arange(len(used))
                packets.append((s, packed(np.diff(b.words[used], prepend=0)), packed(index[mine]), packed(texts_of[own])))
            shards, words, found, of = zip(*packets)
            yield _batch(_PACKETS, len(packets), shard=shards, block=np.full(len(packets), row[0]), words=words, triples=found, texts=of)

    return texts.mapInArrow(pack, _PACKETS)


class Tally:
    """Counts of numbers, merged whenever many have come, so repeated ones take no room."""

    def __init__(self) -> None:
        self.keys, self.n, self.new, self.size, self.plain = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0, True

    def add(self, keys: np.ndarray, n: np.ndarray | None = None) -> None:
        self.new.append((keys, np.ones(len(keys), np.int64) if n is None else n))
        self.plain &= n is None
        self.size += len(keys)
        if self.size > max(BLOCK, len(self.keys)):
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """The different numbers in order and their counts."""
        if self.new:
            keys, n = (np.concatenate(x) for x in zip(*self.new))
            if self.plain:
                keys, n = summed(keys)
            self.keys, self.n = summed(np.concatenate([self.keys, keys]), np.concatenate([self.n, n]))
            self.new, self.size, self.plain = [], 0, True
        return self.keys, self.n


class Coded:
    """Logarithms of probabilities in one byte each, by a table of 256 values."""

    def __init__(self, chances: np.ndarray) -> None:
        values = np.log10(chances)
        self.book = np.linspace(values.min(), values.max(), 256) if len(values) else np.zeros(256)
        step = (self.book[-1] - self.book[0]) / 255 or 1.0
        self.codes = np.rint((values - self.book[0]) / step).astype(np.uint8)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.book[self.codes[at]]


class Trie:
    """A shard of the model over words 0 to ``len(single) - 1`` with the probabilities ``single``.

    ``triples`` yields arrays of first, second and third words of the training texts, each time it is called. ``pairs`` counts
    pairs, each as ``second * len(single) + third``; it must have all pairs that begin with a second word.
    """

    def __init__(self, single: np.ndarray, pairs: Tally, triples: Callable[[], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> None:
        self.size = size = len(single)
        self.single = np.log10(single)
        pair, share, rest = self._kept(*pairs.merged(), size, size)
        self.rest = np.log10(rest)
        pair_chance = share + rest[pair // size] * single[pair % size]
        self.pairs, self.pair_chance = EliasFano.of(pair, size * size).mapped(), Coded(pair_chance)

        contexts = Tally()
        for first, second, _ in triples():
            contexts.add(second * size + first)
        context, context_n = contexts.merged()
        context = context[context_n >= MIN_COUNT]
        self.contexts = EliasFano.of(context, size * size).mapped()
        self.widest = int(np.bincount(pair // size).max(initial=1)) + 1
        found = Tally()
        for first, second, third in triples():
            at, place = self.contexts.find(second * size + first), self._place(second, self.pairs.find(second * size + third))
            found.add((at * self.widest + place)[at >= 0])
        triple, share, rest = self._kept(*found.merged(), self.widest, len(context), 1)
        before = context[triple // self.widest] // size
        suffix = self.pairs.below(before * size) + triple % self.widest - 1
        self.triples = EliasFano.of(triple, max(len(context), 1) * self.widest).mapped()
        self.triple_chance, self.context_rest = Coded(share + rest[triple // self.widest] * pair_chance[suffix]), Coded(rest)

    @staticmethod
    def _kept(keys: np.ndarray, n: np.ndarray, width: int, contexts: int, least: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries that are stored, their discounted shares of their context, and what each context leaves to the shorter one.

        A key is its context times ``width`` plus a last word; last words below ``least`` only count for the context.
        """
        total = np.bincount(keys // width, weights=n, minlength=contexts)
        often = (n >= MIN_COUNT) & (keys % width >= least)
        keys, n = keys[often], n[often]
        share = (n - DISCOUNT) / total[keys // width]
        return keys, share, 1 - np.bincount(keys // width, weights=share, minlength=contexts)

    def _place(self, second: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The pair's place among those that begin with ``second``, from 1; 0 if it isn't stored."""
        return np.where(pair >= 0, pair - self.pairs.below(second * self.size) + 1, 0)

    def log_probabilities(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        """log10 probability of each third word after the first and second."""
        pair, context = self.pairs.find(second * self.size + third), self.contexts.find(second * self.size + first)
        out = self.rest[second] + self.single[third]
        out[pair >= 0] = self.pair_chance[pair[pair >= 0]]
        known = np.flatnonzero(context >= 0)
        out[known] += self.context_rest[context[known]]
        place = self._place(second[known], pair[known])
        triple = np.where(place > 0, self.triples.find(context[known] * self.widest + place), -1)
        out[known[triple >= 0]] = self.triple_chance[triple[triple >= 0]]
        return out


_PARTS = "block long, row long, id string, held_out boolean, n_tokens long, texts binary, sums binary"
_SCORES = "id string, held_out boolean, n_tokens long, n_known long, base_score double, score double"
_TEXT = ["row", "id", "held_out", "n_tokens"]


def _score_shard(batches: Iterator[pa.RecordBatch], deal: Deal, total: int, distinct: int) -> Iterator[pa.RecordBatch]:
    """Build the model of one shard from its packets and word counts, then score the packets.

    The sums of a block's texts leave in one packet, since a text meets more shards the larger the corpus is.
    """
    words, packets, counted = Tally(), [], [np.zeros((4, 0), np.int64)]
    for batch in batches:
        texts = batch.filter(pc.is_valid(batch["held_out"])).select(["block", *_TEXT])
        yield _batch(_PARTS, len(texts), **texts.to_pandas())
        counted += [unpacked(x, np.int64).reshape(4, -1) for x in batch["counted"].drop_null().to_pylist()]
        for packet in batch.filter(pc.is_valid(batch["triples"])).select(["block", "words", "triples", "texts"]).to_pylist():
            packets.append(packet)
            words.add(np.cumsum(unpacked(packet["words"], np.int64)))
    if not packets:
        return
    group, word, n, c = np.concatenate(counted, axis=1)
    common = deal.is_common(group)
    words.add(word)
    words.add(group[common])
    names = words.merged()[0]

    # The shard's triples, the number of each one's text in the shard, and whether it is a training text.
    triples, text, training, blocks, known = [], [], [], [], 0
    while packets:
        packet = packets.pop()
        used = np.searchsorted(names, np.cumsum(unpacked(packet["words"], np.int64))).astype(np.int32)
        triples.append(used[unpacked(packet["triples"])].reshape(3, -1))
        texts = unpacked(packet["texts"])
        training.append(texts % 2 == 1)
        found = np.bincount(texts // 2) > 0
        text.append((np.cumsum(found) - 1 + known).astype(np.int32)[texts // 2])
        blocks.append((packet["block"], np.flatnonzero(found).astype(np.uint32), known))
        known += len(blocks[-1][1])
    triples, text, training = np.concatenate(triples, axis=1), np.concatenate(text), np.concatenate(training)
    stretches = [slice(i, i + BLOCK // 2) for i in range(0, len(text), BLOCK // 2)]

    def learned() -> Iterator[np.ndarray]:
        return (triples[:, s][:, training[s]].astype(np.int64) for s in stretches)

    pairs, counted_before = Tally(), common & (n > 0)
    pairs.add(np.searchsorted(names, group[counted_before]) * len(names) + np.searchsorted(names, word[counted_before]), n[counted_before])
    own, counts = ~deal.is_common(names), np.zeros(len(names), np.int64)
    for _, second, third in learned():
        pairs.add((second * len(names) + third)[own[second]])
        counts += np.bincount(third, minlength=len(names))
    # Words that occur in other shards too: their counts were sent or are known.
    counts[np.searchsorted(names, word)] = c
    frequent = deal.is_frequent(names)
    counts[frequent] = deal.n[names[frequent]]
    model = Trie((counts + ADDED) / (total + ADDED * (distinct + 1)), pairs, learned)
    sums = np.zeros((3, known))
    for s in stretches:
        first, second, third = triples[:, s].astype(np.int64)
        for i, values in enumerate((counts[third] > 0, model.single[third], model.log_probabilities(first, second, third))):
            sums[i] += np.bincount(text[s], weights=values, minlength=known)
    yield _batch(
        _PARTS, len(blocks), block=[b for b, _, _ in blocks], texts=[packed(found) for _, found, _ in blocks],
        sums=[sums[:, begin:begin + len(found)].tobytes() for _, found, begin in blocks],
    )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text of some blocks, with the sums of all shards."""
    texts, rows, sums = [], [], []
    for batch in batches:
        texts.append(batch.filter(pc.is_valid(batch["held_out"])).select(_TEXT).to_pandas())
        for packet in batch.filter(pc.is_valid(batch["sums"])).select(["block", "texts", "sums"]).to_pylist():
            rows.append(packet["block"] + unpacked(packet["texts"]).astype(np.int64))
            sums.append(np.frombuffer(packet["sums"]).reshape(3, -1))
    if rows:
        texts = pd.concat(texts, ignore_index=True).sort_values("row")
        at = np.searchsorted(texts.pop("row"), np.concatenate(rows))
        n_known, base, score = (np.bincount(at, weights=x, minlength=len(texts)) for x in np.concatenate(sums, axis=1))
        yield _batch(_SCORES, len(texts), **texts, n_known=n_known.astype(np.int64), base_score=base, score=score)


def scored(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row: ``(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score)``.

    ``held_out`` is an SQL condition on ``docs``; the model learns from the rows for which it is false. ``base_score`` is
    the text's log10 probability from single words alone, ``score`` from the model. Null texts
    count as empty and have only the end token; repeated rows are scored each time. Without
    training texts every token is unknown and both scores are 0.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").cast("string").alias("id"),
        F.coalesce(F.expr(held_out), F.lit(True)).alias("held_out"), text_or_empty(text_col).alias("text"),
    )
    counts = cut_lineage(word_counts(texts.select("held_out", "text")))
    total, distinct, uses = counts.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("n", F.expr("int(n > 0)"), "uses"))).first()
    deal = Deal.of(counts, uses)
    rows = _packets(texts, deal).unionByName(_successors(texts.select("held_out", "text"), deal), allowMissingColumns=True)
    parts = rows.repartitionById(deal.shards, "shard").mapInArrow(lambda batches: _score_shard(batches, deal, total, distinct), _PARTS)
    return parts.repartition("block").mapInArrow(_add_up, _SCORES).select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "held_out", "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them, chosen by their id."""
    return scored(read_table(spark, root, "documents"), "crc32(CAST(doc_id AS STRING)) % 10 = 0")
