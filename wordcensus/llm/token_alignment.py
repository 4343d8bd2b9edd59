"""Aligning the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE, B a piece model with byte fallback. Both cut the bytes of a text
into tokens without gaps, so their tokens are two sets of intervals over one line. All intervals are sorted by
their start, and a running maximum of their ends shows where groups break: where a start reaches the maximum, both
tokenizers end a token. Inside a group every token of A is linked with the tokens of B that it shares bytes with.

How often two entries of the vocabularies are linked in the whole corpus tells which tokens correspond, for
example to carry embeddings or scores from one model to another. The counts are made and handed back by
portion of text: a pair is shuffled once for each portion it occurs in, not for each text.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.llm.columns import text_or_empty
from wordcensus.llm.words import portions
from wordcensus.plans.tables import read_table
from wordcensus.session import fresh_folder

#: Characters of text whose links are counted together.
PORTION = 4_000_000
#: Pairs of entries are numbered ``A * PAIR_BASE + B``.
PAIR_BASE = 1 << 20
#: How a byte-level BPE splits a text before merging.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass
class Encoder:
    """Encodes texts, and knows the bytes of each entry."""

    encode: Callable[[list[str]], list[list[int]]]
    entries: list[bytes]

    def sizes(self) -> np.ndarray:
        return np.fromiter(map(len, self.entries), np.int64, len(self.entries))


def byte_encoder(definition: bytes) -> Encoder:
    """An encoder for a ``tokenizer.json`` with a byte-level BPE; a space is put before each text.

    The entries' numbers are their merge ranks, which is what tiktoken works with. Special tokens are plain text.
    """
    parsed = json.loads(definition)
    # Byte-level vocabularies write printable bytes as themselves and the others, in order, as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    special = {token["content"] for token in parsed.get("added_tokens", [])}
    vocabulary = parsed["model"]["vocab"]
    ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in vocabulary.items() if entry not in special}
    entries = [b""] * (max(vocabulary.values()) + 1)
    for entry, i in ranks.items():
        entries[i] = entry
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Encoder(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], entries)


def piece_encoder(model: bytes) -> Encoder:
    """An encoder for a sentencepiece model, which puts a space before each text by itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    entries = [
        bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else piece.replace("▁", " ").encode()
        for i, piece in ((i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
    ]
    return Encoder(lambda texts: pieces.encode(texts, num_threads=1), entries)


def _joined(parts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the lists, and the lists' sizes."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.fromiter((i for part in parts for i in part), np.int64, sizes.sum()), sizes


def coalesced(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, group)``: the intervals sorted by start, and the number of the group each one of them falls in.

    A group ends where the next interval starts at or after all ends so far.
    """
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = starts[order][1:] >= reach[:-1]
    return order, np.r_[0, np.cumsum(breaks)][:len(order)]


def overlaps(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of an A and a B interval that share a byte; both lists are gapless and in order."""
    first = np.searchsorted(b_ends, a_starts, "right")
    many = np.searchsorted(b_starts, a_ends, "left") - first
    done = np.cumsum(many)
    return np.repeat(np.arange(len(many)), many), np.arange(done[-1] if len(done) else 0) + np.repeat(first - done + many, many)


class Aligner:
    """Aligns texts with two encoders."""

    def __init__(self, a: Encoder, b: Encoder):
        self.a, self.b = a, b
        self.a_sizes, self.b_sizes = a.sizes(), b.sizes()
        self.most = max(len(a.entries), len(b.entries))
        self.marks = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.most)]

    def encoded(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both encoders' tokens; none for a text that is empty or that a tokenizer doesn't give back byte by byte."""
        rows = []
        for text, a, b in zip(texts, self.a.encode(texts), self.b.encode(texts)):
            whole = b" " + text.encode()
            same = text and all(b"".join(map(e.entries.__getitem__, ids)) == whole for e, ids in ((self.a, a), (self.b, b)))
            rows.append((a, b) if same else ([], []))
        return [a for a, _ in rows], [b for _, b in rows]

    def align(self, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """``n_a, n_b, n_groups, groups`` of each text; and for each link its text's place and its pair."""
        (a, a_counts), (b, b_counts) = map(_joined, self.encoded(texts))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_starts, b_starts = a_ends - self.a_sizes[a], b_ends - self.b_sizes[b]
        order, group = coalesced(np.r_[a_starts, b_starts], np.r_[a_ends, b_ends])
        from_b = order >= len(a)
        by = np.lexsort((from_b, group))
        token, group, from_b = np.r_[a, b][order[by]], group[by], from_b[by]
        new_group = np.r_[group[1:] != group[:-1], True][:len(group)]
        new_side = np.r_[from_b[1:] != from_b[:-1], True][:len(group)]
        marks = (token + self.most * np.where(new_group, 2, np.where(new_side, 1, 0))).tolist()
        bounds = np.r_[0, np.cumsum(a_counts + b_counts)]
        groups = [b"".join(map(self.marks.__getitem__, marks[i:j]))[:-1] for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        n_groups = np.diff(np.r_[0, np.cumsum(new_group)][bounds])
        link_a, link_b = overlaps(a_starts, a_ends, b_starts, b_ends)
        text_of = np.repeat(np.arange(len(texts)), a_counts)[link_a]
        rows = pd.DataFrame({"n_a": a_counts, "n_b": b_counts, "n_groups": n_groups, "groups": groups})
        return rows, text_of, a[link_a] * PAIR_BASE + b[link_b]


def _packed(places: np.ndarray, times: np.ndarray) -> bytes:
    """Rising places and how often each occurs, in few bytes: steps between places, low bytes of all first."""
    numbers = np.concatenate([np.diff(places, prepend=0), times]).astype("<u4")
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
    steps, times = numbers[:len(numbers) // 2], numbers[len(numbers) // 2:]
    return np.cumsum(steps), times


def _alignments(docs: DataFrame, text_col: str, id_col: str, byte_bpe: str, pieces: str, digest: bool) -> DataFrame:
    """One row for each document with its packed links, the first of a portion also with the portion's pairs and their counts."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(text_col).alias("text"))
    with open(byte_bpe, "rb") as a, open(pieces, "rb") as b:
        definitions = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(byte_encoder(definitions.value[0]), piece_encoder(definitions.value[1]))
        portion, held, size = TaskContext.get().partitionId() << 32, [], 0

        def flushed() -> pd.DataFrame:
            tables, counts = [table for table, _, _ in held], [len(table) for table, _, _ in held]
            before = np.cumsum(counts) - counts
            table = pd.concat(tables, ignore_index=True)
            text_of = np.concatenate([t + n for (_, t, _), n in zip(held, before)])
            pairs, place, totals = np.unique(np.concatenate([p for _, _, p in held]), return_inverse=True, return_counts=True)
            distinct, times = np.unique(text_of * (len(pairs) + 1) + place, return_counts=True)
            ends = np.searchsorted(distinct // (len(pairs) + 1), np.arange(len(table) + 1))
            distinct %= len(pairs) + 1
            table["links"] = [_packed(distinct[i:j], times[i:j]) for i, j in zip(ends[:-1], ends[1:])]
            table["portion"] = portion
            table["pairs"], table["totals"] = None, None
            table.at[0, "pairs"], table.at[0, "totals"] = pairs, totals
            return table

        for batch in batches:
            at = 0
            for texts in portions(batch["text"]):
                table, text_of, pairs = aligner.align(texts)
                table.insert(0, "id", batch["id"].iloc[at:at + len(texts)].array)
                table["groups"] = [(sha256(g).hexdigest() if digest and g else g.decode()) for g in table["groups"]]
                held.append((table, text_of, pairs))
                at += len(texts)
                size += sum(map(len, texts))
                if size >= PORTION:
                    yield flushed()
                    portion, held, size = portion + 1, [], 0
        if held:
            yield flushed()

    schema = f"""id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string,
        links binary, portion long, pairs array<long>, totals array<long>"""
    return rows.mapInPandas(align, schema)


def token_alignment(docs: DataFrame, byte_bpe: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
                    digest: bool = False) -> DataFrame:
    """One row for each of ``docs``: ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``byte_bpe`` is the ``tokenizer.json`` of A, ``pieces`` the model file of B; the driver reads them and sends them to
    the tasks. ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3`` by the entries' numbers, with ``digest``
    only its SHA-256. The count of a pair of entries is the number of links between them in all of ``docs``:
    ``count_sum`` adds it up over the text's links, and ``n_best`` are the links whose count no other entry of A reaches
    with the same entry of B, or only just. Texts that are null or empty, or that a tokenizer changes, have no tokens: zeros and an empty
    ``groups``. Repeated rows all count.
    """
    folder = fresh_folder(docs.sparkSession, "token-alignment")
    _alignments(docs, text_col, id_col, byte_bpe, pieces, digest).write.parquet(folder)
    aligned = docs.sparkSession.read.parquet(folder)
    met = aligned.where("pairs IS NOT NULL").select("portion", F.posexplode(F.arrays_zip("pairs", "totals")).alias("place", "met")).select(
        "portion", "place", F.col("met.pairs").alias("pair"), F.col("met.totals").alias("total"))
    counts = met.groupBy("pair").agg(F.sum("total").alias("count"))
    highest = counts.groupBy((F.col("pair") % PAIR_BASE).alias("b")).agg(F.max("count").alias("highest"))
    judged = counts.join(highest, F.col("pair") % PAIR_BASE == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = met.select(F.col("portion").alias("part"), "place", "pair").join(judged, "pair").select("part", "place", "count", "best")

    def summed(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        count[known["place"]], best[known["place"]] = known["count"], known["best"]
        sums = []
        for links in texts["links"]:
            places, times = _unpacked(links)
            sums.append((times.sum(), (best[places] * times).sum(), (count[places] * times).sum()))
        texts[["n_links", "n_best", "count_sum"]] = np.array(sums, np.int64).reshape(-1, 3)
        return texts[[field.split()[0] for field in fields]]

    fields = [f"id {aligned.schema['id'].dataType.simpleString()}", "n_a long", "n_b long", "n_groups long", "n_links long",
              "n_best long", "count_sum long", "groups string"]
    texts = aligned.select("portion", "id", "n_a", "n_b", "n_groups", "groups", "links")
    return texts.groupBy("portion").cogroup(answers.groupBy("part")).applyInPandas(summed, ", ".join(fields)).withColumnRenamed("id", id_col)


def document_alignments(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The documents' tokens by a byte-level BPE aligned with those by a piece model.

    ``tokenizers`` is the folder of both vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
