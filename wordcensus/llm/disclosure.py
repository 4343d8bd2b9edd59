"""Personal data: patterns, and an information-theoretic rule for the words that go with them.

E-mail addresses, IP addresses, card numbers and phone numbers are found by patterns. Hiding
them isn't enough if other words still tell whose they are. Co-occurrence in the texts of the
whole corpus estimates how strongly a word reveals a protected value, as the chance that a text with the word also holds the value:

    disclosure = texts with word and value / (texts with the word + 2)

The two added texts stand for uses of the word not seen yet, so a word needs evidence from at least
three different texts; equal texts count once. The word must also tell something: it must at least double the
chance of the value, which is one bit of mutual information. Words are generalised from a disclosure of
``GENERALISE`` on and removed from ``REMOVE`` on, wherever they stand in any text. Neither bound depends on the corpus's size.

Values that occur in the same texts are one entity, and so are words that do. Only entities are paired,
so a page with thousands of numbers and words has few pairs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.llm.columns import free_name, text_or_empty
from wordcensus.llm.words import plain_words, portions
from wordcensus.plans.tables import read_table
from wordcensus.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "term")
REMOVE = 0.8
GENERALISE = 0.6
#: Texts with a word, but without the value, that are added to those seen.
UNSEEN = 2
#: Size of the bit maps that pick words and texts before an exact join.
SIEVE_BITS = 25

# A local part starts where the run of its characters starts, or where the match before ended.
_LOCAL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
_EMAIL_AT, _EMAIL = re.compile(_LOCAL), re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile("[A-Za-z0-9\x80-\U0010ffff]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    found = _EMAIL.search(text) if "@" in text else None
    while found:
        yield found.span()
        found = _EMAIL_AT.match(text, found.end()) or _EMAIL.search(text, found.end())


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """Personal data as ``(start, kind number, end)`` in order; matches of one kind don't overlap.

    Each pattern's leftmost longest match is taken and dropped if it isn't valid: parts of an IP
    address are at most 255, a card has 14 to 19 digits and a right check digit, a phone number 10 to 15 digits.
    """
    spans = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(d):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                    spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def listed(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _value(text: str, start: int, kind: int, end: int) -> int:
    """A number for the protected value, the same however it is written."""
    found = text[start:end].lower()
    plain = found if kind < 2 else "".join(_DIGIT.findall(found))
    return xxhash.xxh64_intdigest(f"{kind}:{plain}") - (1 << 63)


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with blanks in place of the spans."""
    out, at = [], 0
    for start, _, end in spans:
        out += [text[at:start], " " * (end - max(start, at))]
        at = max(at, end)
    return "".join(out) + text[at:]


_FOUND = "struct<spans:string,sha:string,counts:array<long>,values:array<long>>"


def _found(text: Column) -> Column:
    """Spans, their digest, counts by kind and protected values of each text."""

    @F.pandas_udf(_FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            spans = personal_data(content)
            kinds = Counter(kind for _, kind, _ in spans)
            base = listed(spans)
            rows.append((base, sha256(base.encode()).hexdigest(), [kinds[k] for k in range(4)],
                         list({_value(content, *s) for s in spans})))
        return pd.DataFrame(rows, columns=["spans", "sha", "counts", "values"], dtype=object)

    return find(text)


def _sieve(numbers: DataFrame) -> np.ndarray:
    """A packed bit map of fixed size with a bit for each number of the only column; empty if there are none."""
    places = numbers.select(F.pmod(F.col(numbers.columns[0]), F.lit(1 << SIEVE_BITS)).cast("int").alias("place")).distinct().toArrow()
    if not len(places):
        return np.zeros(0, np.uint8)
    hit = np.zeros(1 << SIEVE_BITS, bool)
    hit[places["place"].to_numpy()] = True
    return np.packbits(hit)


def _passes(sieve: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which numbers may be among those of the bit map; all that are do pass."""
    if not len(sieve):
        return np.zeros(len(numbers), bool)
    places = numbers % (1 << SIEVE_BITS)
    return (sieve[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)


def _picked(text: str, sieve: np.ndarray) -> set[bytes]:
    """The text's words that pass the bit map."""
    if not len(sieve):
        return set()
    distinct = list(set(plain_words(text)))
    return {distinct[i] for i in np.flatnonzero(_passes(sieve, np.fromiter(map(crc32, distinct), np.int64, len(distinct))))}


def _texts_once(docs: DataFrame, text: Column) -> tuple[DataFrame, int]:
    """``(text_key, text)`` with equal texts once, and their number. Only texts that may have copies are shuffled."""
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    groups = cut_lineage(texts.groupBy("text_key").count())
    copies = _sieve(groups.where("count > 1").select("text_key"))

    @F.pandas_udf("boolean")
    def copied(keys: pd.Series) -> pd.Series:
        return pd.Series(_passes(copies, keys.to_numpy()))

    marked = texts.withColumn("copied", copied("text_key"))
    once = marked.where("NOT copied").unionByName(marked.where("copied").dropDuplicates(["text_key"]))
    return once.drop("copied"), groups.count()


def _texts_with(texts: DataFrame, words: DataFrame) -> DataFrame:
    """In how many of ``texts(text)`` each of ``words(word)`` occurs: ``(word, texts)``.

    A bit map of the words' hashes tells each task which words to count; what passes it by
    chance falls out in the join.
    """
    sieve = _sieve(words.select(F.crc32(F.encode("word", "utf-8"))))

    def flushed(counts: Counter) -> pd.DataFrame:
        words = pd.Series([w.decode("utf-8", "replace") for w in counts], dtype=object)
        return pd.DataFrame({"word": words, "n": pd.Series(counts.values(), dtype="int64")})

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(_picked(text, sieve))
                if len(counts) > 500_000:
                    yield flushed(counts)
                    counts.clear()
        yield flushed(counts)

    sums = texts.select("text").mapInPandas(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("texts"))
    return words.join(sums, "word")


def _places(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Every place of ``words(word, removed)`` outside personal data: ``(text_key, start, end, removed)``."""
    sieve = _sieve(words.select(F.crc32(F.encode("word", "utf-8"))))

    def find(text: str) -> Iterator[tuple[str, int, int]]:
        if picked := _picked(text, sieve):
            rest = _without(text, personal_data(text))
            yield from ((w.decode("utf-8", "replace"), *m.span()) for m, w in zip(_WORD.finditer(rest), plain_words(rest)) if w in picked)

    return _each_text(texts, find, ("word string", "start int", "end int")).join(words, "word").drop("word")


def _each_text(texts: DataFrame, find: Callable[[str], Iterable[tuple]], columns: tuple[str, ...]) -> DataFrame:
    """The rows that ``find`` makes of each of ``texts(text_key, text)``, with its key; they leave the task a portion of text at a time."""
    names = ["text_key", *(c.split()[0] for c in columns)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = iter(batch["text_key"])
            for part in portions(batch["text"]):
                yield pd.DataFrame([(key, *row) for text, key in zip(part, keys) for row in find(text)], columns=names)

    return texts.mapInPandas(run, ", ".join(["text_key long", *columns]))


def _entities(held: DataFrame, name: str, *more: str) -> DataFrame:
    """``held(text_key, name)`` grouped by name: ``(name, *more, texts, entity)``; names in the same texts share an entity."""
    same = F.sum(F.xxhash64("text_key").cast("decimal(38,0)")).cast("string")
    return held.groupBy(name, *more).agg(F.count("*").alias("texts"), same.alias("entity"))


def _telling_words(docs: DataFrame, text: Column, found: DataFrame) -> DataFrame:
    """Spans of disclosing words by text: ``(text_key, terms array<struct<start, end, removed>>)``."""
    fewest = math.ceil(UNSEEN * GENERALISE / (1 - GENERALISE) - 1e-9)
    values = cut_lineage(found.select("text_key", F.explode("values").alias("value")).distinct())
    # No word can tell a value that occurs in fewer texts.
    protected = cut_lineage(values.join(_entities(values, "value").where(F.col("texts") >= fewest), "value").select(
        "text_key", F.col("entity").alias("protected"), F.col("texts").alias("mentions")).distinct())
    texts, total = _texts_once(docs, text)
    holders = _sieve(protected.select("text_key"))

    @F.pandas_udf("boolean")
    def may_hold(keys: pd.Series) -> pd.Series:
        return pd.Series(_passes(holders, keys.to_numpy()))

    def words_of(content: str) -> Iterator[tuple[str]]:
        return ((w.decode("utf-8", "replace"),) for w in set(plain_words(_without(content, personal_data(content)))))

    near = cut_lineage(_each_text(texts.where(may_hold("text_key")), words_of, ("word string",)).join(
        protected.select("text_key").distinct(), "text_key", "left_semi"))
    often = _entities(near, "word").where(F.col("texts") >= fewest).withColumnRenamed("texts", "near")
    # Most texts with a telling word hold a value, so words that are common elsewhere needn't be paired.
    words = cut_lineage(_texts_with(texts, often).where(F.col("near") >= GENERALISE * (F.col("texts") + UNSEEN)))
    pairs = near.join(words, "word").select("text_key", "entity", "texts").distinct().join(protected, "text_key").groupBy(
        "entity", "texts", "protected", "mentions").agg(F.count("*").alias("together"))
    disclosed = F.col("together") / (F.col("texts") + UNSEEN)
    telling = pairs.where((disclosed >= GENERALISE) & (disclosed >= 2 * F.col("mentions") / total)).groupBy("entity", "texts").agg(
        (F.max(disclosed) >= REMOVE).alias("removed"))
    marked = cut_lineage(words.join(telling, ["entity", "texts"]).select("word", "removed"))
    return _places(texts, marked).groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end", "removed"))).alias("terms"))


def disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, patterns and all spans of every row, with its ``terms`` to generalise or remove.

    Columns: ``id_col, n_email, n_ip, n_card, n_phone, base_sha256, spans, terms``. Offsets count
    code points, ends are exclusive. A null text counts as empty; equal texts get equal results.
    """
    text = text_or_empty(text_col)
    found = cut_lineage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), _found(text).alias("f")).select("id", "text_key", "f.*"))
    terms = cut_lineage(_telling_words(docs, text, found))

    @F.pandas_udf("string")
    def joined(base: pd.Series, more: pd.Series) -> pd.Series:
        order = {k: i for i, k in enumerate(KINDS)}

        def one(spans: str, extra: object) -> str:
            if extra is None or not len(extra):
                return spans
            parts = [s.split(":") for s in spans.split(",") if s]
            return listed(sorted([(int(a), order[k], int(b)) for k, a, b in parts] + [(t["start"], 4, t["end"]) for t in extra]))

        return pd.Series([one(b, m) for b, m in zip(base, more)], dtype=object)

    counts = [F.col("counts")[i].alias(f"n_{KINDS[i]}") for i in range(4)]
    return found.join(terms, "text_key", "left").select(
        F.col("id").alias(id_col), *counts, F.col("sha").alias("base_sha256"), joined("spans", "terms").alias("spans"), "terms"
    )


def document_disclosures(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with the words that give it away."""
    return disclosures(read_table(spark, root, "documents")).drop("terms")


def sanitised_text(text: str, terms: list[tuple[int, int, bool]]) -> str:
    """The text with personal data replaced by its kind and telling words generalised or removed.

    Where spans overlap the first one counts, and the rest of the other is hidden with it.
    """
    marks = [(a, b, f"[{KINDS[k].upper()}]") for a, k, b in personal_data(text)]
    for a, b, removed in terms:
        word = text[a:b]
        rough = "[NUMBER]" if any(c.isdigit() for c in word) else "[NAME]" if word[:1].isupper() else "[WORD]"
        marks.append((a, b, "[REMOVED]" if removed else rough))
    out, at = [], 0
    for a, b, mark in sorted(marks):
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join(out) + text[at:]


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and the words that disclose it taken out of the text; other columns and rows stay.

    A null text stays null.
    """
    text = text_or_empty(text_col)
    found = cut_lineage(docs.select(F.xxhash64(text).alias("text_key"), _found(text).alias("f")).select("text_key", "f.values").where(F.size("values") > 0))
    key, terms = free_name(docs, "text_key"), free_name(docs, "telling_terms")
    telling = cut_lineage(_telling_words(docs, text, found)).select(F.col("text_key").alias(key), F.col("terms").alias(terms))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            None if t is None else sanitised_text(t, [(s["start"], s["end"], s["removed"]) for s in (() if x is None else x)])
            for t, x in zip(texts, spans)
        ], dtype=object)

    return (
        docs.withColumn(key, F.xxhash64(text)).join(telling, key, "left")
        .withColumn(text_col, cleaned(F.col(f"`{text_col}`").cast("string"), F.col(terms)))
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )
