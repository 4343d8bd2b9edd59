"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint takes the majority, bit by bit, of the 64-bit hashes of a text's word shingles, so
texts that share most shingles differ in few bits. Fingerprints that differ in at most
``max_distance`` bits are linked, and documents connected through links form one group.

Links are found without comparing pairs. A fingerprint has two 32-bit segments. Every value
within a small Hamming ball of one segment, the other left as it is, becomes a key of a table;
two fingerprints at a distance of 2 always meet in such a key (flip one of the two bits), and a
match is kept only if the complete distance holds. A key can hold at most 65 different
fingerprints, so no group is large however many near copies there are. Equal fingerprints are
merged before, so exact copies cost one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.llm.columns import free_name, text_or_empty
from wordcensus.llm.components import connected_components
from wordcensus.plans.tables import read_table
from wordcensus.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Hashes whose bits are counted at once, so that a very long text needs little memory.
_CHUNK = 1 << 15


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if it is set in over half of the shingle hashes.

    Words are separated by ASCII white space after lower-casing A-Z; repeated shingles count
    each time. A text of fewer words than a shingle is one shingle; without words the
    fingerprint is 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = len(words) - shingle + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        octets = hashes[at:at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``prints(print)`` at most ``max_distance`` apart.

    Not every close pair is listed: fingerprints that meet in a key are linked to the smallest
    of them, which connects the same groups. ``max_distance`` is 0 or 2. Fingerprints must be distinct.
    """
    if max_distance not in (0, 2):
        raise ValueError("max_distance must be 0 or 2")
    if max_distance == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    low_ball = [1 << i for i in range(32)]
    high_ball = [(1 << i) - (1 << 64 if i == 63 else 0) for i in range(32, 64)]
    flips = F.array(*(F.lit(x).cast("bigint") for x in [0, *low_ball, *high_ball]))
    met = (
        prints.select("print", F.explode(flips).alias("flip"))
        .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("key"))
        .groupBy("key").agg(F.collect_set("print").alias("members"))
        .where(F.size("members") > 1)
    )
    return (
        met.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
        .where(F.expr(f"a <> b AND bit_count(a ^ b) <= {max_distance}"))
    )


def _members(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_distance: int) -> DataFrame:
    """``(id, text_key, print, first)`` for each row; ``first`` is the id and text key of the first row of its
    group, null if the row is alone or no row of the group has an id.
    """
    text = text_or_empty(text_col)
    own = cut_lineage(docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"), fingerprint_column(text, shingle).alias("print")))
    row = F.when(F.col("id").isNotNull(), F.struct("id", "text_key"))
    firsts = cut_lineage(own.groupBy("print").agg(F.min(row).alias("first"), F.count("*").alias("copies")))
    roots = connected_components(linked_fingerprints(firsts.select("print"), max_distance))
    grouped = roots.join(firsts, roots.node == firsts.print).select("root", "print", "first")
    group_first = grouped.groupBy("root").agg(F.min("first").alias("of_group"))
    # Only prints that are linked or repeated need a look-up; a plain table lets the join split a very common one.
    repeated = firsts.join(grouped.select("print"), "print", "left_anti").where("copies > 1").select("print", "first")
    linked = grouped.join(group_first, "root").select("print", F.col("of_group").alias("first"))
    return own.join(cut_lineage(linked.unionByName(repeated)), "print", "left")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row ``(id_col, fingerprint, component_id)`` per document.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest id of the group,
    the document's own if it has no near copy. A null text counts as empty, and all texts without words form
    one group. Rows without an id get the smallest id of their group, or null if it has none.
    """
    return _members(docs, id_col, text_col, shingle, max_distance).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("first.id", "id").alias("component_id"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id; rows without an id stay.

    Rows are told apart by id and text: of rows that repeat an id each is judged by its own text, and of
    exactly repeated rows one stays.
    """
    members = _members(docs, id_col, text_col, SHINGLE_WORDS, MAX_DISTANCE).where("id IS NOT NULL AND first IS NOT NULL")
    is_first = F.struct("id", "text_key") == F.col("first")
    text_key, own_id, own_key = (free_name(docs, name) for name in ("text_key", "own_id", "own_key"))
    names = F.col("id").alias(own_id), F.col("text_key").alias(own_key)
    surplus = members.where(~is_first).select(*names).distinct()
    repeated = members.where(is_first).groupBy("id", "text_key").count().where("count > 1").select(*names)
    keyed = docs.withColumn(text_key, F.xxhash64(text_or_empty(text_col)))
    same = (F.col(f"`{id_col}`") == F.col(own_id)) & (F.col(text_key) == F.col(own_key))
    once = keyed.join(surplus.unionByName(repeated), same, "left_anti")
    return once.unionByName(keyed.join(repeated, same, "left_semi").dropDuplicates([id_col, text_key])).drop(text_key)
