"""Dealing records to weighted shards by rendezvous hashing.

Every shard draws a number for a record from a hash of the record's key and the shard, and the
highest number wins the record. The draw depends on nothing else, so a record keeps its shard
whatever other records there are, and a further shard takes records only into itself: with equal
weights about one in ``shards + 1``. A shard of twice the weight gets twice the records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.llm.columns import free_name, text_or_empty
from wordcensus.operators.reports import number_rows
from wordcensus.plans.tables import read_table
from wordcensus.session import cut_lineage

Shards = int | Mapping[int, float]
#: Records of one shard that are written to one file, about.
ROWS_PER_FILE = 100_000


def _weights(shards: Shards) -> dict[int, float]:
    weights = {n: 1.0 for n in range(shards)} if isinstance(shards, int) else dict(shards)
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be a shard, and every weight must be above 0")
    return weights


def record_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The stable key of a record: its id as text, or a hash of its text if it has none."""
    return F.coalesce(F.col(f"`{id_col}`").cast("string"), F.concat(F.lit("text "), F.hex(F.xxhash64(text_or_empty(text_col)))))


def shard_of(key: Column, shards: Shards) -> Column:
    """The shard of each key: ``shards`` are a number of equal shards, or weights by shard number.

    A shard's draw is ``-weight / ln(u)``, where ``u`` is the hash as a fraction between 0 and 1.
    """
    offers = F.array(*(F.struct(F.lit(n).alias("shard"), F.lit(float(w)).alias("weight")) for n, w in _weights(shards).items()))

    def draw(offer: Column) -> Column:
        fraction = (F.shiftrightunsigned(F.xxhash64(key, offer["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-offer["weight"] / F.log(fraction)).alias("draw"), offer["shard"].alias("shard"))

    return F.array_max(F.transform(offers, draw))["shard"]


def shard_slots(docs: DataFrame, shards: Shards, grown: Shards | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Where every record goes: ``id_col, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes and one more for its end, ``slot`` the record's place in its
    shard, without gaps from 0 on, in an order that hashes of the keys shuffle. ``grown_shard`` is the shard it
    would have under ``grown``, null without. A null text counts as empty. Repeated rows each get
    a slot of the same shard; rows without an id are dealt by their text. Texts are read once and
    not shuffled.
    """
    text, key = text_or_empty(text_col), record_key(docs, id_col, text_col)
    dealt = cut_lineage(docs.select(
        F.col(f"`{id_col}`").alias("id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        shard_of(key, shards).alias("shard"),
        (F.lit(None).cast("int") if grown is None else shard_of(key, grown)).alias("grown_shard"),
        F.xxhash64(key).alias("turn"),
    ))
    sizes = {r["shard"]: r["count"] for r in dealt.groupBy("shard").count().collect()}
    starts, before = {}, 0
    for shard in sorted(sizes):
        starts[shard], before = before, before + sizes[shard]
    start = F.create_map(*(F.lit(x) for pair in starts.items() for x in pair))[F.col("shard")] if starts else F.lit(0)
    return number_rows(dealt, ("shard", "turn", "id", "text_crc32", "size"), name="place").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - 1 - start).cast("bigint").alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, folder: str, shards: Shards, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the rows as Parquet, a subfolder ``shard=<number>`` for each shard; fail if ``folder`` exists.

    A shard is written by several tasks, so it may hold any share of the rows.
    """
    key, shard, part = record_key(docs, id_col, text_col), free_name(docs, "shard"), free_name(docs, "part")
    parts = docs.count() // (len(_weights(shards)) * ROWS_PER_FILE) + 1
    spread = docs.withColumn(shard, shard_of(key, shards)).withColumn(part, F.pmod(F.xxhash64(key), F.lit(parts)))
    spread.repartition(shard, part).drop(part).write.partitionBy(shard).parquet(folder)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 equal shards, and the shard each would have if there were 17."""
    dealt = shard_slots(read_table(spark, root, "documents"), 16, grown=17)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
