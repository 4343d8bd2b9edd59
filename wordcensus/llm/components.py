"""Connected components of a graph held as an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcensus.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges(a, b)`` the smallest node it is connected with: ``(node, root)``.

    Alternates two steps until no edge changes: every node links its larger neighbours to the
    smallest neighbour, then its smaller neighbours. Each step is an aggregate with a partial
    stage and a join on the node, and paths shrink by a constant factor, so the number of
    rounds grows with the logarithm of the longest path. Each round is written to the
    checkpoint folder. Self-links and repeated links do no harm; rows with a null end are
    dropped; an empty table gives an empty table.
    """
    pairs = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi <> lo")
    pairs = cut_lineage(pairs.distinct())
    before = None
    while True:
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(pairs.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = both.join(least, "u").where("v > u AND v <> m").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")
        ).select("e.hi", "e.lo").where("hi <> lo").distinct()
        pairs = cut_lineage(small)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        pairs.select("lo", "lo").distinct()
    )
