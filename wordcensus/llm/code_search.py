"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A vector's code has a bit for the sign of each component. Codes are cut into segments of 16
bits, with a table for each. A query looks up all values within a growing radius of its
segments and verifies the complete distance of what it finds. Once every segment was searched up
to radius r, no code at a distance below (r + 1) times the segments can be missing; the search stops as soon
as that covers the k-th nearest code found, so the result is exact.

Codes and queries are dealt into blocks of bounded size. Each task holds the tables of one block
of codes and answers one block of queries; the best of all blocks are merged.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcensus.plans.tables import read_table

NEIGHBOURS = 10
SEGMENT = 16
CODE_BLOCK = 1 << 15
QUERY_BLOCK = 1 << 10


def sign_codes(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Codes as rows of 16-bit segments; a missing component gives a 0."""
    bits = np.zeros((len(vectors), -(-max(width, 1) // SEGMENT) * SEGMENT), np.uint8)
    for row, v in zip(bits, vectors):
        row[:len(v)] = np.asarray(v, np.float64) > 0
    return np.packbits(bits, axis=1).view(np.uint16)


class SegmentTables:
    """For each segment, the codes in order of its value and where each value begins."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(s, kind="stable") for s in codes.T]
        self.begins = [np.concatenate([[0], np.cumsum(np.bincount(s, minlength=1 << SEGMENT))]) for s in codes.T]
        self.flips = {0: np.zeros(1, np.int64)}

    def _flips(self, radius: int) -> np.ndarray:
        if radius not in self.flips:
            self.flips[radius] = np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT), radius)], np.int64)
        return self.flips[radius]

    def nearest(self, code: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest codes (places and distances, ties by place) without those in ``skip``."""
        segments = len(code)
        new = np.ones(len(self.codes), bool)
        new[skip] = False
        k = min(k, int(new.sum()))
        places, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT + 1):
            for s in range(segments):
                values = int(code[s]) ^ self._flips(radius)
                first, last = self.begins[s][values], self.begins[s][values + 1]
                size = last - first
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                found = self.order[s][at]
                found = found[new[found]]
                new[found] = False
                places = np.concatenate([places, found])
                distances = np.concatenate([distances, np.bitwise_count(self.codes[found] ^ code).sum(1, dtype=np.int64)])
                covered = segments * radius + s
                if (distances <= covered).sum() >= k:
                    best = np.lexsort((places, distances))[:k]
                    return places[best], distances[best]
        raise AssertionError("a radius of all bits covers every code")


def nearest_codes(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: ``(query_id, rank, neighbour_id, distance)``.

    Distance is the number of components whose signs differ; ties go to the smaller id. Rows with the query's own
    id are no neighbours. Rows without an id or vector are neither found nor asked for; shorter vectors
    are filled up with zeros. A repeated id counts each time in ``vectors``, once in ``queries``.
    """

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector")).dropna()

    all_codes, asked = usable(vectors), usable(queries).dropDuplicates(["id"])
    size, width = all_codes.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0)

    @F.pandas_udf("binary")
    def coded(column: pd.Series) -> pd.Series:
        return pd.Series([c.tobytes() for c in sign_codes(list(column), width)], dtype=object)

    code_blocks, query_blocks = -(-size // CODE_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")
        return df.select("id", coded("vector").alias("code"), number.alias(own)).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def answer(codes: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(codes) and len(wanted):
            codes = codes.sort_values("id", kind="stable")
            ids = codes["id"].to_numpy()
            tables = SegmentTables(np.stack([np.frombuffer(c, np.uint16) for c in codes["code"]]))
            for query, code in zip(wanted["id"], wanted["code"]):
                own = np.arange(np.searchsorted(ids, query), np.searchsorted(ids, query, "right"))
                places, distances = tables.nearest(np.frombuffer(code, np.uint16), k, own)
                out.append(pd.DataFrame({"query_id": query, "neighbour_id": ids[places], "distance": distances}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []}, dtype="int64")

    keys = ["code_block", "query_block"]
    found = dealt(all_codes, *("code_block", code_blocks), *("query_block", query_blocks)).groupBy(*keys).cogroup(
        dealt(asked, *("query_block", query_blocks), *("code_block", code_blocks)).groupBy(*keys)
    ).applyInPandas(answer, "query_id long, neighbour_id long, distance long")
    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_codes(vectors, vectors.where("vec_id % 20 = 0"))
