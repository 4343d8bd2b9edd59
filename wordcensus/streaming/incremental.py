"""Counting a growing line table in arrival-time batches with a saved cut-off.

Each run counts the lines that arrived after the last saved cut-off and up to its own, and leaves out
line keys that an earlier run counted: their copy arrived earlier, so it is the one that counts. The cut-off is
saved after the run's results, and results without a saved cut-off are ignored, so a run that was
stopped midway can simply be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.operators.counting import filter_vocabulary, sum_counts, term_counts, tokenize
from wordcensus.operators.lines import LINE_KEY, counted_lines
from wordcensus.vocabulary import COMMON_WORDS


class IncrementalLineCounts:
    """Counts of each document and word under ``folder``, extended by :meth:`run`."""

    def __init__(self, spark: SparkSession, folder: str, vocabulary=COMMON_WORDS):
        self.spark, self.folder, self.vocabulary = spark, folder, vocabulary
        for name, schema in (("cutoffs", "upto BIGINT"), ("keys", "file_id BIGINT, byte_offset BIGINT"), ("counts", "doc STRING, word STRING, cnt BIGINT")):
            self._write(spark.createDataFrame([], schema), name, -1)

    def _write(self, rows: DataFrame, name: str, upto: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/run={upto}")

    def _saved(self, name: str) -> DataFrame:
        """Rows of the runs whose cut-off was saved."""
        saved = self.spark.read.parquet(f"{self.folder}/cutoffs").select(F.col("upto").alias("run"))
        return self.spark.read.parquet(f"{self.folder}/{name}").join(F.broadcast(saved), "run", "left_semi").drop("run")

    def committed_cutoff(self) -> int | None:
        """The last saved cut-off in microseconds since 1970."""
        return self.spark.read.parquet(f"{self.folder}/cutoffs").agg(F.max("upto")).first()[0]

    def run(self, lines: DataFrame, cutoff: dt.datetime) -> None:
        """Count the rows with last cut-off < arrived_at <= ``cutoff`` and save ``cutoff``."""
        upto = round((cutoff - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
        start = self.committed_cutoff()
        if start is not None and upto <= start:
            return
        arrived = F.col("arrived_at") <= F.timestamp_micros(F.lit(upto))
        if start is not None:
            arrived = arrived & (F.col("arrived_at") > F.timestamp_micros(F.lit(start)))
        texts = counted_lines(lines.where(arrived & F.col("line").isNotNull()))
        new = texts.join(self._saved("keys"), list(LINE_KEY), "left_anti").withColumnRenamed("file_name", "doc").persist()
        self._write(new.select(*LINE_KEY), "keys", upto)
        self._write(term_counts(filter_vocabulary(tokenize(new, text="line"), self.vocabulary)), "counts", upto)
        new.unpersist()
        self._write(self.spark.range(1).select(F.lit(upto).cast("bigint").alias("upto")), "cutoffs", upto)

    def table(self) -> DataFrame:
        """The counts of all saved runs: ``(doc, word, cnt)``."""
        return sum_counts(self._saved("counts"))


def monthly_cutoffs(lines: DataFrame) -> list[dt.datetime]:
    """Cut-offs at the start of each UTC month after the first arrival, then the last arrival."""
    bounds = lines.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
    if bounds.lo is None:
        return []
    lo, hi = bounds.lo.astimezone(dt.timezone.utc), bounds.hi.astimezone(dt.timezone.utc)
    cuts, year, month = [], lo.year, lo.month
    while True:
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
        cut = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
        if cut >= hi:
            break
        cuts.append(cut)
    return [*cuts, hi]
