"""Alerts from the line stream: when a document has used a watched word for the n-th time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcensus.operators.counting import filter_vocabulary, tokenize
from wordcensus.operators.lines import readable_lines
from wordcensus.streaming.jobs import BatchTable, run_to_end
from wordcensus.streaming.line_changes import line_changes

#: Groups in which a document's uses of a word are first cut down to the earliest ones.
_SPREAD = 64


class WatchedWords:
    """Uses of the watched words (a table with the column ``word``) and the alerts they give, kept under ``folder``.

    A use happens when its line arrived. Each batch writes the alerts of the documents and words whose uses it
    changed, as they now are: a use that comes in late but happened earlier corrects the time, and an alert whose uses were
    replaced by another copy of their line is taken back.
    """

    def __init__(self, spark: SparkSession, folder: str, words: DataFrame, times: int = 3):
        self.folder, self.words, self.times = folder, words, times
        self.uses = BatchTable(spark, f"{folder}/uses", "doc STRING, word STRING, used_at TIMESTAMP, cnt BIGINT")
        self.written = BatchTable(spark, f"{folder}/alerts", "doc STRING, word STRING, reached_at TIMESTAMP")

    def _running(self, uses: DataFrame, *groups: str) -> DataFrame:
        """The earliest uses of each group that make up the wanted number, with the running number ``so_far``."""
        order = Window.partitionBy(*groups).orderBy("used_at").rowsBetween(Window.unboundedPreceding, 0)
        return uses.withColumn("so_far", F.sum("cnt").over(order)).where(F.col("so_far") - F.col("cnt") < self.times)

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        named = changes.select(F.col("file_name").alias("doc"), F.col("arrived_at").alias("used_at"), "line", "sign")
        found = filter_vocabulary(tokenize(named, text="line", keep=("doc", "used_at", "sign")), self.words)
        self.uses.write(found.groupBy("doc", "word", "used_at").agg(F.sum("sign").alias("cnt")).where("cnt <> 0"), batch_id)
        changed = self.uses.read().where(F.col("batch") == batch_id).select("doc", "word").distinct()
        uses = self.uses.sums().join(changed, ["doc", "word"], "left_semi").withColumn("part", F.pmod(F.hash("used_at"), F.lit(_SPREAD)))
        earliest = self._running(self._running(uses, "doc", "word", "part"), "doc", "word")
        reached = earliest.where(F.col("so_far") >= self.times).select("doc", "word", F.col("used_at").alias("reached_at"))
        self.written.write(changed.join(reached, ["doc", "word"], "left"), batch_id)

    def run(self, lines: DataFrame) -> WatchedWords:
        """Take in all lines that the stream has now."""
        run_to_end(line_changes(readable_lines(lines)), self.write_batch, f"{self.folder}/checkpoint")
        return self

    def alerts(self) -> DataFrame:
        """The alerts in force: ``(doc, word, reached_at)``."""
        newest = self.written.read().groupBy("doc", "word").agg(F.max(F.struct("batch", "reached_at")).alias("newest"))
        return newest.select("doc", "word", "newest.reached_at").where("reached_at IS NOT NULL")
