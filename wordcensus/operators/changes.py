"""Applying a change feed of whole-file rewrites to per-file word counts.

A change event ``(change_id, file_id, change_type, version, changed_at, content)`` replaces a
file's whole text (``create``/``update``) or removes the file (``delete``). For each file the
deciding change is the one with the greatest ``version``, then the greatest ``change_id``;
arrival order and ``changed_at`` never decide, so applying the feed in any batching and order,
or replaying a batch, gives the same result.

Counts of a change's content are made from that single row before any shuffle, so the merge
of :class:`MaintainedCounts` moves at most one row per event and word, never the file texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.operators.counting import filter_vocabulary, term_counts, tokenize
from wordcensus.operators.lines import first_arrivals
from wordcensus.vocabulary import COMMON_WORDS


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Per file: the deciding change's id, type, version and time, and the number of changes.

    Only compact columns are shuffled; the content is fetched by the callers that need it.
    """
    picked = changes.groupBy("file_id").agg(
        F.max(F.struct("version", "change_id", "change_type", "changed_at")).alias("d"),
        F.countDistinct("change_id").alias("n_changes"),
    )
    return picked.select(
        "file_id",
        F.col("d.version").alias("version"),
        F.col("d.change_id").alias("change_id"),
        F.col("d.change_type").alias("change_type"),
        F.col("d.changed_at").alias("changed_at"),
        "n_changes",
    )


def current_contents(changes: DataFrame) -> DataFrame:
    """Each live file's current text: the deciding change's content; deleted files vanish.

    A null content on a create or update means an empty file. Exact repeated events count once.
    """
    decided = deciding_changes(changes).where(F.col("change_type") != "delete")
    texts = changes.select("change_id", "content").dropDuplicates(["change_id"])
    return decided.join(texts, "change_id").select(
        "file_id", "version", "changed_at", F.coalesce("content", F.lit("")).alias("content"), "n_changes"
    )


def change_counts(changes: DataFrame, vocabulary=COMMON_WORDS) -> DataFrame:
    """(change_id, word, cnt) for the content of every change.

    Each received event is counted by itself, and repeated events, which agree, are merged
    afterwards, so only counts are shuffled.
    """
    events = changes.select("change_id", "content", F.monotonically_increasing_id().alias("_event"))
    kept = filter_vocabulary(tokenize(events, text="content", keep=("change_id", "_event")), vocabulary)
    per_event = term_counts(kept, keys=("change_id", "_event"))
    return per_event.groupBy("change_id", "word").agg(F.max("cnt").alias("cnt"))


def line_file_counts(lines: DataFrame, vocabulary=COMMON_WORDS) -> DataFrame:
    """(file_id, word, cnt) over a line table, every file name included, each line key once."""
    once = first_arrivals(lines, carry=("line",))
    kept = filter_vocabulary(tokenize(once, text="line", keep=("file_id",)), vocabulary)
    return term_counts(kept, keys=("file_id",))


class MaintainedCounts:
    """A per-file word-count table kept current by merging change batches into it.

    The table under ``folder`` has a row for each version of a file that was merged, with its words and
    counts; the newest version of a file is the one in force, and a deletion is a version without
    words. A merge adds only versions newer than the file's last one. The result therefore doesn't depend on
    how changes are batched or ordered, and a batch that is merged again, or was stopped midway, changes nothing.
    """

    ROW = "file_id BIGINT, version BIGINT, change_id BIGINT, words MAP<STRING, BIGINT>"

    def __init__(self, spark: SparkSession, folder: str, vocabulary=COMMON_WORDS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.vocabulary = vocabulary

    def _versions(self) -> DataFrame:
        return self.spark.read.schema(self.ROW).parquet(f"{self.folder}/from=start", f"{self.folder}/from=changes")

    def table(self) -> DataFrame:
        """The current ``(file_id, word, cnt)``."""
        newest = self._versions().groupBy("file_id").agg(F.max_by("words", F.struct("version", "change_id")).alias("words"))
        return newest.select("file_id", F.explode("words").alias("word", "cnt"))

    def start(self, counts: DataFrame) -> None:
        """Take the per-file counts known before any change. A restarted job keeps the changes it merged."""
        unchanged = F.lit(None).cast("bigint")
        rows = counts.groupBy("file_id").agg(_word_map()).select("file_id", unchanged.alias("version"), unchanged.alias("change_id"), "words")
        rows.write.mode("overwrite").parquet(f"{self.folder}/from=start")
        self.spark.createDataFrame([], self.ROW).write.mode("append").parquet(f"{self.folder}/from=changes")

    def apply(self, batch: DataFrame) -> None:
        """Merge one batch of change events."""
        merged = self._versions().where("change_id IS NOT NULL").groupBy("file_id").agg(F.max(F.struct("version", "change_id")).alias("merged"))
        newer = deciding_changes(batch).join(merged, "file_id", "left").where(
            F.col("merged").isNull() | (F.struct("version", "change_id") > F.col("merged")))
        words = change_counts(batch, self.vocabulary).groupBy("change_id").agg(_word_map())
        rows = newer.join(words, "change_id", "left").select(
            "file_id", "version", "change_id",
            F.when(F.col("change_type") != "delete", F.col("words")).otherwise(F.create_map().cast("map<string, bigint>")).alias("words"))
        # A file without counted words has an empty map: max_by must not see a null.
        rows.withColumn("words", F.coalesce("words", F.create_map().cast("map<string, bigint>"))).write.mode("append").parquet(f"{self.folder}/from=changes")


def _word_map() -> F.Column:
    """A group's ``word`` and ``cnt`` rows as one map, with at most one entry for each vocabulary word."""
    return F.map_from_entries(F.collect_list(F.struct("word", "cnt"))).alias("words")
