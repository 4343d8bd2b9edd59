"""Streaming jobs that keep tables made of lines current.

Each job writes what a batch changes to the folder ``batch=<id>`` of its table, as signed counts. Spark repeats
a batch under the same id if it was stopped midway, and the repeat overwrites that folder, so
nothing is lost or counted twice. A table's current rows are the sums over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.operators.counting import filter_vocabulary, tokenize
from wordcensus.operators.lines import first_arrivals, readable_lines
from wordcensus.plans.line_ingest import CLEAN_COLUMNS, quarantined, rejection_reason
from wordcensus.streaming.line_changes import LINE_SCHEMA, line_changes
from wordcensus.vocabulary import COMMON_WORDS

DAY_MICROS = 86_400_000_000


def read_record_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", schema: str = LINE_SCHEMA,
                       files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, write_batch, checkpoint: str) -> None:
    """Process everything available now and stop; a later run goes on from ``checkpoint``."""
    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class BatchTable:
    """A table with a folder for each batch of a stream; it exists, without rows, before the first batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.write(spark.createDataFrame([], schema), -1)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch BIGINT").parquet(self.folder)

    def sums(self) -> DataFrame:
        """The signed ``cnt`` added up over all batches for each combination of the other columns."""
        rows = self.read().drop("batch")
        return rows.groupBy(*[c for c in rows.columns if c != "cnt"]).agg(F.sum("cnt").alias("cnt")).where("cnt > 0")


def signed_counts(changes: DataFrame, key: str, vocabulary=COMMON_WORDS) -> DataFrame:
    """``(key, word, cnt)``: by how much the signed lines change each count."""
    kept = filter_vocabulary(tokenize(changes, text="line", keep=(key, "sign")), vocabulary)
    return kept.groupBy(key, "word").agg(F.sum("sign").alias("cnt")).where("cnt <> 0")


class StreamingTermCounts:
    """Word counts of each document (base name), kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, vocabulary=COMMON_WORDS):
        self.folder, self.vocabulary = folder, vocabulary
        self.table = BatchTable(spark, f"{folder}/counts", "doc STRING, word STRING, cnt BIGINT")

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        self.table.write(signed_counts(changes.withColumnRenamed("file_name", "doc"), "doc", self.vocabulary), batch_id)

    def run(self, lines: DataFrame) -> StreamingTermCounts:
        """Take in all lines that the stream has now."""
        run_to_end(line_changes(readable_lines(lines)), self.write_batch, f"{self.folder}/checkpoint")
        return self

    def counts(self) -> DataFrame:
        """The current ``(doc, word, cnt)``."""
        return self.table.sums()


class CleanLines:
    """The clean line table, each line once, and the quarantine of rejected records, as two streams."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def run(self, records: DataFrame) -> CleanLines:
        """Take in all records that the stream has now."""
        valid = line_changes(records.where(rejection_reason().isNull())).where("sign > 0").select(*CLEAN_COLUMNS)
        for name, rows in (("clean", valid), ("quarantine", quarantined(records))):
            sink = rows.writeStream.format("parquet").option("checkpointLocation", f"{self.folder}/checkpoint-{name}")
            sink.trigger(availableNow=True).start(f"{self.folder}/{name}").awaitTermination()
        return self

    def clean(self) -> DataFrame:
        """Each line's earliest copy. A line has a second row in the files only if an earlier copy came in later."""
        rows = self.spark.read.schema(LINE_SCHEMA).parquet(f"{self.folder}/clean")
        return first_arrivals(rows, carry=("line", "file_name", "path")).select(*CLEAN_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(f"{LINE_SCHEMA}, reason STRING").parquet(f"{self.folder}/quarantine")


class DailyCounts:
    """Word counts for each day on which files were last modified, with a fixed allowance for late lines.

    A line's day is the UTC date of its file's ``modified_at``. It counts if its earliest copy arrived within
    ``allowance_days`` of the day's start, else it is late. Once an arrival shows that a day's time is over, the day's
    rows are written to the table ``closed``.
    """

    def __init__(self, spark: SparkSession, folder: str, files: DataFrame, allowance_days: int = 3, vocabulary=COMMON_WORDS):
        self.folder, self.vocabulary, self.allowance = folder, vocabulary, allowance_days
        day = F.floor(F.unix_micros("modified_at") / F.lit(DAY_MICROS)).cast("int")
        self.days = files.where("modified_at IS NOT NULL").select("file_id", day.alias("day_no"))
        self.daily = BatchTable(spark, f"{folder}/daily", "day_no INT, word STRING, cnt BIGINT")
        self.late = BatchTable(spark, f"{folder}/late", "file_id BIGINT, byte_offset BIGINT, day_no INT, arrived_at TIMESTAMP, cnt BIGINT")
        self.arrivals = BatchTable(spark, f"{folder}/arrivals", "latest BIGINT")
        self.closed = BatchTable(spark, f"{folder}/closed", "day_no INT, word STRING, cnt BIGINT")

    def _deadline(self) -> F.Column:
        return (F.col("day_no") + F.lit(self.allowance)).cast("bigint") * F.lit(DAY_MICROS)

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        dated = changes.join(self.days, "file_id").withColumn("is_late", F.unix_micros("arrived_at") >= self._deadline()).persist()
        self.daily.write(signed_counts(dated.where("NOT is_late"), "day_no", self.vocabulary), batch_id)
        late = dated.where("is_late").select("file_id", "byte_offset", "day_no", "arrived_at", F.col("sign").cast("bigint").alias("cnt"))
        self.late.write(late, batch_id)
        self.arrivals.write(dated.agg(F.max(F.unix_micros("arrived_at")).alias("latest")), batch_id)
        dated.unpersist()
        seen = self.arrivals.read().where(F.col("batch") <= batch_id)
        before, now = seen.agg(F.max(F.when(F.col("batch") < batch_id, F.col("latest"))), F.max("latest")).first()
        over = self._deadline() <= F.lit(now)
        if before is not None:
            over = over & (self._deadline() > F.lit(before))
        self.closed.write(self.daily.sums().where(over), batch_id)

    def run(self, lines: DataFrame) -> DailyCounts:
        """Take in all lines that the stream has now."""
        known = readable_lines(lines).join(self.days.select("file_id"), "file_id", "left_semi")
        run_to_end(line_changes(known, text_first=False), self.write_batch, f"{self.folder}/checkpoint")
        return self

    def counts(self) -> DataFrame:
        """The current ``(day, word, cnt)``, days still open included."""
        return self.daily.sums().select(F.date_from_unix_date("day_no").alias("day"), "word", "cnt")

    def late_lines(self) -> DataFrame:
        """Late lines with the full hours by which they missed their day."""
        hours = F.floor((F.unix_micros("arrived_at") - self._deadline()) / F.lit(3_600_000_000)).cast("bigint")
        return self.late.sums().select(
            "file_id", "byte_offset", F.date_from_unix_date("day_no").alias("day"), "arrived_at", hours.alias("lateness_hours"))
