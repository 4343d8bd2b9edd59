"""Folders of plain-text files in, ordered plain-text reports out.

Reading uses Spark's text source: each line of each file is a row, line ends ``\\n``, ``\\r\\n``
and ``\\r`` are all recognised, a byte-order mark at the start of a line is dropped, compressed files
(``.gz`` and other Hadoop codecs) are decompressed, and every file is split across tasks.
Files whose names start with ``_`` or ``.`` or end with ``._COPYING_`` are skipped, as any
Hadoop reader skips them. A document is a file's base name, so equal names in different
folders are one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.functions.text import skipped_file_name
from wordcensus.operators.reports import number_rows


def _base_name(file_name: F.Column) -> F.Column:
    # The scan reports names URL-encoded; a literal '+' must survive url_decode, which would
    # read it as a space.
    return F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))


def read_text_files(spark: SparkSession, folders: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """One row per line: ``(path, doc, text)``; ``doc`` is the file's base name as written.

    Each folder is read without descending into subfolders unless ``recursive``. A missing
    folder raises. A subfolder named like ``key=value`` would make Spark read the folder as a
    partitioned table, silently dropping top-level files, so that is refused.
    """
    paths = [folders] if isinstance(folders, str) else list(folders)
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    scan = reader.load(paths)
    extra = [c for c in scan.columns if c != "value"]
    if extra:
        raise ValueError(f"input folders contain partition-style subfolders {extra}; read them with recursive=True")
    name = _base_name(F.col("_metadata.file_name"))
    return (
        scan.select(
            F.col("_metadata.file_path").alias("path"),
            name.alias("doc"),
            F.regexp_replace("value", "^\ufeff", "").alias("text"),
        )
        .where(~skipped_file_name("doc"))
    )


def read_text_corpus(spark: SparkSession, folders: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """The ``(doc, text)`` corpus of folders of text files, one row per line."""
    return read_text_files(spark, folders, recursive).select("doc", "text")


def write_report(report: DataFrame, path: str, single_file: bool = False, order: Sequence[str] = ("section", "doc")) -> None:
    """Write a report's ``line`` column as plain text in report order; fail if ``path`` exists.

    By default the lines are sorted in parallel, each partition writes its own part file, and
    the part files are in order. ``single_file`` concatenates the ordered partitions into exactly
    one file, the only step that runs as a single task, as writing one file requires.
    """
    if single_file:
        out = number_rows(report, tuple(order), name="_line_no").coalesce(1)
    else:
        out = report.orderBy(*order)
    out.select("line").write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report read back in file order: ``(line_no, line)``.

    Spark packs file splits into tasks by size, so the order of the scan's partitions is not
    the file order; rows are ordered by part-file name, split start and position within the
    split instead, and numbered with a distributed sort.
    """
    scan = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = number_rows(scan, ("_file", "_block", "_pos"))
    return numbered.select("line_no", "line")


def write_reports(reports: DataFrame, path: str, by: str = "folder", order: Sequence[str] = ("section", "doc")) -> None:
    """Write many reports in one job, each as ordered plain text in its own subfolder ``<by>=<name>`` of ``path``.

    Lines are sorted by report and ``order`` over all tasks, so a report's part files hold its
    lines in order, and a report with a large share of all lines is written by several tasks. Fails if ``path`` exists.
    """
    ordered = reports.repartitionByRange(by, *order).sortWithinPartitions(by, *order)
    ordered.select(by, "line").write.mode("errorifexists").partitionBy(by).text(path)


def read_reports(spark: SparkSession, path: str, by: str = "folder") -> DataFrame:
    """The reports that :func:`write_reports` wrote: ``(by, line_no, line)``, numbered from 1 in each report."""
    scan = spark.read.schema(f"value STRING, `{by}` STRING").text(path).select(
        by,
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = number_rows(scan, (by, "_file", "_block", "_pos"))
    starts = numbered.groupBy(by).agg((F.min("line_no") - 1).alias("_before"))
    return numbered.join(starts, by).select(by, (F.col("line_no") - F.col("_before")).alias("line_no"), "line")
