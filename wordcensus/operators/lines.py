"""Line records: choosing one record per file line and tagging lines with their document.

A line table holds one row per line read from a file, keyed by ``(file_id, byte_offset)``.
Ingest can redeliver a record, so a key may have several rows. Every count in this library
takes each key once: of the copies that could be decoded (line not null) the one that arrived
first wins, ties broken by the line text, then by file name and path, so the choice never
depends on row order or partitioning. A key of which every copy is null keeps a null line.

Picking the copy is a hash aggregation on the key with a ``min`` over a struct; Spark runs it
as a partial aggregate before the shuffle, so exact copies that land in the same input split
are merged map-side and only one row per key and split crosses the network.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcensus.functions.text import skipped_file_name

LINE_KEY = ("file_id", "byte_offset")
#: The key of lines from :func:`in_stretches`.
STRETCH_KEY = ("file_id", "stretch", "byte_offset")
STRETCH_BYTES = 1 << 20


def in_stretches(lines: DataFrame, size: int = STRETCH_BYTES) -> DataFrame:
    """``lines`` with the number of their ``stretch`` of ``size`` bytes, each stretch of a file in one task.

    What is then grouped by file and stretch, such as the copies of a line or the tokens of a file, needs no other shuffle
    and is small when it leaves the task. A file of any length is spread over many tasks.
    """
    return lines.withColumn("stretch", F.floor(F.col("byte_offset") / size)).repartition("file_id", "stretch")


def arrival_order(columns: Iterable[str], text_first: bool = True, of: str = "") -> list[Column]:
    """What copies of one line key are compared by, smallest first.

    With ``text_first`` a copy with a text comes before any null copy, whenever it arrived.
    ``columns`` are the columns at hand, ``of`` an alias before their names.
    """
    known = [c for c in ("line", "file_name", "path") if c in columns]
    others = [c for c in columns if c not in known and c != "arrived_at"]
    order = [F.col(of + c).alias(c) for c in ("arrived_at", *known, *others)]
    return [F.col(f"{of}line").isNull().alias("_undecoded"), *order] if text_first and "line" in known else order


def first_arrivals(
    lines: DataFrame, carry: tuple[str, ...] = ("file_name", "line"), text_first: bool = True, key: tuple[str, ...] = LINE_KEY
) -> DataFrame:
    """One row per ``(file_id, byte_offset)``: the columns of its earliest record with a text.

    Returns the key, ``arrived_at`` and the ``carry`` columns; only those are shuffled. Ties on
    ``arrived_at`` go to the smallest line, then file name, then path, among the carried columns.
    Without ``text_first`` the earliest record counts even if its line is null. ``key`` is ``STRETCH_KEY`` for lines in stretches.
    """
    fields = arrival_order(carry, text_first)
    picked = lines.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(*key, *[F.col(f"_first.{c}").alias(c) for c in ("arrived_at", *carry)])


def readable_lines(lines: DataFrame) -> DataFrame:
    """Records of files a reader would open: hidden and in-progress file names are skipped."""
    return lines.where(~skipped_file_name("file_name"))


def counted_lines(lines: DataFrame, carry: tuple[str, ...] = ("file_name", "line"), key: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """The lines every count is made of: readable files, one record per line key."""
    return first_arrivals(readable_lines(lines), carry, key=key)


def as_documents(lines: DataFrame, doc: str = "file_name") -> DataFrame:
    """Project counted lines to the ``(doc, text)`` corpus shape; a document is a base name."""
    return lines.select(F.col(doc).alias("doc"), F.col("line").alias("text"))
