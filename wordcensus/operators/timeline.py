"""The corpus at many past dates: when each version of a file was in force.

A file's text at a date is that of its newest version among the changes recorded until then. The
changes of a file therefore cut its history into intervals, each with one text. Words are counted
once for each text that ever was in force; a month's state is the set of intervals that span it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcensus.operators.changes import change_counts, line_file_counts
from wordcensus.operators.counting import rank_within
from wordcensus.vocabulary import COMMON_WORDS


def month_number(time: str) -> Column:
    """Months since January of year 0, by UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(time)) / F.lit(86_400_000_000)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def versions_in_force(changes: DataFrame) -> DataFrame:
    """``(file_id, change_id, change_type, since, until)``: from and up to which month each change decided its file.

    A month is decided by the greatest version, then change id, recorded before its end. ``until`` is null for
    the change in force at the end. Changes that never decided the end of a month have no row. A
    file has at most one row a month, however many changes it has.
    """
    monthly = changes.groupBy("file_id", month_number("changed_at").alias("since")).agg(
        F.max(F.struct("version", "change_id", "change_type")).alias("newest"))
    history = Window.partitionBy("file_id").orderBy("since")
    running = monthly.withColumn("deciding", F.max("newest").over(history.rowsBetween(Window.unboundedPreceding, 0)))
    started = running.withColumn("before", F.lag("deciding").over(history)).where("before IS NULL OR before <> deciding")
    return started.withColumn("until", F.lead("since").over(history)).select(
        "file_id", "deciding.change_id", "deciding.change_type", "since", "until")


def monthly_maxima(lines: DataFrame, changes: DataFrame, vocabulary=COMMON_WORDS) -> DataFrame:
    """Each month's largest count of every word in one file: ``(month, word, cnt, n_files, rank)``.

    ``lines`` hold the files as they were before any change. There are rows for each month with a
    change. Counts are first gathered by word and interval, of which there are at most months squared for each
    word, and only these few rows are spread over the months.
    """
    months = changes.select(month_number("changed_at").alias("at")).distinct()
    bounds = months.agg(F.min("at").alias("first"), (F.max("at") + 1).alias("end"))
    force = versions_in_force(changes)
    changed = change_counts(changes, vocabulary).join(force.where("change_type <> 'delete'"), "change_id").select("word", "cnt", "since", "until")
    replaced = force.groupBy("file_id").agg(F.min("since").alias("until"))
    untouched = line_file_counts(lines, vocabulary).join(replaced, "file_id", "left").select("word", "cnt", F.lit(None).cast("int").alias("since"), "until")
    spans = changed.unionByName(untouched).groupBy("word", "since", "until").agg(F.max("cnt").alias("cnt"), F.count(F.lit(1)).alias("files"))
    each = spans.crossJoin(F.broadcast(bounds)).withColumn("since", F.coalesce("since", "first")).withColumn("until", F.coalesce("until", "end")).where(
        "since < until").select("word", "cnt", "files", F.explode(F.sequence("since", F.col("until") - 1)).alias("at"))
    states = each.join(F.broadcast(months), "at", "left_semi").groupBy("at", "word").agg(
        F.max("cnt").cast("bigint").alias("cnt"), F.sum("files").cast("bigint").alias("n_files"))
    month = F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    return rank_within(states.select(month.alias("month"), "word", "cnt", "n_files"), "month")
