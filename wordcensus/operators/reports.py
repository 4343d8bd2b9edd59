"""Report lines: the count-list report, the ranked distribution report and their order.

A report is a DataFrame ``(section INT, doc STRING, line STRING)``: section 0 holds one line per
document, section 1 the single ``Total`` line. Ordering is by section, then document name as a
case-sensitive string in UTF-8 byte order, so ``Z`` < ``f10`` < ``f2`` and a document named
``Total`` still sorts among the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcensus.functions.formatting import count_list, labelled_line, ranked_pairs
from wordcensus.operators.counting import bag_of_words, term_max_counts
from wordcensus.session import cut_lineage

REPORT_ORDER = ("section", "doc")
TOTAL_LABEL = "Total"


def format_count_lines(bags: DataFrame, key: str = "doc") -> DataFrame:
    """``<doc> <c1>, <c2>, …``: the counts of a bag in ascending word order; words are not printed."""
    return bags.select(
        F.col(key).alias("doc"),
        F.concat(F.col(key), F.lit(" "), count_list(F.col("counts"))).alias("line"),
    )


def format_ranked_lines(counts: DataFrame, key: str = "doc") -> DataFrame:
    """``<doc> <w1>,<c1> <w2>,<c2> …`` ordered by count descending, then word."""
    return counts.groupBy(key).agg(ranked_pairs().alias("_items")).select(
        F.col(key).alias("doc"), labelled_line(F.col(key), F.col("_items")).alias("line")
    )


def total_line(maxima: DataFrame) -> DataFrame:
    """Exactly one row, even on empty input: ``Total`` then ``word,max`` pairs in rank order.

    ``maxima`` has one row per vocabulary word, so the single group is bounded by the vocabulary.
    """
    return maxima.agg(ranked_pairs().alias("_items")).select(
        F.lit(1).alias("section"),
        F.lit(TOTAL_LABEL).alias("doc"),
        labelled_line(F.lit(TOTAL_LABEL), F.col("_items")).alias("line"),
    )


def append_total(report: DataFrame, maxima: DataFrame) -> DataFrame:
    """Add the ``Total`` line after the document lines of a section-0 report."""
    return report.unionByName(total_line(maxima))


def count_list_report(counts: DataFrame, key: str = "doc") -> DataFrame:
    """Job 1's report rows: one count-list line per document with a kept word."""
    return format_count_lines(bag_of_words(counts, key), key).select(F.lit(0).alias("section"), "doc", "line")


def distribution_report(counts: DataFrame, key: str = "doc") -> DataFrame:
    """Job 2's report rows: ranked lines per document, then the ``Total`` line of maxima."""
    docs = format_ranked_lines(counts, key).select(F.lit(0).alias("section"), "doc", "line")
    maxima = term_max_counts(counts.withColumnRenamed(key, "doc") if key != "doc" else counts)
    return append_total(docs, maxima)


def distribution_reports(counts: DataFrame, groups: DataFrame, by: str = "folder") -> DataFrame:
    """A job-2 report for each row of ``groups(by)``: ``(by, section, doc, line)``.

    ``counts`` are ``(by, doc, word, cnt)``. Each report has its own documents and its own ``Total`` line of
    maxima, which is there even if nothing was counted.
    """
    docs = counts.groupBy(by, "doc").agg(ranked_pairs().alias("_items")).select(
        by, F.lit(0).alias("section"), "doc", labelled_line(F.col("doc"), F.col("_items")).alias("line"))
    maxima = counts.groupBy(by, "word").agg(F.max("cnt").alias("cnt")).groupBy(by).agg(ranked_pairs().alias("_items"))
    totals = groups.select(by).distinct().join(maxima, by, "left").select(
        by, F.lit(1).alias("section"), F.lit(TOTAL_LABEL).alias("doc"), labelled_line(F.lit(TOTAL_LABEL), F.col("_items")).alias("line"))
    return docs.unionByName(totals)


def number_rows(df: DataFrame, order: tuple[str, ...] = REPORT_ORDER, name: str = "line_no") -> DataFrame:
    """Add a 1-based BIGINT position in ``order`` without funnelling rows through one task.

    The rows are range-partitioned and sorted on ``order``, then materialised in the shared
    checkpoint folder so partition boundaries are fixed. Each partition's row count gives its
    starting offset (a table with one row per partition, so it is broadcast), and a row's
    position is that offset plus its index within the partition.
    """
    ordered = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def sort_report(report: DataFrame) -> DataFrame:
    """The report in output order, numbered: ``line_no`` then the report columns."""
    numbered = number_rows(report)
    return numbered.select("line_no", *[c for c in report.columns])
