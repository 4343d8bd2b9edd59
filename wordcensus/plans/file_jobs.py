"""The two jobs end to end over folders of text files, and reading their reports back.

``bag_of_words_job`` and ``term_distribution_job`` take input folders and a new output folder,
like the command-line jobs they replace: read every file of each folder as lines, tag each
line with the file's base name, count the default words per base name and write exactly one
ordered plain-text report, failing if the output folder already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.operators.counting import filter_vocabulary, term_counts, tokenize
from wordcensus.operators.reports import count_list_report, distribution_report
from wordcensus.plans.line_reports import TERM_DISTRIBUTION_LINES_SQL, document_counts
from wordcensus.session import fresh_folder
from wordcensus.sources.files import read_report, read_text_files, write_report
from wordcensus.vocabulary import COMMON_WORDS


def write_bag_of_words(corpus: DataFrame, output: str, vocabulary=COMMON_WORDS) -> DataFrame:
    """Job 1 for any ``(doc, text)`` corpus: write its report to the new folder ``output``; read it back."""
    counts = term_counts(filter_vocabulary(tokenize(corpus), vocabulary))
    write_report(count_list_report(counts), output, single_file=True)
    return read_report(corpus.sparkSession, output)


def write_term_distribution(corpus: DataFrame, output: str, vocabulary=COMMON_WORDS) -> DataFrame:
    """Job 2 for any ``(doc, text)`` corpus: write its report to the new folder ``output``; read it back."""
    counts = term_counts(filter_vocabulary(tokenize(corpus), vocabulary))
    write_report(distribution_report(counts), output, single_file=True)
    return read_report(corpus.sparkSession, output)


def bag_of_words_job(spark: SparkSession, inputs: Sequence[str], output: str, vocabulary=COMMON_WORDS) -> DataFrame:
    """Job 1: one count-list line per base name, ordered by name, in one text file."""
    return write_bag_of_words(read_text_files(spark, inputs), output, vocabulary)


def term_distribution_job(spark: SparkSession, inputs: Sequence[str], output: str, vocabulary=COMMON_WORDS) -> DataFrame:
    """Job 2: ranked ``word,count`` lines per base name, then the ``Total`` line, in one file."""
    return write_term_distribution(read_text_files(spark, inputs), output, vocabulary)


def lines_per_base_name(files: DataFrame) -> DataFrame:
    """Lines read per base name and how many files of that name had lines."""
    return files.groupBy("doc").agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("path").alias("n_files"))


def report_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write job 2's report of the line table as ordered text files in a new folder; read it back."""
    output = fresh_folder(spark, "distribution-report")
    write_report(distribution_report(document_counts(spark, root)), output)
    return read_report(spark, output)


REPORT_SINK_SQL = "SELECT line_no, line FROM (" + TERM_DISTRIBUTION_LINES_SQL + ")"


# A report line: a label, then the longest trailing run of " word,count" items.
# A label may hold any character a file name can, Unicode line separators included.
REPORT_LINE_PATTERN = r"(?s)^(.*?)((?: [a-z0-9]+,[0-9]+)*)\z"


def parse_distribution_report(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows ``(section, doc, word, cnt, rank)`` of a job-2 report, and rejected lines.

    ``lines`` is ``(line_no, line)``. The last line is the ``Total`` line (section 1). A line
    with no label (empty, or starting with a space) is rejected. Lines without pairs give no
    rows.
    """
    last = lines.agg(F.max("line_no").alias("_last"))
    parts = lines.select(
        "line_no",
        "line",
        F.regexp_extract("line", REPORT_LINE_PATTERN, 1).alias("label"),
        F.regexp_extract("line", REPORT_LINE_PATTERN, 2).alias("pairs"),
    )
    rejected = parts.where(F.col("label") == "").select("line_no", "line")
    good = parts.where(F.col("label") != "").crossJoin(F.broadcast(last))
    items = F.split(F.ltrim(F.col("pairs")), " ")
    exploded = good.where(F.col("pairs") != "").select(
        F.when(F.col("line_no") == F.col("_last"), 1).otherwise(0).alias("section"),
        F.col("label").alias("doc"),
        F.posexplode(items).alias("pos", "item"),
    )
    rows = exploded.select(
        "section",
        "doc",
        F.substring_index("item", ",", 1).alias("word"),
        F.substring_index("item", ",", -1).cast("bigint").alias("cnt"),
        (F.col("pos") + 1).cast("bigint").alias("rank"),
    )
    return rows, rejected


def parse_report_file(spark: SparkSession, path: str) -> DataFrame:
    """Parse a written job-2 report; raise if any line does not parse."""
    rows, rejected = parse_distribution_report(read_report(spark, path))
    bad = rejected.limit(5).collect()
    if bad:
        raise ValueError(f"report lines that do not parse: {[r.line for r in bad]}")
    return rows
