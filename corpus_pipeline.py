"""The corpus pipeline: from raw documents to a clean, mixed training set.

Each stage takes ``(spark, docs, tables_folder)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All stages but the last return the columns of the
documents; the last returns a sampling rate for each document that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcensus.llm.decontamination import without_benchmark
from wordcensus.llm.disclosure import sanitised
from wordcensus.llm.mixing import LANGUAGE_MIX, mixed
from wordcensus.llm.quality import graded_documents
from wordcensus.llm.simhash import first_of_each_group
from wordcensus.plans.tables import read_table
from wordcensus.session import fresh_folder


def keep_sound(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return graded_documents(spark, docs, root).where("accepted").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(spark, docs, root)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data, and words that give it away, in the texts."""
    return sanitised(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Rate the documents so that the languages meet their target shares."""
    return mixed(docs, LANGUAGE_MIX, "lang")


STAGES = [
    ("quality", keep_sound),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; the steps' results stay in the session's checkpoint folder."""
    docs, folder = read_table(spark, root, "documents"), fresh_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
