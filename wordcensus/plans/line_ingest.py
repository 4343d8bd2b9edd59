"""Ingest raw line records into a clean line table, with a quarantine of rejected records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.functions.text import skipped_file_name
from wordcensus.operators.lines import first_arrivals
from wordcensus.plans.sql_prelude import SKIPPED_NAME_SQL
from wordcensus.plans.tables import read_table
from wordcensus.session import fresh_folder

CLEAN_COLUMNS = ("file_id", "byte_offset", "path", "file_name", "line", "arrived_at")


def rejection_reason() -> F.Column:
    """Why a record is quarantined: a skipped file name, else an undecodable (null) line."""
    return F.when(skipped_file_name("file_name"), "skipped_name").when(F.col("line").isNull(), "undecodable")


def clean_lines(records: DataFrame) -> DataFrame:
    """Valid records, one per line key: the earliest arrival, ties broken by line text."""
    valid = records.where(rejection_reason().isNull())
    once = first_arrivals(valid, carry=("line", "file_name", "path"))
    return once.select(*CLEAN_COLUMNS)


def quarantined(records: DataFrame) -> DataFrame:
    """Rejected records as received, with their ``reason``."""
    return records.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def ingest_lines(records: DataFrame, folder: str) -> DataFrame:
    """Write the clean table and the quarantine under ``folder``; returns the clean table.

    Each run writes both to a folder of its own and then adds itself to the list of finished runs, which
    readers go by. A run that fails leaves the tables of the one before in force.
    """
    spark, run = records.sparkSession, uuid.uuid4().hex
    quarantined(records).write.parquet(f"{folder}/{run}/quarantine")
    clean_lines(records).write.parquet(f"{folder}/{run}/clean")
    spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished")).write.mode("append").parquet(f"{folder}/finished")
    return ingested(spark, folder, "clean")


def ingested(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table ``clean`` or ``quarantine`` of the last finished run."""
    last = spark.read.parquet(f"{folder}/finished").agg(F.max_by("run", "finished")).first()[0]
    return spark.read.parquet(f"{folder}/{last}/{table}")


def validated_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The clean line table of the ingested records, written and read back."""
    return ingest_lines(read_table(spark, root, "file_lines"), fresh_folder(spark, "line-ingest"))


VALIDATED_LINE_INGEST_SQL = f"""
SELECT file_id, byte_offset, path, file_name, line, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, byte_offset ORDER BY arrived_at, line, file_name, path) AS rn
  FROM file_lines WHERE NOT {SKIPPED_NAME_SQL} AND line IS NOT NULL) WHERE rn = 1
"""
