"""Reading the input tables of a tables folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a tokenizing scan at least one split per core of the cluster.

    Large inputs already arrive in many file splits and are left as they are; a table stored
    as a few large row groups would otherwise be tokenized by a few tasks, so it is dealt out
    round-robin first. Only the split count of the planned scan is inspected, no data is read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
