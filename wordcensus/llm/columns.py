"""Working with tables of unknown columns, and literal tables of model data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first ``wanted_2``, ``wanted_3``, … that no column of ``df`` bears.

    Column names are compared without case, as Spark resolves them.
    """
    taken = {c.lower() for c in df.columns}
    name, n = wanted, 1
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name


def text_or_empty(column: str):
    """The text column as a string, null read as the empty text."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))
