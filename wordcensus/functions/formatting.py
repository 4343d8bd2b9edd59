"""Expressions that render counts as the report text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_list(counts: Column) -> Column:
    """Counts as decimal integers joined by a comma and a space: ``1, 3, 2``."""
    return F.array_join(counts.cast("array<string>"), ", ")


def ranked_pairs(word: str = "word", cnt: str = "cnt") -> Column:
    """Aggregate: the group's ``word,cnt`` items in rank order (count descending, then word).

    Each item is rendered per row before aggregating, and the sorted structs' item field is
    taken as an array, so no lambda runs per group.
    """
    item = F.concat(F.col(word), F.lit(","), F.col(cnt).cast("string"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col(cnt)).alias("neg"), F.col(word).alias("w"), item.alias("item"))))
    return ordered.getField("item")


def labelled_line(label: Column, items: Column) -> Column:
    """``label`` followed by each item, all separated by single spaces; just the label if none."""
    return F.array_join(F.concat(F.array(label), F.coalesce(items, F.array().cast("array<string>"))), " ")
