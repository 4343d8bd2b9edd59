"""Vocabularies: the default keep-list of common English words and lists read from a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The default vocabulary: 100 common English words, in their customary frequency order.
# Only tokens equal to one of these words are counted; every other token is dropped.
COMMON_WORDS: tuple[str, ...] = tuple(
    """
    the be to of and a in that have i it for not on with he as you do at
    this but his by from they we say her she or an will my one all would there their what
    so up out if about who get which go me when make can like time no just him know take
    people into year your good some could them see other than then now look only come its over think also
    back after use two how our work first well way even new want because any these give day most us
    """.split()
)

# Largest word list accepted as a broadcast vocabulary. Word lists are curated keep-lists;
# anything larger is joined without a broadcast hint.
MAX_BROADCAST_WORDS = 100_000


def word_list(word_lists: DataFrame, list_id: int) -> DataFrame:
    """The distinct, non-null entries of one list of a word-list table, used exactly as given.

    Entries are not trimmed or lower-cased: an entry that can never equal a token (upper case,
    spaces, an empty string, non-ASCII letters) simply matches nothing.
    """
    return (
        word_lists.where((F.col("list_id") == F.lit(list_id)) & F.col("word").isNotNull())
        .select("word")
        .distinct()
    )


def all_word_lists(word_lists: DataFrame) -> DataFrame:
    """Every (list_id, word) entry of a word-list table, nulls dropped and repeats removed."""
    return word_lists.where(F.col("word").isNotNull()).select("list_id", "word").distinct()
