"""wordcensus: word-frequency analytics over large text collections on Spark.

Reads folders of text files or any table with a text column, tokenizes the text, keeps the
words of a vocabulary (by default 100 common English words) and produces per-document counts,
count lists, ranked word distributions and each word's highest count in any one document, as
DataFrames or as ordered text reports.
"""

from wordcensus.vocabulary import COMMON_WORDS

__all__ = ["COMMON_WORDS"]
