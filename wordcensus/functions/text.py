"""Column expressions for normalising and tokenizing text.

A token is a maximal run of ``a-z`` and ``0-9`` in the text after Unicode lower-casing (root
locale): apostrophes, hyphens, underscores, markup, tabs and non-ASCII letters all separate
tokens, and lower-casing comes first, so the Kelvin sign U+212A yields ``k`` while U+0130
yields ``i`` followed by a combining dot, which then separates. Every expression here is a
built-in Spark function, so it runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = "[a-z0-9]+"
NON_TOKEN_CHAR = "[^a-z0-9 ]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(text: str | Column) -> Column:
    """Lower-case, then replace every character outside a-z, 0-9 and space by one space.

    Nothing is trimmed or collapsed, so the length in code points is kept except where
    lower-casing itself changes it. A null text stays null.
    """
    return F.regexp_replace(F.lower(_col(text)), NON_TOKEN_CHAR, " ")


def tokens(text: str | Column) -> Column:
    """The array of tokens of a text, left to right, repeats kept. Null text gives null."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def skipped_file_name(name: str | Column) -> Column:
    """True for names a file reader skips: hidden (``_`` or ``.`` prefix) or still being copied."""
    n = _col(name)
    return n.startswith("_") | n.startswith(".") | n.endswith("._COPYING_")
