"""URL filter: host and path rules first, then a weighted vocabulary.

A URL that no rule covers is judged by its words. An Aho-Corasick automaton finds all terms in
one pass; a term counts only if no letter or digit touches it, so ``sussex`` holds no ``sex``.
A single strict term rejects the URL, soft terms only when several different ones occur.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote_to_bytes

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.llm.columns import free_name
from wordcensus.plans.tables import read_table

#: One of these rejects a URL.
STRICT_TERMS = (
    "adult", "porn", "porno", "xxx", "xvideos", "hentai", "camgirls", "escorts", "casino", "viagra", "cialis", "warez", "spam",
)
#: So many different ones of these reject a URL.
SOFT_TERMS = (
    "sex", "sexy", "nude", "naked", "erotic", "fetish", "dating", "poker", "bet", "bets", "betting", "jackpot", "slots", "win",
    "pills", "pharmacy", "payday", "loans", "torrent", "crack", "keygen", "free", "cheap", "ads", "track", "tracker", "clicks",
)
SOFT_LIMIT = 2

#: ``(host, path, verdict)``: a rule covers its host and all hosts below it, and the paths that start with its path.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for a null."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rejected_by_words(urls: Column, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
                      soft_limit: int = SOFT_LIMIT) -> Column:
    """Whether the vocabulary rejects a URL. Case and percent-encoding make no difference."""

    @F.pandas_udf("boolean")
    def judge(column: pd.Series) -> pd.Series:
        automaton = ahocorasick.Automaton()
        for term in (*soft, *strict):
            automaton.add_word(term, (term, term in strict))
        automaton.make_automaton()

        def bad(url: str) -> bool:
            text, seen = unquote_to_bytes(url).decode("utf-8", "replace").lower(), set()
            for last, (term, is_strict) in automaton.iter(text):
                if text[last + 1:last + 2].isalnum() or (last >= len(term) and text[last - len(term)].isalnum()):
                    continue
                seen.add(term)
                if is_strict or len(seen) >= soft_limit:
                    return True
            return False

        return pd.Series([url is not None and bad(url) for url in column], dtype=bool)

    return judge(F.coalesce(urls.cast("string"), F.lit("")))


def judge_urls(pages: DataFrame, url_col: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES, **vocabulary: object) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none covers the URL) and ``verdict``, ``allow`` or ``block``.

    Of several rules that cover a URL the longest decides. A null URL or one without ``://``
    has an empty host and path. Names that are taken get a number.
    """
    host_name, path_name, rule_name, verdict_name = (free_name(pages, c) for c in ("host", "path", "rule", "verdict"))
    host, path = host_and_path(F.col(f"`{url_col}`"))
    judged = pages.withColumns({host_name: host, path_name: path})
    host, path = F.col(host_name), F.col(path_name)
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for h, p, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        covered = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        rule, ruled = F.when(covered, h + p).otherwise(rule), F.when(covered, verdict).otherwise(ruled)
    by_words = F.when(rejected_by_words(F.col(f"`{url_col}`"), **vocabulary), "block").otherwise("allow")
    return judged.withColumns({rule_name: rule, verdict_name: F.coalesce(ruled, by_words)})


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url")).drop("url")
