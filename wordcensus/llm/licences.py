"""Licence scan: which licence each file is under, by its own notice or its folder's licence file.

Every sentence of a file that holds a telling word of the licence templates is compared with them by
TF-IDF cosine. A file without a notice of its own inherits from the nearest folder above it
that has a licence file. All of it is column expressions and joins on folder names; texts are
never shuffled.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcensus.llm.columns import text_or_empty
from wordcensus.session import cut_lineage

MIN_COSINE = 0.6
#: Typical wordings of licence notices and the first sentences of licence texts, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "Licensed under the GNU Lesser General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND", "Licensed under CC BY-ND 4.0."),
    ("AGPL", "This program is licensed under the GNU Affero General Public License"),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Zlib", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software"),
    ("proprietary", "Copyright. All rights reserved."),
)
#: Words too common to tell a licence.
STOP_WORDS = (
    "a", "all", "an", "and", "any", "are", "as", "at", "can", "except", "following", "for", "form", "forms", "free", "general", "in", "is",
    "it", "may", "not", "of", "on", "or", "person", "terms", "that", "the", "this", "to", "under", "use", "version", "with", "without", "work", "you",
)
#: Weight of words that no template has: as if one file in a hundred had them.
OTHER_WEIGHT = 4.6
LICENCE_FILE = r"(?i)^(un)?licen[cs]e|^copying"
#: Notice files may state a licence, but often hold only credits.
NOTICE_FILE = r"(?i)^notice"
UNKNOWN = "unknown"


def _words(text: Column) -> Column:
    """Distinct words of letters, without stop words."""
    return F.array_except(F.split(F.lower(text), "[^a-z]+"), F.array(*map(F.lit, ("", *STOP_WORDS))))


def telling_words(terms: dict[str, list[tuple[str, ...]]], weights: dict[str, float], min_cosine: float) -> str:
    """A pattern for the words of which a sentence needs one to come near a template.

    From each template the commonest words are left out, as long as they alone can't reach ``min_cosine``.
    """
    telling = set()
    for words in (w for options in terms.values() for w in options):
        left = min_cosine**2 * sum(weights[w] ** 2 for w in words)
        for word in sorted(words, key=lambda w: (weights[w], w)):
            left -= weights[word] ** 2
            if left <= 0:
                telling.add(word)
    return r"(?i)\b(?:" + "|".join(sorted(telling)) + r")\b"


def licence_notices(text: Column, terms: dict[str, list[tuple[str, ...]]], weights: dict[str, float], telling: str) -> Column:
    """The best match of the text as ``(cosine, licence)``, null if no sentence has a telling word."""
    known = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    sets = F.array(*(F.struct(F.lit(licence).alias("licence"), F.array(*map(F.lit, words)).alias("words")) for licence, options in terms.items() for words in options))

    def length(words: Column) -> Column:
        return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.pow(F.coalesce(F.try_element_at(known, w), F.lit(OTHER_WEIGHT)), 2))

    def closest(sentence: Column) -> Column:
        words = _words(sentence)
        return F.array_max(F.transform(sets, lambda s: F.struct(
            F.try_divide(length(F.array_intersect(words, s.words)), F.sqrt(length(words) * length(s.words))).alias("cosine"), s.licence.alias("licence"))))

    sentences = F.filter(F.split(text, r"\n|(?<=[.!?;])\s+"), lambda s: s.rlike(telling))
    return F.array_max(F.transform(sentences, closest))


def scan_licences(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text",
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row ``(id_col, path_col, licence, basis, cosine, licence_folder)`` per file.

    ``basis`` is ``own`` for a notice in the file, ``inherited`` from ``licence_folder``, or ``none``.
    The nearest licence file decides, and if it matches no template, it and the files below it have the licence ``unknown``
    rather than that of a folder further up. A null text counts as empty, and an empty licence file decides nothing; a file with a null path can't inherit. If a folder has several
    licence files the best match counts, ties by name. Repeated rows get equal results.
    """
    spark, text = files.sparkSession, text_or_empty(text_col)
    listed = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "n int, licence string, text string")
    terms: dict[str, list[tuple[str, ...]]] = {}
    for row in listed.select("n", "licence", _words(F.col("text")).alias("words")).orderBy("n").collect():
        terms.setdefault(row.licence, []).append(tuple(row.words))
    vocabulary = {w: 0.0 for options in terms.values() for words in options for w in words}

    # One row for each word of the templates at most.
    found = files.select(F.explode(F.array_intersect(_words(text), F.array(*map(F.lit, vocabulary)))).alias("w")).groupBy("w").count()
    frequency, total = dict(found.collect()), files.count()
    weights = {w: float(log(1 + total / max(frequency.get(w, 0), 1))) for w in vocabulary}

    telling = telling_words(terms, weights, min_cosine)
    notice = F.when(text.rlike(telling), licence_notices(text, terms, weights, telling))
    path = F.col(f"`{path_col}`").cast("string")
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    unknown = F.when(name.rlike(LICENCE_FILE) & (F.trim(text) != ""), F.struct(F.lit(None).cast("double").alias("cosine"), F.lit(UNKNOWN).alias("licence")))
    own = cut_lineage(files.select(F.col(id_col).alias("id"), path.alias("path"), notice.alias("n"), unknown.alias("unknown")).select(
        "id", "path", F.when(F.col("n.cosine") >= min_cosine, F.col("n")).otherwise(F.col("unknown")).alias("n"),
        F.regexp_extract(F.coalesce("path", F.lit("")), r"^(.*)/[^/]*$", 1).alias("folder")))

    licensed = own.where(F.col("n").isNotNull() & F.regexp_extract("path", r"([^/]*)$", 1).rlike(f"{LICENCE_FILE}|{NOTICE_FILE}"))
    by_folder = licensed.groupBy(F.col("folder").alias("above")).agg(F.max("n").alias("given"))
    parts = F.split("folder", "/")
    ancestors = own.where("path IS NOT NULL").select("folder").distinct().select(
        "folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(parts, 1, i), "/").alias("above")))).alias("a")
    ).select("folder", "a.*")
    nearest = cut_lineage(ancestors.join(by_folder, "above").groupBy("folder").agg(F.max_by(F.struct("given", "above"), "depth").alias("from")).select("folder", "from.*"))
    inherits = F.col("path").isNotNull() & F.col("given").isNotNull()
    return own.join(nearest, "folder", "left").select(
        F.col("id").alias(id_col), F.col("path").alias(path_col),
        F.when(F.col("n").isNotNull(), F.col("n.licence")).when(inherits, F.col("given.licence")).alias("licence"),
        F.when(F.col("n").isNotNull(), "own").when(inherits, "inherited").otherwise("none").alias("basis"),
        F.when(F.col("n").isNotNull(), F.col("n.cosine")).when(inherits, F.col("given.cosine")).alias("cosine"),
        F.when(F.col("n").isNull() & inherits, F.col("above")).alias("licence_folder"),
    )
