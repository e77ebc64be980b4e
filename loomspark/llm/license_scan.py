"""Licences of files: notices in the texts, and licence files that hold for everything below them.

Sentences and lines that mention a licence are compared with known notices by the cosine of sparse
TF-IDF vectors.  Related licences differ by a word or a version, so a notice only matches where these agree; one that
names no known licence makes its file's licence unknown.  A file without a notice of its own inherits the licence of
the nearest directory above it that has a licence file.  All steps are joins and aggregations of short rows: each distinct
passage is compared once, and each distinct directory is resolved once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Common licences by SPDX identifier, with the names that notices and licence files give them.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["The Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1",
                 "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3",
                 "GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3",
                 "GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
#: Sentences that licences without a named version are known by.
SENTENCES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
]
FORMS = ["{}", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
         "You can redistribute it and/or modify it under the terms of the {}."]
NOTICES = SENTENCES + [(licence, form.format(name)) for licence, names in NAMES.items() for name in names for form in FORMS]
NOTICES += [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]
#: Words that tell licences apart; so do short numbers.
TELLING = ("mit isc zlib unlicense boost apache bsd simplified new gnu gpl lgpl agpl lesser library affero mozilla mpl eclipse epl "
           "bsl cc cc0 creative sa nc nd sharealike noncommercial noderivatives").split()
UNKNOWN = "unknown"
CUE = "(?i)licen[cs]|redistribut|permission (?:is hereby|to use)|endorse or promote"
#: What puts a text under some licence, whichever it is.
GRANT = r"(?i)\b(?:licen[cs]ed|released|distributed|published|available) under\b.*\b(?:licen[cs]e|cc)\b|SPDX-License-Identifier:"
LICENCE_FILE = "(?i)^(?:licen[cs]e|copying)(?:[.].*)?$"
#: Longest line of a title.
TITLE_CHARS = 80
WORD = "[a-z0-9]+(?:[.][0-9]+)*"


def _passages(text: Column) -> Column:
    """Distinct lines, sentences and two-line titles that mention a licence."""
    lines = F.split(text, "\n")
    pairs = F.zip_with(lines, F.slice(lines, 2, F.size(lines)), lambda line, after: F.when(
        (F.length(line) <= TITLE_CHARS) & (F.length(after) <= TITLE_CHARS), F.concat(line, F.lit(" "), after)))
    parts = F.concat(lines, pairs, F.split(text, "\n|(?<=[.!?;])\\s+"), F.split(text, r"\n\s*\n|(?<=[.!?;:])\s+"))
    return F.array_distinct(F.filter(parts, lambda part: part.rlike(CUE)))


def _telling(passage: str) -> Column:
    """The words and version numbers of a passage that tell licences apart, in order."""
    words = F.regexp_extract_all(F.lower(passage), F.lit(WORD), F.lit(0))
    short = F.transform(words, lambda word: F.regexp_replace(word, "[.]0$", ""))
    return F.array_join(F.array_sort(F.array_distinct(F.filter(
        short, lambda word: word.isin(*TELLING) | word.rlike("^[0-9]{1,2}([.][0-9]+)?$")))), " ")


def match_notices(passages: DataFrame, least: float = 0.7) -> DataFrame:
    """Best notice of each ``passage`` with a cosine of ``least`` or more: ``passage``, ``licence``, ``score``.

    Words weigh by how rare they are among all distinct passages and notices.  Names and versions must agree.  A passage
    that grants a licence but matches no notice is unknown, with a score of 0.
    """
    spark = passages.sparkSession
    notices = spark.createDataFrame([(text, licence) for licence, text in NOTICES], "passage string, licence string")
    texts = passages.select("passage", F.lit(None).cast("string").alias("licence")).distinct().union(notices)
    terms = texts.select("*", F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(WORD), F.lit(0))).alias("word"))
    terms = terms.groupBy("passage", "licence", "word").agg(F.count("*").alias("times"))
    rarity = terms.groupBy("word").agg(F.count("*").alias("texts")).crossJoin(texts.agg(F.count("*").alias("total")))
    rarity = rarity.select("word", (F.log((F.col("total") + 1) / (F.col("texts") + 1)) + 1).alias("rarity"))
    weighed = terms.join(rarity, "word").withColumn("weight", F.col("times") * F.col("rarity"))
    lengths = weighed.groupBy("passage", "licence").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    ours = weighed.where("licence is null").select("passage", "word", "weight", _telling("passage").alias("telling"))
    known = weighed.where("licence is not null").select(
        F.col("passage").alias("notice"), "licence", "word", F.col("weight").alias("known_weight"),
        _telling("passage").alias("telling"))
    products = ours.join(known, ["word", "telling"]).groupBy("passage", "notice", "licence").agg(
        F.sum(F.col("weight") * F.col("known_weight")).alias("product"))
    our_lengths = lengths.where("licence is null").select("passage", "norm")
    known_lengths = lengths.where("licence is not null").select(F.col("passage").alias("notice"), F.col("norm").alias("known_norm"))
    scored = products.join(our_lengths, "passage").join(known_lengths, "notice").select(
        "passage", "licence", F.round(F.col("product") / F.col("norm") / F.col("known_norm"), 2).alias("score"))
    best = scored.where(F.col("score") >= least).groupBy("passage").agg(
        F.max(F.struct("score", "licence")).alias("best"))
    granted = passages.select("passage").distinct().where(F.col("passage").rlike(GRANT)).select(
        "passage", F.lit(UNKNOWN).alias("other"))
    return best.join(granted, "passage", "full").select(
        "passage", F.coalesce("best.licence", "other").alias("licence"), F.coalesce("best.score", F.lit(0.0)).alias("score"))


def scan_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The licence of every file, from its own text or the nearest licence file above it.

    Returns ``id_col``, ``path_col``, ``own_licence`` with ``own_score`` (null without a notice), ``licence``
    (own or inherited; null if neither) and ``inherited_from`` (a directory, null for own ones).  Of several
    notices the best match counts, then the alphabetically last.  A notice of no known licence gives ``unknown``.  A
    null text has no notice; a null path inherits nothing.  Repeated rows each come back.
    """
    source = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    found = source.where(F.col("text").rlike(CUE)).select("id", "path", F.explode(_passages(F.col("text"))).alias("passage"))
    own = found.join(match_notices(found.select("passage")), "passage").groupBy("id", "path").agg(
        F.max(F.struct("score", "licence")).alias("own"))

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    licence_files = own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)).groupBy(
        folder.alias("above")).agg(F.max("own").getField("licence").alias("inherited"))
    folders = source.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))).alias("above"))
    nearest = above.join(licence_files, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above"), "above", "inherited")).alias("near"))
    rows = source.select("id", "path", folder.alias("folder"))
    resolved = rows.join(nearest, "folder", "left").alias("r").join(
        own.alias("o"), F.col("r.id").eqNullSafe(F.col("o.id")) & F.col("r.path").eqNullSafe(F.col("o.path")), "left")
    return resolved.select(
        F.col("r.id").alias(id_col), F.col("r.path").alias(path_col), F.col("own.licence").alias("own_licence"),
        F.col("own.score").alias("own_score"), F.coalesce("own.licence", "near.inherited").alias("licence"),
        F.when(F.col("own").isNull(), F.col("near.above")).alias("inherited_from"))
