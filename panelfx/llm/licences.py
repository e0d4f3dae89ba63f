"""Licence scan: documents compared with licence notices and full licence texts.

A passage and a notice are compared by the Dice coefficient of their sets of word bigrams.
Passages are a document's lines, the whole document and every run of as many words as the notice
has, across line breaks.  The coefficient can only reach the threshold if a passage has a
certain share of the notice's bigrams, so it has one of any few that are more than the rest:
documents without one of these marks are never compared.
"""

from __future__ import annotations

import math
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfx.llm.staging import staged

#: Short notices by SPDX identifier, as projects put them into files.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    ],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "BSD": [
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

#: Files in ``licence_texts`` with the full texts.
FULL_TEXTS = {"Apache-2.0": ["Apache-2.0"], "MIT": ["MIT"], "GPL-2.0": ["GPL-2.0"], "GPL-3.0": ["GPL-3.0"], "BSD": ["BSD-2-Clause", "BSD-3-Clause"], "MPL-2.0": ["MPL-2.0"]}


def all_notices() -> dict[str, list[str]]:
    """The short notices and the full texts of all licences."""
    folder = resources.files(__package__) / "licence_texts"
    return {k: NOTICES[k] + [(folder / f"{name}.txt").read_text(encoding="utf-8") for name in FULL_TEXTS.get(k, [])] for k in NOTICES}


def words_of(text: str) -> list[str]:
    """The normal form of a text: lower-case runs of letters and digits."""
    return re.findall(r"[^\W_]+", text.lower())


def notice_rows(notices: dict[str, list[str]], least: float) -> list[dict]:
    """Each notice with its bigrams, the number of them that a match has at least, and the notices of
    other licences that are so alike that their own text can match this one too."""
    rows = []
    for licence, texts in notices.items():
        for text in texts:
            words = words_of(text)
            found = {f"{a} {b}" for a, b in zip(words, words[1:])}
            need = math.ceil(len(found) * least / (2 - least) - 1e-9)
            rows.append({"notice": len(rows), "licence": licence, "matched": text, "words": len(words), "bigrams": sorted(found), "n": len(found), "need": need})
    for a in rows:
        a["alike"] = [b["notice"] for b in rows if b["licence"] != a["licence"] and len({*a["bigrams"]} & {*b["bigrams"]}) >= a["need"]]
    return rows


def marks(rows: list[dict]) -> list[str]:
    """Bigrams of which every match has one: of each notice one more than a match can lack, the longest, as these are rare."""
    return sorted({b for r in rows for b in sorted(r["bigrams"], key=lambda b: (-len(b), b))[: r["n"] - r["need"] + 1]})


def word_list(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def bigrams(text: Column) -> Column:
    """The word bigrams of a text in their order, as an array."""
    words = word_list(text)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda p: p.isNotNull())


def like_units(texts: DataFrame, table: DataFrame, least: float) -> DataFrame:
    """Lines and whole texts that are like a notice: key, notice, dice, start, stop (in words)."""
    lines = texts.select("key", F.posexplode(F.split("text", "\n")).alias("line", "unit")).withColumn("length", F.size(word_list(F.col("unit"))))
    before = Window.partitionBy("key").orderBy("line")
    lines = lines.select("key", "unit", (F.sum("length").over(before) - F.col("length")).alias("start"), "length")
    whole = texts.select("key", F.col("text").alias("unit"), F.lit(0).cast("long").alias("start"), F.size(word_list(F.col("text"))).alias("length"))
    units = lines.unionByName(whole).withColumn("found", F.array_distinct(bigrams(F.col("unit")))).withColumn("size", F.size("found"))
    # The table of notices is as long as this module makes it, whatever the documents.
    both = units.join(F.broadcast(table), (F.col("size") >= F.col("need")) & (F.col("size") * least <= F.col("n") * (2 - least) + 1e-6))
    both = both.withColumn("dice", 2 * F.size(F.array_intersect("found", "bigrams")) / (F.col("size") + F.col("n")))
    return both.where(F.col("dice") >= least).select("key", "notice", "dice", "start", (F.col("start") + F.col("length")).alias("stop"))


def like_windows(texts: DataFrame, table: DataFrame, least: float) -> DataFrame:
    """Runs of as many words as a notice has that are like it: key, notice, dice, start, stop (in words).

    A bigram counts once in a run.  So it counts for the runs that hold it and start after the place where
    it stood before; sums over the borders of these ranges give every run's number of bigrams.
    """
    places = texts.select("key", F.posexplode(bigrams(F.col("text"))).alias("at", "pair"))
    terms = F.broadcast(table.select("notice", "need", F.explode("bigrams").alias("pair")))
    likely = places.join(terms, "pair").groupBy("key", "notice", "need").agg(F.count_distinct("pair").alias("common")).where("common >= need").select("key", "notice")
    before = F.lag("at", 1, -1).over(Window.partitionBy("key", "pair").orderBy("at"))
    runs = places.withColumn("before", before).join(likely, "key").join(F.broadcast(table.select("notice", "words")), "notice")
    runs = runs.join(terms.select("notice", "pair", F.lit(1).alias("hit")), ["notice", "pair"], "left").withColumn("hit", F.coalesce("hit", F.lit(0)))
    first = F.greatest(F.col("before") + 1, F.col("at") - F.col("words") + 2, F.lit(0))
    border = F.explode(F.array(F.struct(first.alias("start"), F.lit(1).alias("step")), F.struct((F.col("at") + 1).alias("start"), F.lit(-1).alias("step"))))
    steps = runs.select("key", "notice", "hit", "at", border.alias("b")).groupBy("key", "notice", "b.start").agg(
        F.sum("b.step").alias("size"), F.sum(F.col("b.step") * F.col("hit")).alias("common"), F.max("at").alias("at"))
    each = Window.partitionBy("key", "notice")
    so_far = each.orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = steps.select("key", "notice", "start", F.sum("size").over(so_far).alias("size"), F.sum("common").over(so_far).alias("common"), F.max("at").over(each).alias("last"))
    sums = sums.join(F.broadcast(table.select("notice", "n", "words")), "notice").where(F.col("start") <= F.greatest(F.col("last") - F.col("words") + 2, F.lit(0)))
    dice = sums.withColumn("dice", 2 * F.col("common") / (F.col("size") + F.col("n"))).where(F.col("dice") >= least)
    return dice.select("key", "notice", "dice", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("words")).cast("long").alias("stop"))


#: Goes through a text's matches, best first, and leaves out those that overlap a better one of the same or a like notice.
BEST = """aggregate(matches, slice(matches, 1, 0), (kept, m) -> if(exists(kept, k -> k.start < m.stop and m.start < k.stop
    and (k.notice = m.notice or array_contains(m.alike, k.notice))), kept, array_append(kept, m)))"""


def find_licences(documents: DataFrame, least: float = 0.8, notices: dict[str, list[str]] | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All licences whose notice or full text is like a passage of a document.

    Returns one row per document and licence: doc_id, licence, dice, matched (the most like notice); a
    document without any has one row with nulls.  Where notices of several licences are like the same
    passage, the most like one counts, of equally like ones the last in the order of
    identifiers.  Null and empty texts match nothing; repeated identifiers share their rows; an
    empty table gives no rows; other columns are not read.
    """
    spark = documents.sparkSession
    rows = notice_rows(notices or all_notices(), least)
    table = spark.createDataFrame(rows, "notice int, licence string, matched string, words int, bigrams array<string>, n int, need int, alike array<int>")
    marked = F.exists(bigrams(F.col("text")), lambda p: p.isin(marks(rows)))
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where(marked)
    texts = staged(texts.withColumn("key", F.monotonically_increasing_id()), "marked_texts")
    like = like_units(texts, table, least).unionByName(like_windows(texts, table, least)).join(F.broadcast(table.select("notice", "licence", "alike")), "notice")
    matches = like.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("dice", "licence", "notice", "start", "stop", "alike")), asc=False).alias("matches"))
    best = matches.select("key", F.explode(F.expr(BEST)).alias("m")).join(texts.select("key", "doc_id"), "key")
    best = best.groupBy("doc_id", "m.licence").agg(F.max(F.struct("m.dice", "m.notice")).alias("best"))
    found = best.join(F.broadcast(table.select(F.col("notice").alias("number"), "matched")), F.col("best.notice") == F.col("number"))
    every = documents.select(F.col(id_column).alias("doc_id")).distinct()
    return every.join(found.select("doc_id", "licence", "best.dice", "matched"), "doc_id", "left")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
