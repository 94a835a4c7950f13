"""Find the licence of every file, from its own notice or from the folders above it.

Notices differ in wording, so lines are compared with templates by the cosine
of their TF-IDF vectors.  Document frequencies of the templates' words are
counted over all files.  A file without a notice takes the licence of the
nearest folder above it that has a licence file.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import materialize

#: Wordings of notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "You may not use this file except in compliance with the License"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
#: Least cosine of a notice.
SIMILAR = 0.7
#: Names of files that hold the licence of their folder.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.(txt|md))?$"


def terms(text: Column) -> Column:
    """Words and version numbers of a text in lower case."""
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?![0-9])"), lambda w: w != "")


def template_terms(templates: dict[str, list[str]]) -> list[tuple[str, dict[str, int]]]:
    """Licence and word counts of each wording."""
    found = []
    for name, wordings in templates.items():
        for wording in wordings:
            words = [w for w in re.split(r"[^a-z0-9.]+|\.(?![0-9])", wording.lower()) if w]
            found.append((name, {w: words.count(w) for w in words}))
    return found


def anchors(vectors: list[tuple[str, dict[str, float]]], similar: float) -> set[str]:
    """Words of which every line that is similar to a template has at least one.

    Without a template's heaviest words, the rest of its vector is too short
    for the cosine to reach ``similar``.
    """
    out = set()
    for _, vector in vectors:
        rest = 1.0
        for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if math.sqrt(max(rest, 0)) < similar:
                break
            out.add(word)
            rest -= weight ** 2
    return out


def own_licenses(files: DataFrame, templates: dict[str, list[str]], similar: float) -> DataFrame:
    """``file``, ``license`` and ``score`` of the files (``file``, ``path``, ``text``) that have a notice."""
    wordings = template_terms(templates)
    words = sorted({w for _, counts in wordings for w in counts})
    held = files.select(F.explode(F.array_intersect(terms(F.col("text")), F.array(*map(F.lit, words)))).alias("word"))
    seen = {r[0]: r[1] for r in held.groupBy("word").count().collect()}  # one row per word of a template
    n = files.count()
    rarity = {w: 1 + math.log((n + 1) / (seen.get(w, 0) + 1)) for w in words}
    vectors = []
    for name, counts in wordings:
        length = math.sqrt(sum((k * rarity[w]) ** 2 for w, k in counts.items()))
        vectors.append((name, {w: k * rarity[w] / length for w, k in counts.items()}))
    spark = files.sparkSession
    weights = spark.createDataFrame(
        [(i, name, w, x) for i, (name, vector) in enumerate(vectors) for w, x in vector.items()],
        "template int, license string, word string, weight double")
    known = spark.createDataFrame(list(rarity.items()), "word string, rarity double")
    pattern = r"(?i)(?<![a-z0-9])(?:" + "|".join(map(re.escape, sorted(anchors(vectors, similar)))) + r")(?![a-z0-9])"
    named = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    units = F.when(F.coalesce(named, F.lit(False)), F.concat(F.split("text", "\n"), F.array("text"))).otherwise(
        F.split("text", "\n"))
    lines = (files.where(F.col("text").rlike(pattern)).select("file", F.explode(F.array_distinct(units)).alias("line"))
             .where(F.col("line").rlike(pattern)))
    # The same notice stands in many files, so each wording is compared once.
    notices = lines.select("line").distinct()
    counted = (notices.select("line", F.explode(terms(F.col("line"))).alias("word")).groupBy("line", "word").count()
               .join(F.broadcast(known), "word", "left")
               .withColumn("value", F.col("count") * F.coalesce("rarity", F.lit(1.0))))
    length = counted.groupBy("line").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    scores = (counted.join(F.broadcast(weights), "word").groupBy("line", "template", "license")
              .agg(F.sum(F.col("value") * F.col("weight")).alias("dot")).join(length, "line")
              .withColumn("score", F.col("dot") / F.col("length")).where(F.col("score") >= similar))
    best = scores.groupBy("line").agg(F.max(F.struct("score", "license")).alias("best"))
    return lines.join(best, "line").groupBy("file").agg(F.max("best").alias("best")).select("file", "best.license", "best.score")


def inherited_licenses(folders: DataFrame, licensed: DataFrame) -> DataFrame:
    """``folder``, ``license`` and ``license_folder`` of the nearest licensed folder at or above each."""
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("license_folder"))
    return (above.join(licensed, "license_folder").groupBy("folder")
            .agg(F.max_by(F.struct("license", "license_folder"), F.length("license_folder")).alias("l"))
            .select("folder", "l.*"))


def scan_licenses(files: DataFrame, *, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text",
                  templates: dict[str, list[str]] | None = None, similar: float = SIMILAR) -> DataFrame:
    """Licence of every file.

    Returns ``doc_id``, ``path``, ``own_license`` with its ``score``, ``license``
    (the own one, else the inherited one, else null) and ``license_folder``, the
    folder that it is inherited from.  Of several notices the most similar one
    counts, then the last by name.  A null text has no notice, and a file
    without a path inherits nothing.  Repeated rows are files of their own.
    Other columns are not read.
    """
    files = files.select(F.col(id_col).alias("doc_id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    key = F.struct("doc_id", "path", F.xxhash64("text"))
    own = materialize(own_licenses(files.withColumn("file", key), templates or TEMPLATES, similar))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    names = files.select(key.alias("file"), "doc_id", "path", folder.alias("folder")).join(own, "file", "left")
    best = Window.partitionBy("folder").orderBy(F.desc("score"), F.desc("license"))
    licensed = (own.select("license", "score", F.col("file.path").alias("path"))
                .where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE))
                .select(folder.alias("folder"), "license", "score").withColumn("_n", F.row_number().over(best))
                .where(F.col("_n") == 1).select(F.col("folder").alias("license_folder"), "license"))
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    inherited = inherited_licenses(folders, licensed).withColumnRenamed("license", "_inherited")
    return names.join(inherited, "folder", "left").select(
        "doc_id", "path", F.col("license").alias("own_license"), "score",
        F.coalesce("license", "_inherited").alias("license"),
        F.when(F.col("license").isNull(), F.col("license_folder")).alias("license_folder"))
