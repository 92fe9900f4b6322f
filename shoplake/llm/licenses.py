"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over word n-grams gives each paragraph the probability of
every licence family and of "unknown".  It learns from the names and passages below, put
into common phrases and between ordinary lines of the corpus, against the same phrases
about other things.  Probabilities are calibrated on examples kept out of the fit.  A
predicted family counts only if the paragraph also shares enough n-grams with one of the
family's names or passages.  Scoring uses DataFrame expressions only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

UNKNOWN = "unknown"
ORDINARY_LINES = 500
ORDINARY_CHARS = 2000
PASSAGE_CHARS = 80   # longer templates are passages, shorter ones names
CONFIRMED_SHARE = 0.7
LEAST_PROBABILITY = 0.3
TEMPERATURES = (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)

# Names, short identifiers and opening passages of each licence family.
TEMPLATES = {
    "MIT": ["MIT License", "MIT/X11 License", "Expat License", "SPDX-License-Identifier: MIT", "License: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0", "Apache 2.0",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL", "GPLv3", "GPL-3.0-or-later",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL", "LGPLv3", "LGPL-2.1-or-later",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3", "AGPL-3.0-or-later",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-3-Clause", "BSD 2-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL": ["Mozilla Public License", "MPL-2.0", "MPL 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"],
    "EPL": ["Eclipse Public License", "EPL-2.0", "EPL 2.0",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "ISC": ["ISC License", "SPDX-License-Identifier: ISC", "License: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Boost": ["Boost Software License", "BSL-1.0",
              "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "Unlicense": ["The Unlicense", "SPDX-License-Identifier: Unlicense", "This is free and unencumbered software released into the public domain"],
    "zlib": ["zlib License", "zlib/libpng License", "SPDX-License-Identifier: Zlib",
             "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"],
    "GFDL": ["GNU Free Documentation License", "GFDL", "GFDL-1.3",
             "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"],
    "CC0": ["CC0", "CC0 1.0", "Creative Commons Zero", "CC0 1.0 Universal Public Domain Dedication"],
    "CC BY": ["CC BY", "CC BY 4.0", "Creative Commons Attribution License", "Creative Commons Attribution 4.0 International License"],
    "CC BY-SA": ["CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike License",
                 "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC BY-NC": ["CC BY-NC", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial License",
                 "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC BY-ND": ["CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives License",
                 "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC BY-NC-SA": ["CC BY-NC-SA", "CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike License",
                    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC BY-NC-ND": ["CC BY-NC-ND", "CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives License",
                    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}

# Things that stand in the same phrases without being one of these licences.
OTHER_THINGS = ["bridge", "driving license", "fishing license of the county", "terms of our own license agreement", "commercial license", "public plan",
                "supervision of the general office", "Apache helicopter", "campus of MIT", "Eclipse of the sun", "boost of the engine",
                "general public", "creative team", "free edition", "foundation of the house", "source of the river", "conditions of sale",
                "new version", "attribution of the painting", "documentation of the city", "library of the public school", "permission of the owner"]

PHRASES = ["{}", "Released under the {}.", "Licensed under the {}.", "Licensed under {}.", "This work is licensed under a {}.", "Text: {}",
           "This work is licensed under the {}, version 3.", "This software is distributed under the terms of the {}, version 2.0.",
           "Source code is available under the {} 2.0; see the file for details.", "All files are covered by the {}. All rights reserved.",
           "It may be used, copied and shared by anyone under the {}."]


def words_of(text: Column) -> Column:
    """Words in lower case; a run of digits counts as the word 0, "licence" as "license"."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), "licence", "license")
    return F.split(F.trim(F.regexp_replace(plain, r"[^\p{L}0]+", " ")), " ")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(words: Column) -> Column:
    two = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    two = F.slice(two, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    three = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    three = F.zip_with(three, F.slice(words, 3, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    three = F.slice(three, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.array_distinct(F.concat(words, two, three))


def grams(text: Column) -> Column:
    """Distinct runs of one to three words."""
    return _once(words_of(text), _runs)


def template_table(spark: SparkSession) -> DataFrame:
    """``family``, ``body`` and ``grams`` of every name and passage."""
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, body string").withColumn("grams", grams(F.col("body")))


def document_paragraphs(docs: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, ``paragraph`` (its number from 0) and ``body`` of every paragraph.
    A paragraph ends at a blank line or at a line that ends a sentence; other line breaks only wrap it."""
    ends = r"(?<=[.!?])[ \t]*\r?\n|\r?\n[ \t]*\r?\n"
    return docs.select(row_key().alias("row_key"), "doc_id", F.posexplode(F.split("text", ends)).alias("paragraph", "body")).filter(
        F.trim("body") != "")


def row_key() -> Column:
    """Tells rows apart by id and text, with or without an id."""
    return F.struct(F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text").alias("text"))


def _examples(docs: DataFrame, ordinary: int) -> DataFrame:
    """``family``, ``body``, ``bare`` (not put inside other text) and ``grams``: every name and other thing in every phrase and every
    passage without each of its words in turn, alone and inside ordinary text, and the
    ordinary text itself.  That is at most ``ordinary`` short paragraphs of the corpus
    without a word of licences, those with the lowest hashes."""
    found = document_paragraphs(docs).filter((F.length("body") <= ORDINARY_CHARS) & ~F.lower("body").rlike(
        "licen[cs]e|copyright|creative commons|redistribut")).select("body").orderBy(F.xxhash64("body"), "body").limit(ordinary)
    plain = [row["body"] for row in found.collect()]  # bounded by both constants
    named = [(family, phrase.format(text)) for family, texts in (TEMPLATES | {UNKNOWN: OTHER_THINGS}).items()
             for text in texts for phrase in PHRASES if len(text) < PASSAGE_CHARS]
    passages = [(family, text.split(" ")) for family, texts in TEMPLATES.items() for text in texts if len(text) >= PASSAGE_CHARS]
    named += [(family, " ".join(words[:i] + words[i + 1 :])) for family, words in passages for i in range(len(words))]
    rows = named + [(UNKNOWN, text) for text in plain]
    if plain:
        rows += [(family, f"{plain[i % len(plain)]} {text} {plain[(7 * i + 3) % len(plain)]}") for i, (family, text) in enumerate(named)]
    written = [(family, text, i < len(named) + len(plain)) for i, (family, text) in enumerate(rows)]
    return docs.sparkSession.createDataFrame(written, "family string, body string, bare boolean").withColumn("grams", grams(F.col("body")))


def train_license_model(docs: DataFrame, ordinary_lines: int = ORDINARY_LINES) -> DataFrame:
    """One row per n-gram with a non-zero weight: ``gram`` and ``weights`` by family (in
    the order of ``TEMPLATES``, then unknown); the row with a null gram has the intercepts.  At most
    ``ordinary_lines`` paragraphs of the corpus are used, so the table stays small."""
    spark = docs.sparkSession
    families = [*TEMPLATES, UNKNOWN]
    order = F.array(*map(F.lit, families))
    examples = _examples(docs, ordinary_lines).withColumn(
        "label", (F.array_position(order, F.col("family")) - 1).cast("double"))
    examples = stored(examples.coalesce(1), "license-examples")
    kept_out = F.pmod(F.xxhash64("body", F.lit(3)), F.lit(5)) == 0
    # Examples inside other text repeat that text's n-grams, which would then be nearly all of the vocabulary.
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", minDF=3, binary=True).fit(examples.filter("bare"))
    fitted = LogisticRegression(family="multinomial", regParam=0.0005, elasticNetParam=1.0, maxIter=40, standardization=False).fit(
        vocabulary.transform(examples.filter(~kept_out)))
    matrix = fitted.coefficientMatrix.toArray()
    rows = [(None, [float(x) for x in fitted.interceptVector])]
    rows += [(gram, [float(x) for x in matrix[:, i]]) for i, gram in enumerate(vocabulary.vocabulary) if matrix[:, i].any()]
    model = spark.createDataFrame(rows, "gram string, weights array<double>")

    # Calibrate: the temperature with the lowest log loss on the examples kept out.
    scored = _logits(examples.filter(kept_out).select(F.monotonically_increasing_id().alias("example"), "grams", "label"), model, "example", "label")
    losses = [F.sum(-F.log(F.greatest(F.element_at(_softmax("logits", t), (F.col("label") + 1).cast("int")), F.lit(1e-9)))).alias(str(i))
              for i, t in enumerate(TEMPERATURES)]
    found = stored(scored, "license-calibration").agg(*losses).first()
    best = TEMPERATURES[min(range(len(TEMPERATURES)), key=lambda i: found[i] if found[i] is not None else i)]
    return stored(model.withColumn("weights", F.transform("weights", lambda w: w / best)).coalesce(1), "license-model")


def _softmax(logits: str, temperature: float = 1.0) -> Column:
    def shares(raised: Column) -> Column:
        total = F.aggregate(raised, F.lit(0.0), lambda a, b: a + b)
        return _once(total, lambda whole: F.transform(raised, lambda x: x / whole))

    return _once(F.array_max(logits), lambda top: _once(F.transform(logits, lambda x: F.exp((x - top) / temperature)), shares))


def _logits(texts: DataFrame, model: DataFrame, *keys: str) -> DataFrame:
    """Sum of the weights of each text's n-grams, by ``keys``.  Texts without any known n-gram
    are left out: only intercepts would speak for them."""
    intercept = model.filter("gram is null").first()["weights"]
    known = texts.select(*keys, F.explode("grams").alias("gram")).join(F.broadcast(model), "gram")  # bounded vocabulary
    sums = [F.sum(F.col("weights")[i]) + w for i, w in enumerate(intercept)]
    return known.groupBy(*keys).agg(F.array(*sums).alias("logits"))


def _telling(templates: list[set[str]]) -> tuple[set[str], set[str]]:
    """N-grams of which every paragraph has one that a template confirms, and words of which
    every such paragraph has one.  A paragraph may lack a part of a template's n-grams, so it
    has one of any larger part; those with long words are the rarest."""
    uses = Counter(gram for found in templates for gram in found if " " not in gram)
    runs: set[str] = set()
    for found in templates:
        rarest = sorted(found, key=lambda gram: (-max(map(len, gram.split(" "))), -gram.count(" "), -len(gram), gram))
        runs.update(rarest[: int((1 - CONFIRMED_SHARE) * len(found)) + 1])
    return runs, {max(run.split(" "), key=lambda word: (len(word), -uses[word], word)) for run in runs}


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per paragraph and licence family named in it: ``row_key``, ``doc_id``,
    ``paragraph``, ``family``, ``probability``, ``shared`` (the share of the closest
    template's n-grams found in the paragraph), ``version`` and the ``notice``.  Documents
    without notices, null and empty texts have no rows; repeated rows count once."""
    model = train_license_model(docs)
    templates = template_table(docs.sparkSession)
    wanted = [set(row["grams"]) for row in templates.select("grams").collect()]  # the constant above
    runs, words = (F.lit(sorted(found)) for found in _telling(wanted))
    near = document_paragraphs(docs).filter(F.arrays_overlap(words_of(F.col("body")), words) & F.arrays_overlap(grams(F.col("body")), runs))
    near = stored(near.dropDuplicates(["row_key", "paragraph"]), "license-paragraphs").withColumn("grams", grams(F.col("body")))
    families = F.array(*map(F.lit, [*TEMPLATES, UNKNOWN]))
    scored = _logits(near, model, "row_key", "paragraph").select("row_key", "paragraph", F.explode(
        F.arrays_zip(families.alias("family"), _softmax("logits").alias("probability"))).alias("x")).select("row_key", "paragraph", "x.*")
    named = scored.filter((F.col("family") != UNKNOWN) & (F.col("probability") >= LEAST_PROBABILITY))
    own = F.broadcast(templates.groupBy("family").agg(F.collect_list("grams").alias("templates")))  # the constant above
    shares = F.transform("templates", lambda known: F.size(F.array_intersect(known, "grams")) / F.size(known))
    confirmed = named.join(near, ["row_key", "paragraph"]).join(own, "family").withColumn("shared", F.array_max(shares)).filter(
        F.col("shared") >= CONFIRMED_SHARE)
    number = r"(?i)(?:version|licen[cs]e|apache|[al]?gpl|gfdl|[me]pl|cc0|by|sa|nc|nd|attribution|noncommercial|sharealike|noderivatives)[\s,(v.-]*(\d+(?:\.\d+)*)"
    return confirmed.select("row_key", "doc_id", "paragraph", "family", "probability", "shared",
                            F.nullif(F.regexp_extract("body", number, 1), F.lit("")).alias("version"), F.col("body").alias("notice"))


def license_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``families`` (sorted, distinct), ``n_notices`` and ``notices`` for every row of
    ``docs``.  Rows without an id, or with the same one, each get what their own text says."""
    found = license_notices(docs.select("doc_id", "text")).groupBy("row_key").agg(
        F.array_sort(F.collect_set("family")).alias("families"), F.count("*").alias("n_notices"),
        F.array_sort(F.collect_list(F.struct("paragraph", "family", "version", "probability", "shared"))).alias("notices"))
    return docs.select("doc_id", row_key().alias("row_key")).join(found, "row_key", "left").drop("row_key").withColumns({
        "families": F.coalesce("families", F.array().cast("array<string>")), "n_notices": F.coalesce("n_notices", F.lit(0))})
