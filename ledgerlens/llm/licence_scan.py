"""Find licence statements in texts and name the licence family.

A passage is looked at if it shares enough two-word runs with one of the known
wordings below. It may run over any lines of a paragraph, as notices are
wrapped at any width, and paragraphs end at lines without a word. Logistic
regression over the one- and two-word runs of the wordings names the passage's
family or none. It is trained on the wordings and on one half of all ordinary
lines of the documents at hand; the other half sets its threshold. The passage
states a licence if the wording is of the family named.
"""

from __future__ import annotations

import math
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shared import table, unit_draw
from ledgerlens.operators.percentiles import exact_percentiles
from ledgerlens.session import run_scoped_path

#: Usual wordings of notices, titles and SPDX identifiers, by family.
WORDINGS = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "Apache License", "License-Identifier: Apache",
               "You may not use this file except in compliance with the Apache License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Released under the BSD 3-Clause License.", "BSD License", "BSD 2-Clause", "BSD 3-Clause", "License-Identifier: BSD"],
    "creative commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                         "Creative Commons Attribution", "License-Identifier: CC"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "GNU General Public License", "GNU Lesser General Public License", "GNU Affero General Public License",
            "License-Identifier: GPL", "License-Identifier: LGPL", "License-Identifier: AGPL"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.", "MIT License", "License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
                "Mozilla Public License", "License-Identifier: MPL"],
    "proprietary": ["All rights reserved.", "Copyright, all rights reserved.",
                    "No part of this work may be reproduced without written permission."],
    "public domain": ["This work is dedicated to the public domain.", "Released into the public domain under CC0 1.0.",
                      "License-Identifier: CC0", "License-Identifier: Unlicense"],
}
NONE = "none"
#: Weight of all ordinary lines together in training, where each line of a wording weighs 1.
ORDINARY_WEIGHT = 2_000.0
#: Share of ordinary lines that may pass the threshold.
FALSE_ALARMS = 0.001
#: Share of a wording's two-word runs that a passage has at least.
CONFIRMED = 0.6
#: Words that a passage may have before and after the place of the wording, as some are put in.
SLACK = 6
_WORDS = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _WORDS), lambda w: w != "")


def _runs(wording: str) -> list[str]:
    known = [w for w in re.split(r"[\W_]+", wording.lower()) if w]
    return [f"{a} {b}" for a, b in zip(known, known[1:])]


def _anchors() -> list[tuple[str, str, list[str], int]]:
    """``(run, family, runs of the wording, place of the run among them)``.

    Each wording has so many anchors that no passage with enough of its runs
    lacks all of them. The longest runs are taken, as they are rare elsewhere.
    """
    found = []
    for family, texts in WORDINGS.items():
        for runs in map(_runs, texts):
            distinct = sorted(set(runs), key=lambda run: (-len(run), run))
            needed = math.ceil(CONFIRMED * len(distinct))
            found += [(run, family, runs, at) for run in distinct[:len(distinct) - needed + 1] for at, r in enumerate(runs) if r == run]
    return found


def _passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, wording, words, first, last)``: passages like a wording of the family ``wording``, with their first and last line."""
    anchors = _anchors()
    names = sorted({a[0] for a in anchors})
    reach = max(len(a[2]) for a in anchors) + SLACK
    gap = r"[^\p{L}\p{N}]+"
    anchored = docs.where(F.lower("text").rlike(r"(?<![\p{L}\p{N}])(?:" + "|".join(n.replace(" ", gap) for n in names) + r")(?![\p{L}\p{N}])"))
    # A line without a word stands as an empty word, which is in no wording.
    words = F.flatten(F.transform(F.split("text", r"\r?\n"), lambda text, line: F.transform(
        F.when(text.rlike(r"[\p{L}\p{N}]"), _words(text)).otherwise(F.array(F.lit(""))),
        lambda word: F.struct(word.alias("word"), line.alias("line")))))
    rest = F.greatest(F.size("_words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("_words", 1, rest), F.slice("_words", 2, rest), lambda a, b: F.struct(
        F.concat_ws(" ", a["word"], b["word"]).alias("run"), a["word"].alias("word"), b["word"].alias("next"),
        a["line"].alias("line"), b["line"].alias("until")))
    placed = F.transform("_pairs", lambda p, at: F.struct(p["run"].alias("run"), at.alias("at")))
    start = lambda hit: F.greatest(hit["at"] - reach, F.lit(0))
    near = F.transform(F.filter(placed, lambda p: p["run"].isin(names)), lambda hit: F.struct(
        hit["run"].alias("run"), (hit["at"] - start(hit)).alias("at"), F.slice("_pairs", start(hit) + 1, F.lit(2 * reach + 1)).alias("near")))
    hits = (anchored.select("doc_id", words.alias("_words")).select("doc_id", pairs.alias("_pairs"))
            .select("doc_id", F.explode(near).alias("hit")).select("doc_id", "hit.*"))
    table = docs.sparkSession.createDataFrame(anchors, "run string, wording string, runs array<string>, place int")
    begin = F.col("at") - F.col("place")
    shared = F.filter(F.transform("near", lambda p, i: F.struct(p["run"].alias("run"), i.alias("i"))), lambda p: (
        p["i"] >= begin - SLACK) & (p["i"] < begin + F.size("runs") + SLACK) & F.array_contains("runs", p["run"]))
    enough = F.size(F.array_distinct(F.col("shared.run"))) >= CONFIRMED * F.size(F.array_distinct("runs"))
    passage = F.slice("near", F.col("shared")[0]["i"] + 1, F.element_at("shared", -1)["i"] - F.col("shared")[0]["i"] + 1)
    # Runs that come again further inwards, as "under the" in the sentence before, don't widen the passage.
    inner = F.array_min(F.transform(F.array_distinct("shared.run"), lambda r: F.size("shared") - F.array_position(F.reverse("shared.run"), r)))
    outer = F.array_max(F.transform(F.array_distinct("shared.run"), lambda r: F.array_position("shared.run", r)))
    return (hits.join(F.broadcast(table), "run").withColumn("shared", shared).where(enough)
            .withColumn("shared", F.slice("shared", inner.cast("int") + 1, F.size("shared")))
            .withColumn("shared", F.slice("shared", F.lit(1), outer.cast("int"))).withColumn("passage", passage)
            .select("doc_id", "wording", F.concat("passage.word", F.array(F.element_at("passage", -1)["next"])).alias("words"),
                    F.col("passage")[0]["line"].alias("first"), F.element_at("passage", -1)["until"].alias("last"))
            .where(~F.array_contains("words", "")))


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line, words)`` for every line with a word."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", r"\r?\n")).alias("line", "paragraph"))
    return lines.where(F.col("paragraph").rlike(r"[\p{L}\p{N}]")).select("doc_id", "line", _words(F.col("paragraph")).alias("words"))


def _known(spark: SparkSession) -> DataFrame:
    """Training lines of the families: each wording alone, and with each word left out."""
    rows = [(family, text) for family, texts in WORDINGS.items() for text in texts]
    whole = spark.createDataFrame(rows, "family string, text string").select("family", _words(F.col("text")).alias("words"))
    lacking = F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.filter("words", lambda _, at: at + 1 != i))
    return whole.unionByName(whole.select("family", F.explode(lacking).alias("words"))).where(F.size("words") > 1)


def _vocabulary() -> tuple[list[str], list[str]]:
    """All words and all two-word runs of the wordings."""
    texts = [text for family in WORDINGS.values() for text in family]
    return sorted({w for t in texts for run in _runs(t) for w in run.split()}), sorted({run for t in texts for run in _runs(t)})


def _known_runs(words: Column) -> Column:
    """The distinct words and two-word runs of ``words`` that occur in a wording."""
    single, double = map(F.lit, _vocabulary())
    # As the value of a lambda the words are split once, not in every place that names them.
    return F.transform(F.array(words), lambda w: F.concat(F.array_intersect(w, single), F.array_intersect(_pairs(w), double)))[0]


def _ordinary(docs: DataFrame) -> DataFrame:
    """``(runs, held)`` for every line that has no part of a notice; every other one is ``held`` out of training."""
    found = _lines(docs).select(_known_runs(F.col("words")).alias("runs"), (unit_draw("doc_id", "line", seed=10) < 0.5).alias("held"))
    # Stored by columns, as most lines have some of the same few frequent words.
    path = run_scoped_path(docs.sparkSession, "licence_scan")
    found.write.parquet(path)
    # Lines of a wrapped notice have few of its runs each, but are not ordinary.
    return docs.sparkSession.read.schema(found.schema).parquet(path).where(~F.arrays_overlap("runs", F.lit(sorted({a[0] for a in _anchors()}))))


def train(docs: DataFrame, false_alarms: float = FALSE_ALARMS) -> tuple[PipelineModel, list[str], float]:
    """The model, its classes, and the least probability at which a family counts."""
    ordinary = _ordinary(docs)
    classes = [NONE, *sorted(WORDINGS)]
    number = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("family")).cast("double") - 1
    filler = docs.sparkSession.createDataFrame([(NONE, ["the"])], "family string, words array<string>")
    # A few hundred short lines, read once in every step of the fit: more parts would only mean more tasks.
    known = _known(docs.sparkSession).unionByName(filler).select(number.alias("label"), _known_runs(F.col("words")).alias("runs"), F.lit(1.0).alias("weight")).coalesce(1)
    negative = ordinary.where("not held")
    weight = min(1.0, ORDINARY_WEIGHT / max(1, negative.count()))
    rows = known.unionByName(negative.select(F.lit(0.0).alias("label"), "runs", F.lit(weight).alias("weight")))
    single, double = _vocabulary()
    model = Pipeline(stages=[
        CountVectorizerModel.from_vocabulary(single + double, inputCol="runs", outputCol="features").setBinary(True),
        LogisticRegression(maxIter=30, regParam=1e-3, weightCol="weight"),
    ]).fit(rows)
    strongest = _strongest(model.transform(ordinary.where("held"))).select("sure")
    limit = exact_percentiles(strongest, "sure", quantiles={"limit": 1 - false_alarms}).first()
    return model, classes, max(0.5, limit["limit"] if limit else 0.0)


def _strongest(scored: DataFrame) -> DataFrame:
    """Add ``sure`` and ``class``: the likeliest family and its probability, leaving out none."""
    chance = vector_to_array("probability")
    families = F.slice(chance, 2, F.size(chance))
    return scored.withColumn("sure", F.array_max(families)).withColumn("class", F.array_position(families, F.array_max(families)).cast("int"))


def _pairs(words: Column) -> Column:
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat_ws(" ", a, b))


def licence_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line, family, probability)`` for each line of ``docs`` that states a licence or a part of it, lines counted from 0."""
    model, classes, limit = train(docs)
    # Counting the scored passages also keeps Spark from moving the filter below the model, which would score each one repeatedly.
    scored = _strongest(model.transform(_passages(docs).withColumn("runs", _known_runs(F.col("words"))))).observe("licence scan", F.count(F.lit(1)).alias("passages"))
    family = F.get(F.array(*[F.lit(c) for c in classes]), F.col("class"))
    return (scored.where((F.col("sure") >= limit) & (family == F.col("wording")))
            .select("doc_id", F.explode(F.sequence("first", "last")).alias("line"), F.col("wording").alias("family"), "sure")
            .groupBy("doc_id", "line", "family").agg(F.max("sure").alias("probability")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families that each document states, with the number of such lines; null or empty texts state none."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    stated = licence_lines(docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_set("family")).alias("families"), F.count_distinct("line").alias("n_lines"), F.max("probability").alias("probability"))
    return (docs.select("doc_id").join(stated, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", F.coalesce(F.array_join("families", ","), F.lit("")).alias("families"),
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "probability"))
