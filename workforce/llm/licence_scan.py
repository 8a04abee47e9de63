"""Find licence notices in documents and name their family.

A notice can be part of a paragraph or wrapped over several lines, so
passages of neighbouring lines are classified as well as single lines, and
of overlapping passages the one most like a known notice stays. The
classifier is a multinomial logistic regression over the words and word
pairs of known notices, trained on variants of the notices against lines of
the corpus itself. The corpus lines are the
unknown class, and the score a notice must reach is set on lines the
training never saw. A prediction counts only if the passage also shares most of the words and pairs of one of its family's notices.

Words that are common in the corpus are no feature. So a passage without any
feature word has no evidence at all and is unknown without being scored,
which spares almost every passage the model.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.common import column, let, stored

# Wording of common licence notices, by family.
NOTICES = {
    "All rights reserved": [
        "All rights reserved",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
}
UNKNOWN = "unknown"
# Words of notices that other texts use as well, "mit" in German ones. They are no sign of a notice by themselves.
ORDINARY = set("""a all and any are as at by can charge conditions copy except file files following forms free general in
international is it may met mit not of or person program provided public source subject terms that the this to under use
version with without work you""".split())
LEAST_PROBABILITY = 0.5
OVERLAP = 0.6
# So many of a notice's words and pairs must be there, however short it is.
LEAST_TERMS = 4
# A passage ends with the line that brings it to the length of the longest notice.
LONGEST = max(len(re.findall("[A-Za-z]+", notice)) for known in NOTICES.values() for notice in known)


def terms(text: Column) -> Column:
    """The distinct lower-case words and word pairs of a text."""
    found = F.array_remove(F.split(F.lower(text), "[^a-z]+"), "")
    pairs = F.zip_with(found, F.slice(found, 2, F.greatest(F.size(found), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(found, pairs))


def paragraphs(docs: DataFrame) -> DataFrame:
    lines = docs.select(column("doc_id").alias("doc_id"), F.posexplode(F.split(column("text"), "\n")).alias("paragraph", "text"))
    return lines.where(F.col("text").rlike("[A-Za-z]"))


def passages(docs: DataFrame, evident: Callable[[Column], Column]) -> DataFrame:
    """Runs of neighbouring lines that have evidence and could hold one notice.

    A run has no line without letters, and the lines between its first
    evident line and either end are fewer words than the longest notice.
    ``row`` numbers the documents, ``first`` and ``last`` the lines.
    """
    lines = F.transform(F.split(column("text"), "\n"), lambda line: F.struct(
        line.alias("text"), F.size(F.array_remove(F.split(line, "[^A-Za-z]+"), "")).alias("words"), evident(line).alias("evident")))
    split = docs.where(evident(column("text"))).select(
        F.monotonically_increasing_id().alias("row"), column("doc_id").alias("doc_id"), lines.alias("lines"))

    def words(start: Column, length: Column) -> Column:
        return F.aggregate(F.slice("lines", start + 1, length), F.lit(0), lambda n, line: n + line["words"])

    def unbroken(start: Column, length: Column) -> Column:
        return F.forall(F.slice("lines", start + 1, length), lambda line: line["words"] > 0)

    at, first, last = F.col("at"), F.col("first"), F.col("last")
    evident_lines = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i)["evident"])
    firsts = F.filter(F.sequence(F.greatest(at - LONGEST, F.lit(0)), at), lambda i: unbroken(i, at - i) & (
        words(i + 1, F.greatest(at - i - 1, F.lit(0))) < LONGEST) & ~F.exists(F.slice("lines", i + 1, at - i), lambda line: line["evident"]))
    lasts = F.filter(F.sequence(at, F.least(at + LONGEST, F.size("lines") - 1)), lambda i: unbroken(at, i - at + 1) & (
        words(first + 1, F.greatest(i - first - 1, F.lit(0))) < LONGEST))
    runs = (split.withColumn("at", F.explode(evident_lines)).withColumn("first", F.explode(firsts))
            .withColumn("last", F.explode(lasts)))
    text = F.array_join(F.transform(F.slice("lines", first + 1, last - first + 1), lambda line: line["text"]), "\n")
    return runs.select("row", "doc_id", "first", "last", text.alias("text"))


def variants(notice: str) -> list[str]:
    """A notice as a whole and without some of its first or last words."""
    said = notice.split()
    cuts = range(0, len(said) // 3 + 1)
    return list(dict.fromkeys(" ".join(said[a:len(said) - b]) for a in cuts for b in cuts if a + b <= len(said) // 3))


class LicenceModel:
    """The trained classifier with its vocabulary; the background only takes part in the fit."""

    def __init__(self, background: DataFrame) -> None:
        """``background`` holds paragraphs of the corpus as ``text``."""
        spark = background.sparkSession
        notices = spark.createDataFrame(
            [(v, family) for family, known in NOTICES.items() for n in known for v in variants(n)], "text string, family string")
        notices = stored(notices.withColumn("terms", terms(F.col("text"))), "licence-notices")
        whole = {r["text"]: r["terms"] for r in notices.collect()}  # some variants of each notice above
        self.wanted = {family: [F.lit(whole[n]) for n in known] for family, known in NOTICES.items()}
        every = {r[0] for r in notices.select(F.explode("terms")).distinct().collect()}
        seen = stored(background.select(F.lit(UNKNOWN).alias("family"), terms(F.col("text")).alias("terms")), "licence-background")
        plain = seen.where(~self.has_notice()).select("terms", "family")
        self.words = sorted(t for t in every if " " not in t and t not in ORDINARY)
        rare = set(self.words)
        self.vocabulary = sorted(t for t in every if rare & set(t.split(" ")))
        self.encoder = CountVectorizerModel.from_vocabulary(self.vocabulary, inputCol="terms", outputCol="features")
        self.encoder.setBinary(True)
        self.families = [UNKNOWN, *NOTICES]
        number = F.array_position(F.array(*[F.lit(f) for f in self.families]), F.col("family")) - 1
        nothing = spark.createDataFrame([([], UNKNOWN)] * 20, "terms array<string>, family string")
        known = notices.select("terms", "family").unionByName(plain).unionByName(nothing)
        self.model = LogisticRegression(family="multinomial", regParam=1e-3, elasticNetParam=0.1, maxIter=60).fit(
            self.encoder.transform(known.withColumn("label", number.cast("double"))).select("features", "label"))

    def overlap(self, family: str) -> Column:
        """The largest share of a notice's terms that a passage has."""
        def share(wanted: Column) -> Column:
            return let(F.size(F.array_intersect(F.col("terms"), wanted)),
                       lambda n: F.when(n >= LEAST_TERMS, n / F.size(wanted)).otherwise(0.0))

        return F.greatest(*[share(wanted) for wanted in self.wanted[family]], F.lit(0.0))

    def has_notice(self) -> Column:
        """Whether a line holds most of a notice or is itself mostly a piece of one."""
        pieces = [F.size(F.array_intersect(F.col("terms"), wanted)) / F.size("terms")
                  for known in self.wanted.values() for wanted in known]
        return F.greatest(*[self.overlap(f) for f in NOTICES], *pieces) >= OVERLAP

    def _scored(self, rows: DataFrame) -> DataFrame:
        """Add the likeliest family and its ``probability``."""
        likeliest = F.array_max(F.slice("chances", 2, len(NOTICES)))
        ranked = self.model.transform(self.encoder.transform(rows.drop("family"))).withColumn(
            "chances", vector_to_array("probability"))
        family = F.element_at(F.array(*[F.lit(f) for f in self.families]), F.array_position("chances", likeliest).cast("int"))
        return ranked.drop("probability").withColumns({"probability": likeliest, "family": family}).drop(
            "features", "rawPrediction", "prediction", "chances")

    def evidence(self, text: Column) -> Column:
        """Whether a text has any feature word."""
        return text.rlike(r"(?i)(?<![a-z])(?:" + "|".join(self.words) + r")(?![a-z])")

    def find(self, docs: DataFrame) -> DataFrame:
        """The passages that are notices, with ``family``, ``probability`` and ``overlap``."""
        found = passages(docs, self.evidence).withColumn("terms", terms(F.col("text")))
        scored = self._scored(found.where(F.greatest(*[self.overlap(f) for f in NOTICES]) >= OVERLAP))
        overlap = F.lit(0.0)
        for family in NOTICES:
            overlap = F.when(F.col("family") == family, self.overlap(family)).otherwise(overlap)
        notices = (scored.withColumn("overlap", overlap)
                   .where((F.col("probability") >= LEAST_PROBABILITY) & (F.col("overlap") >= OVERLAP)))
        ranked = F.array_sort(F.collect_list(F.struct(
            (-F.col("overlap")).alias("rank"), F.size("terms").alias("size"), "first", "last", "text", "family", "probability", "overlap")))
        apart = F.aggregate("ranked", F.slice("ranked", 1, 0), lambda kept, new: F.when(
            F.exists(kept, lambda old: (old["first"] <= new["last"]) & (new["first"] <= old["last"])), kept)
            .otherwise(F.concat(kept, F.array(new))))
        best = notices.groupBy("row", "doc_id").agg(ranked.alias("ranked")).select("doc_id", F.explode(apart).alias("notice"))
        return best.select("doc_id", F.col("notice.first").alias("paragraph"), "notice.text", "notice.family",
                           "notice.probability", "notice.overlap")


def licence_notices(docs: DataFrame, sample_documents: int = 5000) -> DataFrame:
    """Every licence notice in the documents.

    Columns: ``doc_id``, ``paragraph`` (number of its first line, from 0),
    ``text`` (all its lines), ``family``, ``probability`` and ``overlap``.
    The model is fitted against the lines of about ``sample_documents``
    documents, chosen by a hash of their ids; all lines of all documents are
    scanned. Null and empty
    texts have no notice, repeated rows give theirs each, and an empty table
    gives an empty result.
    """
    share = min(1.0, sample_documents / max(docs.count(), 1))
    chosen = F.pmod(F.xxhash64(column("doc_id")), F.lit(1_000_000)) < share * 1_000_000
    model = LicenceModel(paragraphs(docs.where(chosen)).select("text"))
    return model.find(docs)
