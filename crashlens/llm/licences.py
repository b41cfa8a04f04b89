"""Licence notices in documents, with DataFrame functions and Spark ML only.

Two logistic regressions over the words that notices have classify a paragraph: one
tells notices from the ordinary paragraphs of all documents, the other also knows the
words' pairs and names the licence family. Three quarters of the ordinary paragraphs are learnt from, the others
calibrate the threshold. Only the stretch of a line that comes closest to a known
notice is classified, and that notice must be of the predicted family.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_table

#: Licence families and usual notices.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "apache-1.1": ("Licensed under the Apache Software License, Version 1.1.",),
    "mit": (
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met. This software is provided without warranties.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "lgpl": ("This library is licensed under the GNU Lesser General Public License, version 2.1.",),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-nd": ("Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "cc-by-nc-sa": ("Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "cc-by-nc-nd": ("Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    "cc0": ("Dedicated to the public domain under CC0 1.0.",),
    "proprietary": ("All rights reserved.", "Copyright. All rights reserved.", "Unauthorized copying of this file is strictly prohibited. All rights reserved."),
}
#: Share of ordinary paragraphs that may pass the threshold.
FALSE_SHARE = 0.01
#: Share of a notice's words that a paragraph must have.
CONFIRMED = 0.8
#: The same share where a word counts less the more families use it: "Released under
#: the ... License" says nothing without the name.
TELLING = 0.5
#: Words that are poor signs of a notice, as ordinary texts are full of them.
COMMON = {"a", "all", "and", "any", "by", "is", "of", "or", "that", "the", "this", "to", "under", "with", "without", "work", "you"}


def signs(notice: str) -> list[str]:
    """One word more than a confirmed paragraph may lack, so that it has at least one of them."""
    own = sorted(set(re.findall(r"[^\W_]+", notice.lower())), key=lambda w: (w in COMMON, -len(w), w))
    lacking = max(k for k in range(len(own)) if (len(own) - k) / len(own) >= CONFIRMED)
    return own[: lacking + 1]


#: Every paragraph that can be confirmed has one of these words; the others aren't classified.
SIGNS = sorted({w for texts in NOTICES.values() for n in texts for w in signs(n)})


def notice_words() -> list[tuple[str, list[str], dict[str, float]]]:
    """(family, words, weight by different word) of every notice; weights add up to 1."""
    found = [(f, re.findall(r"[^\W_]+", n.lower())) for f, texts in NOTICES.items() for n in texts]
    users = {w: len({f for f, own in found if w in own}) for _, own in found for w in own}
    out = []
    for family, own in found:
        total = sum(1 / users[w] for w in {*own})
        out.append((family, own, {w: 1 / users[w] / total for w in dict.fromkeys(own)}))
    return out


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _counted(rows: DataFrame, known: list[str], source: str, to: str) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(known, inputCol=source, outputCol=to, binary=True).transform(rows)


def _worded(rows: DataFrame) -> DataFrame:
    """Adds ``own_words``: which of the notices' words the column ``words`` has, first the ``SIGNS``."""
    own = {w for texts in NOTICES.values() for n in texts for w in re.findall(r"[^\W_]+", n.lower())}
    return _counted(rows, [*SIGNS, *sorted(own - {*SIGNS})], "words", "own_words")


def _featured(rows: DataFrame) -> DataFrame:
    """Adds ``own_words`` and ``own_grams``: which of the notices' words and pairs of words the column ``words`` has."""
    texts = [re.findall(r"[^\W_]+", n.lower()) for ns in NOTICES.values() for n in ns]
    known = sorted({g for t in texts for g in (*t, *map(" ".join, zip(t, t[1:])))})
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    return _counted(_worded(rows).withColumn("grams", F.concat("words", pairs)), known, "grams", "own_grams")


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, paragraph, text) of all lines that aren't blank."""
    lines = F.posexplode(F.split(F.col(text_col).cast("string"), r"[\r\n]+")).alias("paragraph", "text")
    return docs.select(F.col(id_col).alias("id"), lines).where(F.trim("text") != "")


def wrapped_notices(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, paragraph, words, line) of stretches that run over a line break and have
    the words of a notice; ``line`` has all words of the line they start in.

    Blank lines, and lines of comment signs only, end a stretch. Of overlapping
    stretches only the one with the largest share of the notice counts."""
    texts = [re.findall(r"[^\W_]+", n.lower()) for ns in NOTICES.values() for n in ns]
    reach = 4 * max(map(len, texts))  # a notice before and after the one at the break, with a mark per word
    # A line's last break only, so that lines before a blank one end with a break.
    lines = F.split(F.col(text_col).cast("string"), r"(?:\r\n?|\n)(?![\r\n])")
    worded = docs.select(F.col(id_col).alias("id"), F.transform(lines, lambda t: F.struct(words(t).alias("words"), t.rlike(r"[\r\n]$").alias("last"))).alias("lines"))
    # "\n" marks the end of a line, "" the end of a block.
    flat = F.flatten(F.transform("lines", lambda t: F.concat(
        t.words, F.when(t.last | (F.size(t.words) == 0), F.array(F.lit("\n"), F.lit(""))).otherwise(F.array(F.lit("\n"))))))
    tokens = worded.select("id", flat.alias("tokens")).withColumn(
        "breaks", F.filter(F.transform("tokens", lambda t, i: F.when(t == "\n", i + 1)), lambda i: i.isNotNull())
    )
    around = F.transform("breaks", lambda b: F.struct(
        F.reverse(F.slice("tokens", F.greatest(b - reach, F.lit(1)), F.least(b - 1, F.lit(reach)))).alias("before"),
        F.slice("tokens", b + 1, F.lit(reach)).alias("after"),
    ))

    def until(tokens: Column, mark: str) -> Column:
        at = F.array_position(tokens, mark).cast("int")
        return F.when(at > 0, F.slice(tokens, 1, at - 1)).otherwise(tokens)

    plain = lambda tokens: F.filter(until(tokens, ""), lambda t: t != "\n")
    near = tokens.select("id", F.posexplode(around).alias("paragraph", "around")).select(
        "id", "paragraph", F.reverse(until(F.col("around.before"), "\n")).alias("line"),
        F.reverse(plain(F.col("around.before"))).alias("before"), plain(F.col("around.after")).alias("after"),
    ).where((F.size("line") > 0) & (F.size("after") > 0)).withColumn("both", F.concat("before", "after"))
    share = lambda some, own: F.size(F.array_intersect(some, own)) / F.size(F.array_distinct(own))
    notices = F.array(*(F.array(*map(F.lit, t)) for t in texts))
    maybe = near.withColumn("notices", F.filter(notices, lambda own: share(F.col("both"), own) >= CONFIRMED)).where(F.size("notices") > 0)
    at = F.size("before")

    def best(own: Column, first: Column, last: Column) -> Column:
        """The stretch as long as the notice with the largest share, the last of equals."""
        return F.array_max(F.transform(F.sequence(first, last), lambda i: F.struct(
            share(F.slice("both", i, F.size(own)), own).alias("share"), i.alias("first"))))

    def crossing(own: Column) -> Column:
        n = F.size(own)
        found = best(own, F.greatest(at - F.least(n - 1, F.size("line")) + 1, F.lit(1)), at)
        return F.struct(found.share.alias("share"), n.alias("n"), found["first"].alias("first"), own.alias("own"))

    def alone(c: Column) -> Column:
        around = best(c.own, F.greatest(c["first"] - c.n + 1, F.lit(1)), F.least(c["first"] + c.n - 1, F.size("both")))
        return (c.share >= CONFIRMED) & (around["first"] == c["first"])

    stretches = maybe.withColumn("found", F.transform("notices", crossing)).withColumn("found", F.array_max(F.filter("found", alone)))
    return stretches.where(F.col("found").isNotNull()).select(
        "id", "paragraph", F.slice("both", F.col("found.first"), F.col("found.n")).alias("words"), "line"
    )


def known_stretches(some: Column) -> Column:
    """Stretches of an array of words that come closest to a notice and confirm it:
    structs of share, n, first, family, words. Of overlapping ones the best stays, the longer
    of equals. ``words`` ends with the notice's own words, not with what stands around them."""
    notices = F.array(*(
        F.struct(
            F.lit(family).alias("family"), F.lit(len(own)).alias("n"), F.array(*map(F.lit, weights)).alias("own"),
            F.array(*map(F.lit, weights.values())).alias("weights"),
        )
        for family, own, weights in notice_words()
    ))

    def share(part: Column, notice: Column) -> Column:
        return F.size(F.array_intersect(part, notice["own"])) / F.size(notice["own"])

    def telling(part: Column, notice: Column) -> Column:
        held = F.zip_with(notice["own"], notice["weights"], lambda w, x: F.when(F.array_contains(part, w), x).otherwise(0.0))
        return F.aggregate(held, F.lit(0.0), lambda a, b: a + b)

    def closest(notice: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(some) - notice["n"] + 1, F.lit(1)))
        best = F.array_max(F.transform(starts, lambda i: F.struct(share(F.slice(some, i, notice["n"]), notice).alias("share"), i.alias("first"))))
        part = F.slice(some, best["first"], notice["n"])
        own = F.transform(part, lambda w: F.array_contains(notice["own"], w))
        begin, rest = F.array_position(own, True).cast("int"), F.array_position(F.reverse(own), True).cast("int") - 1
        fields = {
            "share": best["share"], "n": notice["n"], "first": best["first"], "family": notice["family"],
            "words": F.slice(part, begin, F.size(part) - rest - begin + 1),
        }
        confirmed = (best["share"] >= CONFIRMED) & (telling(part, notice) >= TELLING)
        return F.when(confirmed, F.struct(*[c.alias(name) for name, c in fields.items()]))

    def overlap(a: Column, b: Column) -> Column:
        return (a["first"] < b["first"] + b["n"]) & (b["first"] < a["first"] + a["n"])

    found = F.array_compact(F.transform(F.filter(notices, lambda notice: share(some, notice) >= CONFIRMED), closest))
    return F.filter(found, lambda a: ~F.exists(found, lambda b: overlap(a, b) & (b > a)))


def has_sign(text: Column) -> Column:
    # Looking for a first letter before anything else saves a third of the time.
    first = "".join(sorted({w[0] for w in SIGNS}))
    return F.lower(text).rlike(rf"(?=[{first}])(?<![\p{{L}}\p{{N}}])(?:{'|'.join(SIGNS)})(?![\p{{L}}\p{{N}}])")


@dataclass
class NoticeModel:
    """Tells notices from ordinary paragraphs, and names their family."""

    notice: LogisticRegressionModel
    family: LogisticRegressionModel
    threshold: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Adds to featured rows ``chance`` (of being a notice), ``predicted`` (family) and ``probability`` (of a notice of that family)."""
        families = F.element_at(F.array(*map(F.lit, NOTICES)), F.col("prediction").cast("int") + 1)
        judged = self.notice.transform(rows).withColumn("chance", vector_to_array("probability")[1])
        named = self.family.transform(judged.drop("rawPrediction", "probability", "prediction"))
        return named.withColumn("predicted", families).withColumn(
            "probability", F.col("chance") * F.array_max(vector_to_array("probability"))
        ).drop("rawPrediction", "prediction")


def ordinary_paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(own_words, left_out, n): how many paragraphs without a sign of a notice have
    which of the notices' words. A quarter is left out of the training."""
    split = paragraphs(docs, id_col, text_col).select(
        F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("words"), (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("left_out")
    )
    # Written first: Spark would look for signs in every paragraph instead of every different row.
    alike = materialize(_worded(split).groupBy("own_words", "left_out").agg(F.count("*").alias("n")), "licences")
    signs = F.slice(vector_to_array("own_words"), 1, len(SIGNS))
    return alike.where(~F.array_contains(signs, 1.0))


def fit_families(docs: DataFrame, id_col: str, text_col: str) -> NoticeModel:
    """Learns from notices with up to one word left out and from the ordinary paragraphs of all documents."""
    spark = docs.sparkSession
    notices = spark.createDataFrame(
        [(float(i), n) for i, texts in enumerate(NOTICES.values()) for n in texts], "family double, text string"
    ).select("family", words(F.col("text")).alias("words"))
    gaps = _featured(notices.withColumn("gap", F.explode(F.sequence(F.lit(0), F.size("words")))).select(
        "family", F.filter("words", lambda w, i: i + 1 != F.col("gap")).alias("words")
    )).select("family", "own_words", "own_grams").coalesce(1)
    learner = LogisticRegression(regParam=1e-3, maxIter=40)
    family = learner.copy().setParams(featuresCol="own_grams", labelCol="family", family="multinomial").fit(gaps)

    ordinary = ordinary_paragraphs(docs, id_col, text_col)
    learnt = ordinary.where("not left_out").select("own_words", F.lit(0.0).alias("label"), F.col("n").cast("double").alias("weight"))
    # Notices are few: together they weigh as much as all ordinary paragraphs.
    weight = (learnt.agg(F.sum("weight")).first()[0] or 1.0) / gaps.count()
    rows = learnt.unionByName(gaps.select("own_words", F.lit(1.0).alias("label"), F.lit(weight).alias("weight")))
    notice = learner.copy().setParams(featuresCol="own_words", weightCol="weight", family="binomial").fit(rows)
    # Rounded up, so that few different chances are counted however many paragraphs there are.
    chance = F.ceil(vector_to_array("probability")[1] * 10_000) / 10_000
    passed = notice.transform(ordinary.where("left_out")).agg(F.percentile(chance, 1 - FALSE_SHARE, F.col("n"))).first()[0]
    return NoticeModel(notice, family, max(0.5, passed or 0.0))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: (``id_col``, paragraph, family, probability,
    overlap), with the paragraph's number in the document from 0 and the largest
    share of a notice's words in it. Every line is a paragraph, however long, and may
    hold several notices; a notice wrapped over several lines has the number of its first.

    Null, empty and blank texts have no notices. Repeated rows give repeated
    notices. Other columns are ignored."""
    model = fit_families(docs, id_col, text_col)
    signed = docs.where(has_sign(F.col(text_col)))
    single = paragraphs(signed, id_col, text_col).where(has_sign(F.col("text"))).select(
        "id", "paragraph", words(F.col("text")).alias("words"), F.array().cast("array<string>").alias("line")
    )
    maybe = materialize(single.unionByName(wrapped_notices(signed, id_col, text_col)), "licences")
    found = maybe.withColumn("found", known_stretches(F.col("words"))).where(F.size("found") > 0)
    # A line that has a notice of the family by itself is a paragraph already.
    own = found.withColumn("own", F.transform(known_stretches(F.col("line")), lambda f: f["family"]))
    stretches = own.select("id", "paragraph", "own", F.explode("found").alias("found")).where(
        ~F.array_contains("own", F.col("found.family"))
    ).select("id", "paragraph", "found.family", "found.share", "found.words")
    scored = model.score(_featured(materialize(stretches, "licences")))
    return scored.where((F.col("predicted") == F.col("family")) & (F.col("chance") >= model.threshold)).select(
        F.col("id").alias(id_col), "paragraph", "family", "probability", F.col("share").alias("overlap")
    )


def document_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return find_licences(read_table(spark, data_dir, "documents"))
