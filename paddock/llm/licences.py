"""Licence notices in text: a trained paragraph classifier, confirmed by comparison with known notices."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import feed_path, shared_dir

# Notices by which the licences of each family are granted.
NOTICES = {
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License",
        "This project is released under the Apache 2.0 license",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "Distributed under the 3-clause BSD license",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL v3",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "agpl": [
        "This program is licensed under the GNU Affero General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License, Version 2.0"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "public-domain": ["This work is dedicated to the public domain under CC0 1.0", "This is free and unencumbered software released into the public domain"],
}
# Short names under which licences are granted, and their identifiers in source files.
SHORT_NAMES = {
    "mit": ["MIT License"],
    "apache": ["Apache License", "Apache License 2.0", "Apache 2.0 license"],
    "bsd": ["BSD license", "BSD 3-Clause License", "BSD 2-Clause License"],
    "gpl": ["GPL", "GNU GPL", "GNU General Public License"],
    "lgpl": ["LGPL", "GNU LGPL", "GNU Lesser General Public License"],
    "agpl": ["AGPL", "GNU AGPL", "GNU Affero General Public License"],
    "mpl": ["MPL", "Mozilla Public License"],
}
IDENTIFIERS = {
    "mit": ["MIT"],
    "apache": ["Apache-2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "gpl": ["GPL-2.0", "GPL-3.0"],
    "lgpl": ["LGPL-2.1", "LGPL-3.0"],
    "agpl": ["AGPL-3.0"],
    "mpl": ["MPL-2.0"],
    "cc-by": ["CC-BY-4.0"],
    "cc-by-sa": ["CC-BY-SA-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}
# A grant by short name counts wherever all of it stands.
GRANTS = {
    family: [f"SPDX-License-Identifier: {i}" for i in ids] + [f"{verb} under the {name}" for verb in ("Licensed", "Released", "Distributed") for name in SHORT_NAMES.get(family, [])]
    for family, ids in IDENTIFIERS.items()
}
# A licence's title counts only as a line of its own: elsewhere it may be a mere mention.
TITLES = {
    "mit": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "apache": ["Apache License", "Apache License, Version 2.0"],
    "bsd": ["BSD 2-Clause License", "BSD 3-Clause License"],
    "gpl": ["GNU General Public License"],
    "lgpl": ["GNU Lesser General Public License"],
    "agpl": ["GNU Affero General Public License"],
    "mpl": ["Mozilla Public License", "Mozilla Public License Version 2.0"],
}
# Sentences that speak of licences without granting a known one.
OTHER = [
    "See the license file for more information about the terms of use",
    "You need a driving license to rent a car in this country",
    "All rights reserved, no part of this work may be copied without permission",
    "Licensed under the terms of our own agreement with the customer",
    "The general public is free to use the library during the opening hours",
    "This version of the software is distributed with the source code of the program",
    "The public license of the station was released under the new law",
    "SPDX-License-Identifier: LicenseRef-Proprietary",
    "Distributed under the old name until the end of the year",
]
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)
LONGEST = max(len(re.findall(r"\w+", s)) for sentences in NOTICES.values() for s in sentences)

SAMPLE_DOCUMENTS = 200
VARIANTS = 24  # copies of each sentence with some words left out, for training and calibration
MIN_PROBABILITY = 0.5
MIN_SHARE = 0.6


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(text: Column) -> Column:
    """Neighbouring words of a text in lower case, punctuation left out."""
    return _pairs(_words(text))


def _pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, 1_000_000_000), lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))


@dataclass
class LicenceModel:
    """Weights of each word pair for each family, notices by pair, and the calibration of the unknown class."""

    pairs: DataFrame  # (pair, weights, notices): bounded by NOTICES
    known: list[str]
    intercepts: list[float]
    slope: float
    offset: float
    sizes: list[tuple[str, int, str]]  # family, number of pairs and kind (notice, grant or title) of each notice


def _sentences(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    structs = [F.struct(F.lit(f).alias("family"), F.lit(s).alias("text"), F.lit(n).alias("notice")) for f, s, n in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def fit_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> LicenceModel:
    """Fit on the known notices and, as the unknown class, on OTHER and the paragraphs of at most
    SAMPLE_DOCUMENTS documents that do not mention a licence. Odd variants train the classifier,
    even ones calibrate it."""
    spark = docs.sparkSession
    shared_dir(spark)
    kinds = {"notice": NOTICES, "grant": GRANTS, "title": TITLES}
    listed = [(f, s, kind) for kind, table in kinds.items() for f, sentences in table.items() for s in sentences]
    notices = _sentences(spark, [(f, s, n) for n, (f, s, _) in enumerate(listed)])
    by_notice = notices.select("family", "notice", F.explode(F.array_compact(F.array_distinct(word_pairs(F.col("text"))))).alias("pair")).checkpoint()
    found = {r.pair: r.notices for r in by_notice.groupBy("pair").agg(F.collect_list("notice").alias("notices")).collect()}
    known = sorted(found)
    counts = {r.notice: r["count"] for r in by_notice.groupBy("notice").count().collect()}

    sample = docs.where(F.col(text).isNotNull()).select(F.xxhash64(key, text).alias("order"), F.col(text).alias("text")).orderBy("order", "text")
    ordinary = sample.limit(SAMPLE_DOCUMENTS).select(F.explode(F.split("text", "\n")).alias("text")).where(~F.lower("text").rlike("licen[cs]e|cc by"))
    examples = notices.select("family", "text").unionByName(_sentences(spark, [(UNKNOWN, s, 0) for s in OTHER]).select("family", "text"))
    variant = F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("variant")
    examples = examples.select("family", F.split("text", " ").alias("words"), variant)
    # Variants 0 and 1 are whole; the others lack about one word in eight.
    kept = F.filter("words", lambda w: (F.col("variant") < 2) | (F.pmod(F.xxhash64(w, F.col("variant")), F.lit(8)) > 0))
    examples = examples.select("family", F.array_join(kept, " ").alias("text"), "variant")
    examples = examples.unionByName(ordinary.select(F.lit(UNKNOWN).alias("family"), "text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("variant")))
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
    rows = examples.select(label.cast("double").alias("label"), F.array_compact(word_pairs(F.col("text"))).alias("pairs"), "variant")
    # A short notice that lacks words may have nothing left to learn its family from.
    rows = rows.where((F.col("label") == 0) | F.arrays_overlap("pairs", F.array(*map(F.lit, known)))).checkpoint()
    vectors = CountVectorizerModel.from_vocabulary(known, inputCol="pairs", outputCol="features")
    vectors.setBinary(True)
    ready = vectors.transform(rows)
    model = LogisticRegression(regParam=1e-3, maxIter=60, family="multinomial").fit(ready.where("variant % 2 = 1"))
    # The margin of the best family over the unknown class, turned into a probability on rows not trained on.
    raw = vector_to_array("rawPrediction")
    margin = F.array_max(F.slice(raw, 2, len(FAMILIES))) - F.get(raw, F.lit(0))
    margins = model.transform(ready.where("variant % 2 = 0")).select(margin.alias("margin"), (F.col("label") > 0).cast("double").alias("label"))
    calibrated = LogisticRegression(regParam=1e-3).fit(VectorAssembler(inputCols=["margin"], outputCol="features").transform(margins))
    weights = model.coefficientMatrix.toArray().T.tolist()
    entries = [F.struct(F.lit(p).alias("pair"), F.array(*map(F.lit, w)).alias("weights"), F.array(*map(F.lit, found[p])).alias("notices")) for p, w in zip(known, weights)]
    return LicenceModel(
        spark.range(1).select(F.inline(F.array(*entries))).checkpoint(),
        known,
        model.interceptVector.toArray().tolist(),
        float(calibrated.coefficients[0]),
        float(calibrated.intercept),
        [(f, counts[n], kind) for n, (f, _, kind) in enumerate(listed)],
    )


def _spans(docs: DataFrame, known: list[str], least: int, key: str, text: str) -> DataFrame:
    """(key, first, last, alone, hits): lines, alone and joined with those after them, that hold at least ``least``
    known pairs, and single lines of known pairs only, for which ``alone`` is the number of pairs.

    Lines are joined up to the next one without words, and as long as those between the
    first and the last have no more words than the longest notice.
    """
    words = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.transform(F.split(text, "\n"), _words).alias("words"))

    def marked(line: Column, i: Column) -> Column:
        # The pair across the line's end counts only where the next line is joined.
        across = F.concat(F.slice(line, -1, 1), F.slice(F.coalesce(F.get("words", i + 1), F.array().cast("array<string>")), 1, 1))
        return F.struct(
            F.array_distinct(F.filter(_pairs(line), lambda p: p.isin(known))).alias("own"),
            F.filter(_pairs(across), lambda p: p.isin(known)).alias("across"),
            F.size(line).alias("n"),
        )

    def hits(lines: Column) -> Column:
        inner = F.slice(lines, 1, F.size(lines) - 1)
        return F.array_distinct(F.concat(F.flatten(F.transform(lines, lambda x: x["own"])), F.flatten(F.transform(inner, lambda x: x["across"]))))

    lines = words.select("key", F.transform("words", marked).alias("lines"))
    reach = lambda i: F.slice("lines", i + 1, LONGEST + 2)
    begins = lambda i: F.size(F.get("lines", i)["own"]) + F.size(F.get("lines", i)["across"]) > 0
    only_known = lambda line: (line["n"] > 1) & (F.size(line["own"]) >= line["n"] - 1)
    enough = lambda i: only_known(F.get("lines", i)) | (F.size(hits(reach(i))) >= least)
    starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.when(begins(i), enough(i)).otherwise(False))
    starts = F.transform(starts, lambda i: F.struct(i.alias("first"), reach(i).alias("lines")))
    # Stored, as a filter on the exploded rows would otherwise work out every line anew for each line.
    starts = lines.select("key", starts.alias("starts")).checkpoint().select("key", F.inline("starts"))

    def joins(more: Column) -> Column:
        between = F.aggregate(F.slice("lines", 2, F.greatest(more - 1, F.lit(0))), F.lit(0), lambda n, x: n + x["n"])
        return F.forall(F.slice("lines", 1, more + 1), lambda x: x["n"] > 0) & (between <= LONGEST)

    ends = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), joins)
    joined = starts.select("key", "first", "lines", F.explode(ends).alias("more"))
    alone = F.when((F.col("more") == 0) & only_known(F.get("lines", F.lit(0))), F.get("lines", F.lit(0))["n"] - 1).otherwise(0)
    found = joined.select(
        "key", "first", (F.col("first") + F.col("more")).alias("last"), alone.alias("alone"), hits(F.slice("lines", F.lit(1), F.col("more") + 1)).alias("hits")
    )
    return found.where((F.size("hits") >= least) | (F.col("alone") > 0))


def _apart(spans: DataFrame) -> DataFrame:
    """Of spans that overlap, the single lines, then those with the largest share of a notice, then the shortest."""
    order = F.struct((F.col("last") > F.col("first")).alias("joined"), (-F.col("share")).alias("less"), (F.col("last") - F.col("first")).alias("more"), "first", "last", "family", "probability", "share")
    listed = spans.groupBy("key").agg(F.array_sort(F.collect_list(order)).alias("spans"))

    def add(taken: Column, one: Column) -> Column:
        overlaps = F.exists(taken, lambda t: (t["first"] <= one["last"]) & (one["first"] <= t["last"]))
        return F.when(overlaps, taken).otherwise(F.array_append(taken, one))

    return listed.select("key", F.inline(F.aggregate("spans", F.slice("spans", 1, 0), add)))


def licence_notices(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, paragraph, family, probability, notice_share) for every paragraph that grants a known licence.

    A paragraph is a line, numbered from 0, or several that a notice is wrapped over, with
    the number of the first. It counts if the classifier prefers its family
    to all others and to the unknown class with MIN_PROBABILITY, and if it has MIN_SHARE of
    the word pairs of one of the family's notices, all those of a short grant such as an
    SPDX line, or is a licence's title and nothing else. Null and empty texts grant nothing,
    repeated rows count once, and an empty table gives no rows.
    """
    # A confirmed paragraph that is no title has at least this many known pairs.
    least = min(math.ceil(MIN_SHARE * size) if kind == "notice" else size for _, size, kind in model.sizes if kind != "title")
    span = ["key", "first", "last", "alone"]

    def share(n: int, size: int, kind: str) -> Column:
        found = F.col(f"n{n}")
        if kind == "notice":
            return found / size
        return F.when((found == size) & (F.lit(kind == "grant") | (F.col("alone") == size)), 1.0).otherwise(0.0)

    pairs = _spans(docs, model.known, least, key, text).select(*span, F.explode("hits").alias("pair")).distinct()
    scores = [F.sum(F.get("weights", F.lit(k))).alias(f"w{k}") for k in range(len(FAMILIES))]
    shared = [F.count_if(F.array_contains("notices", n)).alias(f"n{n}") for n in range(len(model.sizes))]
    sums = pairs.join(F.broadcast(model.pairs), "pair").groupBy(*span).agg(*scores, *shared)
    ranked = F.array_max(
        F.array(
            *[
                F.struct(
                    (F.col(f"w{k}") + model.intercepts[k]).alias("score"),
                    F.lit(family).alias("family"),
                    F.greatest(F.lit(0.0), *[share(n, size, kind) for n, (f, size, kind) in enumerate(model.sizes) if f == family]).alias("share"),
                )
                for k, family in enumerate(FAMILIES)
                if k
            ]
        )
    )
    best = sums.select("key", "first", "last", ranked.alias("best"), (F.col("w0") + model.intercepts[0]).alias("none"))
    probability = 1 / (1 + F.exp(-(model.slope * (F.col("best.score") - F.col("none")) + model.offset)))
    granted = best.select("key", "first", "last", "best.family", probability.alias("probability"), "best.share").where(
        (F.col("probability") >= MIN_PROBABILITY) & (F.col("share") >= MIN_SHARE)
    )
    return _apart(granted).select(F.col("key").alias(key), F.col("first").alias("paragraph"), "family", "probability", F.col("share").alias("notice_share"))


def run_document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that grants a known licence."""
    docs = spark.read.parquet(feed_path(tables_dir, "documents"))
    return licence_notices(docs, fit_licences(docs))
