"""Licence notices in documents: places with known wording, confirmed by a trained classifier.

A multinomial logistic regression over sparse word n-grams tells licence families apart, with one more
class for everything else. It learns from known notices in several wordings and from paragraphs of the
documents themselves. How sure a prediction must be is calibrated on paragraphs kept out of the fit. It
judges the places that hold most of the wording of a notice, wherever lines break: a text's words are
searched in overlapping runs. Everything is DataFrame functions and Spark's own machine learning.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcontours.llm.sampling import lowest_hashes
from zipcontours.session import cut_lineage

#: Usual wordings of licence notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ],
    "MIT": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",
    ],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0-only",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2",
    ],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "BSD-3-Clause": [
        "licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "MPL-2.0": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY-4.0": ["licensed under CC BY 4.0", "under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["licensed under CC BY-SA 4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["licensed under CC BY-NC 4.0", "under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["dedicated to the public domain under CC0 1.0", "SPDX-License-Identifier: CC0-1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
#: What may stand before a notice, and sentences about licences that are none; both made up.
LEADS = ["", "This work is", "This project is", "The source code is released", "Copyright by the authors.", "All files are"]
OTHERS = ["A driving licence is needed to rent a car.", "The software is released every year.", "The public library is free.",
          "Ask the authors for permission to use this work.", "The council voted on a general licence for restaurants."]

UNKNOWN = "unknown"
#: Documents whose paragraphs serve as examples of text without a licence, at most.
MAX_SAMPLE_DOCS = 1000
#: Share of other paragraphs that may be taken for a licence before the wording is compared.
FALSE_SHARE = 0.001
#: Share of a notice's word pairs that a place must hold.
MIN_WORDING = 0.8


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Adjacent words, each pair once."""
    return F.when(F.size(words) > 1, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1)))))


def paragraphs(docs: DataFrame) -> DataFrame:
    """The lines of every whole text that hold a word: ``doc_id``, ``paragraph`` (its number, from 0) and
    ``words``."""
    # Split before the rows are made, so that no later filter splits the text again.
    lines = F.transform(F.split("text", "\n"), _words)
    return docs.select("doc_id", F.posexplode(lines).alias("paragraph", "words")).where(F.size("words") > 0)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _reach(n_words: int) -> int:
    """Words among which a notice of ``n_words`` must stand: some may be added, as in ``(the "Software")``."""
    return n_words + n_words // 4 + 2


def word_runs(docs: DataFrame, telling: Column, step: int, length: int) -> DataFrame:
    """Runs of ``length`` words, one from every ``step``-th word of the whole text, that hold a ``telling`` word:
    ``doc_id``, ``_doc`` (a number of the row) and ``run`` (``first``, the place of its first word; ``words``;
    ``lines``, the line of each word, from 0)."""
    def runs(lines: Column) -> Column:
        numbers = F.flatten(F.transform(lines, lambda x, i: F.array_repeat(i, F.size(x))))
        return _let(F.struct(F.flatten(lines).alias("words"), numbers.alias("lines")), lambda t: F.filter(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(t["words"]) - 1, F.lit(0)), F.lit(step)), lambda i: F.struct(
                i.alias("first"), F.slice(t["words"], i + 1, length).alias("words"), F.slice(t["lines"], i + 1, length).alias("lines"))),
            lambda x: F.arrays_overlap(x["words"], telling)))

    lines = F.transform(F.split("text", "\n"), _words)
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_doc")).select(
        "doc_id", "_doc", F.explode(_let(lines, runs)).alias("run"))


def _pairs_of(notice: str) -> list[tuple[str, str]]:
    return list(dict.fromkeys(itertools.pairwise(re.findall(r"[a-z0-9]+", notice.lower()))))


def _notice_pairs(notice: str) -> Column:
    return F.array(*[F.lit(" ".join(x)) for x in _pairs_of(notice)])


def telling_words(notices: Iterable[str]) -> list[str]:
    """Words of which a text needs at least one to hold ``MIN_WORDING`` of any notice: without them,
    too few of each notice's word pairs are left. Words of few notices come first, then long ones."""
    telling: set[str] = set()
    paired = [_pairs_of(n) for n in notices]
    uses = Counter(w for pairs in paired for w in set(itertools.chain(*pairs)))
    for pairs in paired:
        words = sorted(set(itertools.chain(*pairs)), key=lambda w: (uses[w], -len(w), w))
        while sum(telling.isdisjoint(pair) for pair in pairs) >= MIN_WORDING * len(pairs):
            telling.add(next(w for w in words if w not in telling))
    return sorted(telling)


def _share_held(pairs: Column, notices: Column) -> Column:
    """The largest share of one notice's word pairs that are among ``pairs``."""
    return F.coalesce(F.array_max(F.transform(notices, lambda n: F.size(F.array_intersect(n, pairs)) / F.size(n))), F.lit(0.0))


class LicenceModel:
    """The fitted classifier and how sure it must be."""

    def __init__(self, stages: PipelineModel, least: float):
        self.stages, self.least = stages, least
        self.families = [*NOTICES, UNKNOWN]

    def predicted(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``words``) with the likeliest licence ``family`` and its ``probability``."""
        out = self.stages.transform(rows).withColumn("_p", F.slice(vector_to_array("probability"), 1, len(NOTICES)))
        best = F.array_max("_p")
        return (out.withColumns({"probability": best, "family": F.get(
            F.array(*map(F.lit, NOTICES)), F.array_position("_p", best).cast("int") - 1)})
            .drop("_p", "_pairs", "_one", "_two", "_features", "rawPrediction", "prediction"))


def learn_licences(docs: DataFrame, max_sample_docs: int = MAX_SAMPLE_DOCS) -> LicenceModel:
    """Fit on the known notices and on paragraphs of at most ``max_sample_docs`` documents, taken by a hash
    of their id. Paragraphs with the wording of a notice, or of a part of one, are no examples of other text."""
    spark = docs.sparkSession
    labels = {f: float(i) for i, f in enumerate([*NOTICES, UNKNOWN])}
    known = [(labels[f], f"{lead} {text}") for f, texts in NOTICES.items() for text in texts for lead in LEADS]
    known += [(labels[UNKNOWN], text) for text in OTHERS]
    notices = spark.createDataFrame(known, "label double, text string").select("label", _words(F.col("text")).alias("words"))

    sample = lowest_hashes(docs.select("doc_id", "text"), docs.count(), max_sample_docs)
    every = F.array(*[_notice_pairs(t) for texts in NOTICES.values() for t in texts])
    paired = cut_lineage(paragraphs(sample).withColumn("_own", _pairs(F.col("words"))))
    part = F.coalesce(F.array_max(F.transform(every, lambda n: F.size(F.array_intersect(n, F.col("_own"))))) / F.size("_own"), F.lit(0.0))
    other = paired.where((_share_held(F.col("_own"), every) < 0.5) & (part < 0.5)).select(
        F.lit(labels[UNKNOWN]).alias("label"), "words", (F.pmod(F.xxhash64("words"), F.lit(2)) == 0).alias("held_out")).cache()

    steps = [NGram(n=2, inputCol="words", outputCol="_pairs"),
             HashingTF(numFeatures=1 << 11, binary=True, inputCol="words", outputCol="_one"),
             HashingTF(numFeatures=1 << 12, binary=True, inputCol="_pairs", outputCol="_two"),
             VectorAssembler(inputCols=["_one", "_two"], outputCol="_features")]
    features = PipelineModel(steps)
    rows = notices.unionByName(other.where(~F.col("held_out")).drop("held_out")).coalesce(1)
    fitted = LogisticRegression(featuresCol="_features", regParam=1e-4, maxIter=30, family="multinomial").fit(
        features.transform(rows).cache())
    model = LicenceModel(PipelineModel([*steps, fitted]), 0.5)
    sure = model.predicted(other.where("held_out").drop("label")).agg(
        F.percentile("probability", F.lit(1 - FALSE_SHARE)).alias("p")).first()["p"]
    model.least = min(max(sure or 0.0, 0.5), 0.9)
    return model


def _places(run: Column, notice: Column, step: int) -> Column:
    """Where among the first ``step`` words of a run a notice may start: ``start``, ``line``, ``wording`` and the
    ``words`` up to its last known pair."""
    words = run["words"]
    pairs = F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1)))

    def place(own: Column, i: Column) -> Column:
        here = F.slice(own, i + 1, notice["reach"] - 1)
        known = F.filter(F.transform(here, lambda x, j: F.when(F.array_contains(notice["pairs"], x), j)), lambda j: j.isNotNull())
        return F.struct((run["first"] + i).alias("start"), F.get(run["lines"], i).alias("line"),
                        (F.size(F.array_intersect(notice["pairs"], here)) / F.size(notice["pairs"])).alias("wording"),
                        F.slice(words, i + 1, F.coalesce(F.array_max(known), F.lit(0)) + 2).alias("words"))

    return _let(pairs, lambda own: F.filter(F.transform(
        F.filter(F.sequence(F.lit(0), F.least(F.lit(step), F.size(own)) - 1), lambda i: F.array_contains(notice["pairs"], F.get(own, i))),
        lambda i: place(own, i)), lambda x: x["wording"] >= MIN_WORDING))


def _apart(places: Column) -> Column:
    """Of places sorted by ``start``, those that begin after the notice before them."""
    none = F.filter(places, lambda x: F.lit(False))
    return F.aggregate(places, none, lambda a, x: F.when(
        (F.size(a) == 0) | (x["start"] >= F.get(a, F.size(a) - 1)["start"] + F.get(a, F.size(a) - 1)["n_words"]),
        F.concat(a, F.array(x))).otherwise(a))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``paragraph`` (the line where it starts, from 0), ``family`` (SPDX
    identifier), ``probability`` and ``wording``, the share of a known notice that it holds. Notices may go on
    over any number of lines. NULL and blank texts have none."""
    known = [(f, n, len(re.findall(r"[a-z0-9]+", n.lower()))) for f, texts in NOTICES.items() for n in texts]
    step = max(n for _, _, n in known)
    telling = F.array(*map(F.lit, telling_words(n for _, n, _ in known)))
    notices = F.array(*[F.struct(F.lit(f).alias("of"), F.lit(n).alias("n_words"), F.lit(_reach(n)).alias("reach"),
                                 _notice_pairs(text).alias("pairs")) for f, text, n in known])
    held = _let(_pairs(F.col("run.words")), lambda own: F.filter(
        notices, lambda n: F.size(F.array_intersect(n["pairs"], own)) >= MIN_WORDING * F.size(n["pairs"])))
    # A notice that starts within the first ``step`` words of a run ends within the run.
    likely = word_runs(docs, telling, step, step + _reach(step)).select("doc_id", "_doc", "run", F.explode(held).alias("notice"))
    places = likely.select("doc_id", "_doc", "notice.of", "notice.n_words", F.inline(_places(F.col("run"), F.col("notice"), step)))
    found = model.predicted(places).where((F.col("probability") >= model.least) & (F.col("family") == F.col("of")))
    each = found.groupBy("_doc", "family").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(
        F.struct("start", "n_words", "line", "probability", "wording"))).alias("places"))
    return each.select("doc_id", "family", F.inline(_apart(F.col("places")))).select(
        "doc_id", F.col("line").alias("paragraph"), "family", "probability", "wording")
