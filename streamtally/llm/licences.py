"""Find licence notices: a trained paragraph classifier, confirmed by comparison with templates.

A paragraph is a line, a piece of a long line, or neighbouring ones over which a notice may be wrapped. It
is turned into hashed one- and two-word terms and given to a multinomial logistic regression over the
licence families and an ``unknown`` class. The probability that a family needs is calibrated on
paragraphs without a licence. A family counts only if the paragraph also holds one of its templates: a
name word for word, or most words of a notice with the parts that tell it from related licences. That
is cheaper to test, so only such paragraphs are classified.

The heading that both BSD licences share counts as the three-clause one.

Rules: a null or empty text has no paragraphs and no licence. Lines without words are passed over.
Notices of one family in a text share no line; of two that would, the one that ends first counts.
Repeated rows are reported as often as they occur, each with the notices of all rows of its id.
"""

from __future__ import annotations

import json
import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.tables import documents

UNKNOWN = "unknown"
#: Names by which texts call their licence; a paragraph must hold one word for word.
NAMES = {
    "MIT": ["MIT License", "Licensed under MIT"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "GPL-2.0": ["GNU GPL v2", "GNU General Public License v2", "GNU General Public License, version 2"],
    "GPL-3.0": ["GNU GPL v3", "GNU General Public License v3", "GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU LGPL v2.1", "GNU Lesser General Public License v2.1", "GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU LGPL v3", "GNU Lesser General Public License v3", "GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU AGPL v3", "GNU Affero General Public License"],
    "BSD-2-Clause": ["BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
    "proprietary": ["All rights reserved"],
}
GNU_NOTICE = "is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the Free Software Foundation, either {1}"
#: Longer notices, of which a paragraph must hold most words, and the parts that it must hold word for word.
NOTICES = [
    ("MIT", "This project is licensed under the terms of the MIT license.", ["the MIT license"]),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["hereby granted"]),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ["hereby granted"]),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", ["binary forms"]),
    *[
        (family, GNU_NOTICE.format(name, version), [name, version])
        for family, name, version in [
            ("GPL-2.0", "GNU General Public License", "version 2"),
            ("GPL-3.0", "GNU General Public License", "version 3"),
            ("LGPL-2.1", "GNU Lesser General Public License", "version 2.1"),
            ("LGPL-3.0", "GNU Lesser General Public License", "version 3"),
        ]
    ],
]
TEMPLATES = [(family, name, [name]) for family, names in NAMES.items() for name in names] + NOTICES
#: What commonly stands around a name; the classifier learns each name with these, too.
FRAMES = ["Released under the {}.", "This work is licensed under the {} International License.", "Copyright (c) 2020 The Authors. {}."]
#: Made-up paragraphs without a licence, some about licences and rights.
OTHER = [
    "He released the bird from its cage and watched it fly over the general store.",
    "She got her driving license last week and drove to the coast.",
    "The public library is open to any person free of charge.",
    "Version 3 of the plan was sent to the council under seal.",
    "The terms of the treaty were published in the spring.",
    "Under the old bridge the water is deep and cold.",
    "This work took three years and four people.",
    "A license to fish can be had at the town hall for a small fee.",
    "The foundation gave the museum permission to copy the painting.",
    "All rights and duties of members are listed in section 2.0 of the statute.",
    "The source of the river lies in the mountains.",
    "Home | About | Contact | Terms | Imprint",
    "Common attributes of the international team are listed below.",
    "The quick brown fox jumps over the lazy dog.",
    "La biblioteca pública está abierta a todas las personas.",
    "Die Arbeit wurde unter der Leitung des Instituts verfasst.",
]
TERMS = 1 << 12
#: Share of paragraphs without a licence that the classifier alone may take for one.
FALSE_ALARMS = 0.05
#: Share of a template's words that a paragraph must hold.
MIN_OVERLAP = 0.8
#: Words of the longest template: how far a wrapped notice reaches.
REACH = max(len(re.findall(r"[^\W_]+", template)) for _, template, _ in TEMPLATES)


def _phrase(text: str) -> str:
    """The words of a text in lower case, each between spaces."""
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def _cues() -> list[str]:
    """Words of which every paragraph that holds a template has at least one: the longest of each fixed part."""
    return sorted({max(_phrase(parts[0]).split(), key=len) for _, _, parts in TEMPLATES})


def _words(paragraph: Column) -> Column:
    return F.array_remove(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), "")


def _terms(paragraphs: DataFrame) -> DataFrame:
    """``paragraphs`` (``words``) with the vector ``features``."""
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(paragraphs)
    joined = pairs.withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(numFeatures=TERMS, binary=True, inputCol="terms", outputCol="features").transform(joined).drop("pairs", "terms")


class LicenceModel:
    """The fitted classifier with its families and the probability that a family needs."""

    def __init__(self, spark: SparkSession):
        self.families = [UNKNOWN, *NAMES]
        rows = [(family, text) for family, text, _ in TEMPLATES] + [(f, frame.format(name)) for f, names in NAMES.items() for name in names for frame in FRAMES]
        halves = [(UNKNOWN, " ".join(text.split()[::-2])) for _, text, _ in TEMPLATES]  # words of a notice alone are none
        known = [(float(self.families.index(family)), text) for family, text in rows + halves + [(UNKNOWN, text) for text in OTHER[::2]]]
        table = spark.createDataFrame(known, "label double, text string").coalesce(1).select("label", _words(F.col("text")).alias("words"))
        self.model = LogisticRegression(maxIter=60, regParam=0.002, family="multinomial").fit(_terms(table))
        # Sentences in all pairs, so that the words of one meet those of the others.
        pairs = [(f"{one} {other}",) for one in OTHER[1::2] for other in OTHER]
        held_out = spark.createDataFrame(pairs, "text string").coalesce(1).select(_words(F.col("text")).alias("words"))
        wrong = self.scored(held_out).select(F.array_max(F.slice("chances", 2, len(self.families))).alias("chance"))
        self.needed = wrong.agg(F.percentile("chance", F.lit(1 - FALSE_ALARMS))).first()[0]

    def scored(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs`` with ``chances``: the probability of each family."""
        scored = PipelineModel([self.model]).transform(_terms(paragraphs))
        return scored.withColumn("chances", vector_to_array("probability")).drop("features", "rawPrediction", "probability", "prediction")


def _paragraphs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Lines and joined lines that have a cue: ``doc_id``, ``text_number``, ``first``, ``last``, ``words``.

    ``last`` is exclusive. ``head`` and ``tail`` are the numbers of words from the first and the last
    line. Of these two, joined lines have only the ``REACH`` words next to the lines between them.
    """
    cues = _cues()
    text = F.coalesce(F.col(text_column), F.lit(""))
    any_cue = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(cues)})(?![\p{{L}}\p{{N}}])"
    lines = F.filter(F.transform(F.split(text, "\n"), _words), lambda words: F.size(words) > 0)
    # A long line counts as several, so that a notice isn't judged by all the words around it.
    length = REACH + 1
    pieces = F.flatten(F.transform(lines, lambda words: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(words) - 1) / length).cast("int")), lambda i: F.slice(words, i * length + 1, length))))
    out = docs.where(F.lower(text).rlike(any_cue)).select(F.col(id_column).alias("doc_id"), pieces.alias("lines"))
    out = out.withColumn("text_number", F.monotonically_increasing_id())
    out = out.withColumn("cued", F.transform("lines", lambda words: F.arrays_overlap(words, F.array(*map(F.lit, cues)))))
    opens = F.expr("flatten(transform(lines, words -> transform(words, (word, i) -> i = 0)))")
    out = out.withColumn("all_words", F.flatten("lines")).withColumn("opens", opens).drop("lines")
    # Where each line starts among all words, and where the last one ends.
    starts = "array_compact(transform(opens, (open, i) -> if(open, i, null)))"
    out = out.withColumn("starts", F.expr(f"concat({starts}, array(size(opens)))")).drop("opens")
    near = f"get(starts, last - 1) - get(starts, first + 1) <= {REACH} and array_contains(slice(cued, first + 1, last - first), true)"
    lasts = f"filter(sequence(first + 1, least(first + 2 + {REACH}, size(cued))), last -> {near})"
    head = f"if(last = first + 1, get(starts, last) - start, least(get(starts, first + 1) - start, {REACH}))"
    tail = f"if(last = first + 1, 0, least(get(starts, last) - get(starts, last - 1), {REACH}))"
    place = f"named_struct('first', first, 'last', last, 'head', {head}, 'tail', {tail})"
    places = f"flatten(transform(slice(starts, 1, size(cued)), (start, first) -> transform({lasts}, last -> {place})))"
    begin = "get(starts, p.first + 1) - p.head"
    end = "if(p.tail = 0, get(starts, p.last), get(starts, p.last - 1) + p.tail)"
    words = f"slice(all_words, {begin} + 1, {end} - ({begin}))"
    out = out.withColumn("places", F.expr(places))
    paragraphs = F.expr(f"transform(places, p -> struct(p.first, p.last, p.head, p.tail, {words} as words))")
    return out.select("doc_id", "text_number", F.inline(paragraphs))


def _with_held_families(paragraphs: DataFrame) -> DataFrame:
    """``paragraphs`` with ``held``: families of the templates that each holds, but not without its first or last line."""
    rows = []
    for family, text, parts in TEMPLATES:
        needed = [] if parts == [text] else sorted(set(_phrase(text).split()))
        rows.append({"family": family, "parts": [_phrase(part) for part in parts], "needed": needed, "least": MIN_OVERLAP * len(needed)})
    schema = "array<struct<family string, parts array<string>, needed array<string>, least double>>"
    templates = F.from_json(F.lit(json.dumps(rows)), schema)
    parts = {"whole": "words", "later": "slice(words, head + 1, size(words) - head)", "earlier": "slice(words, 1, size(words) - tail)"}
    texts = paragraphs.select("*", templates.alias("templates"), *[F.expr(f"concat(' ', array_join({part}, ' '), ' ')").alias(name) for name, part in parts.items()])

    def holds(name: str) -> str:
        return f"(forall(t.parts, part -> contains({name}, part)) and size(array_intersect(t.needed, {parts[name]})) >= t.least)"

    held = f"filter(templates, t -> {holds('whole')} and (tail = 0 or not ({holds('later')} or {holds('earlier')})))"
    return texts.withColumn("held", F.array_distinct(F.expr(f"transform({held}, t -> t.family)"))).drop("templates", *parts)


def licence_notices(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per confirmed notice: ``doc_id``, ``family``, ``chance`` and its ``words``."""
    paragraphs = _paragraphs(docs, id_column, text_column)
    paragraphs = _with_held_families(paragraphs).where(F.size("held") > 0)
    # Row numbers keep the filter above the classifier, which would otherwise run for it once more.
    scored = model.scored(paragraphs.drop("head", "tail")).withColumn("number", F.monotonically_increasing_id())
    families = F.array(*map(F.lit, model.families))
    likeliest = F.array_max(F.transform("held", lambda family: F.struct(
        F.get("chances", F.array_position(families, family).cast("int") - 1).alias("chance"), family.alias("family"))))
    found = scored.withColumn("likeliest", likeliest).where("number >= 0")
    confirmed = found.select("*", "likeliest.*").where(F.col("chance") >= model.needed)
    # By their ends, and the shortest first: each notice that shares no line with the one before it.
    notice = F.struct("last", (-F.col("first")).alias("back"), "chance", "words")
    by_text = confirmed.groupBy("doc_id", "text_number", "family").agg(F.array_sort(F.collect_list(notice)).alias("found"))
    apart = "coalesce(get(kept, size(kept) - 1).last, 0) <= -notice.back"
    kept = f"aggregate(found, slice(found, 1, 0), (kept, notice) -> if({apart}, concat(kept, array(notice)), kept))"
    return by_text.select("doc_id", "family", F.inline(F.expr(kept))).select("doc_id", "family", "chance", "words")


def licence_report(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document id: its licence ``families`` (empty: none) and number of ``notices``."""
    notices = licence_notices(docs, model, id_column, text_column)
    by_document = notices.groupBy("doc_id").agg(F.array_sort(F.collect_set("family")).alias("families"), F.count("*").alias("notices"))
    ids = docs.select(F.col(id_column).alias("doc_id"))
    return ids.join(by_document, "doc_id", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"), F.coalesce("notices", F.lit(0)).alias("notices")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families named in each whole text of ``documents``."""
    return licence_report(documents(spark, folder), LicenceModel(spark))
