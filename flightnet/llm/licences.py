"""Licence notices in texts, found by a trained paragraph classifier.

A multinomial logistic regression over hashed one- and two-word terms tells licence
families and an unknown class apart. It learns from the notices below, thinned at
random so that altered wording is still known, and from ordinary paragraphs of the
corpus. Its probabilities are calibrated on paragraphs held out from training, and a
prediction counts as confirmed if the paragraph also shares enough terms with one of
the family's notices. Everything is column expressions and Spark's own learner.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What projects write to state their licence.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "artistic": (
        "Released under the Artistic License 2.0.",
        "SPDX-License-Identifier: Artistic-2.0",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL-1.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "creative commons": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "eupl": (
        "Licensed under the European Union Public Licence, EUPL 1.2.",
        "SPDX-License-Identifier: EUPL-1.2",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, Version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
        "SPDX-License-Identifier: Unlicense",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
        "Released under the zlib License.",
        "SPDX-License-Identifier: Zlib",
    ),
}
# A notice of a family holds one of these; without them it may be one of a family not known here.
MARKS = {
    "apache": r"\bapache\b",
    "artistic": r"\bartistic\b",
    "boost": r"\bboost\b|\bbsl\b",
    "bsd": r"\bbsd\b|redistribution and use|source and binary",
    "creative commons": r"creative commons|\bcc\b|\bcc0\b",
    "epl": r"\beclipse\b|\bepl\b",
    "eupl": r"\beuropean union\b|\beupl\b",
    "gpl": r"general public|\b[al]?gpl",
    "isc": r"\bisc\b|permission to use",
    "mit": r"\bmit\b|hereby granted, free|any person obtaining",
    "mpl": r"\bmozilla\b|\bmpl\b",
    "unlicense": r"\bunlicen[cs]e\b|\bunencumbered\b",
    "zlib": r"\bzlib\b|granted to anyone|alter it",
}
# What grants a licence, whichever it is.
GRANT = (
    r"(?i)\blicen[cs]ed (to you )?under\b|\b(released|distributed|available|published|provided|covered) (under|by) .{0,80}\blicen[cs]e\b"
    r"|SPDX-License-Identifier|\bpermission (is|to) .{0,120}\bgranted\b|\bpermission is (hereby )?granted\b|\bredistribut\w+ .{0,80}\bpermitted\b|\bredistribute it\b"
)
# Sentences that speak of licences or permission without granting any.
OTHER = (
    "The driver had to show a valid licence before the race.",
    "The new version was released under great pressure.",
    "All rights reserved.",
    "The general public was permitted to use the source of the river.",
    "Copyright is a subject the committee will discuss this year.",
    "The software is free for students of the university.",
)
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)
# Each notice is learnt in so many thinned forms, one word in eight missing.
FORMS = 40
# At most so many corpus paragraphs are learnt as unknown.
ORDINARY = 3000
TERMS = 1 << 14
LEAST_PROBABILITY = 0.5
LEAST_SHARED = 0.5


def terms(paragraph: Column) -> Column:
    """The lower-cased words and word pairs of a paragraph, digits left out."""
    words = F.filter(F.split(F.lower(paragraph), r"[^\p{L}]+"), lambda w: w != "")
    pairs = lambda ws: F.concat(ws, F.transform(ws, lambda w, i: F.concat_ws(" ", w, F.get(ws, i + 1))))
    return F.array_distinct(F.transform(F.array(words), pairs)[0])


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its place from 0) and ``text`` of every line with a letter."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")).where(F.col("text").rlike(r"\p{L}"))


def examples(docs: DataFrame) -> DataFrame:
    """Labelled paragraphs: ``text``, ``label`` (place in ``FAMILIES``) and a flag ``held`` for calibration."""
    spark = docs.sparkSession
    known = [(FAMILIES.index(f), n) for f, notices in NOTICES.items() for n in notices] + [(0, n) for n in OTHER]
    forms = spark.createDataFrame(known, "label int, text string").withColumn("form", F.explode(F.sequence(F.lit(0), F.lit(FORMS - 1))))
    thinned = F.filter(F.split("text", " "), lambda w, i: (F.col("form") == 0) | (F.pmod(F.xxhash64(w, i, F.col("form")), F.lit(8)) != 0))
    made = forms.select("label", F.array_join(thinned, " ").alias("text"), (F.col("form") % 4 == 3).alias("held"))
    # Any paragraph without these stems is taken as ordinary; a bounded number is enough to learn the language of the corpus.
    ordinary = paragraphs(docs).where(~F.col("text").rlike(r"(?i)licen[cs]|copyright|permi(t|ss)|redistribut"))
    # They come from the whole corpus, by a hash; the share keeps twice as many as needed, so that few rows are sorted.
    place = F.xxhash64("doc_id", "paragraph", "text")
    share = min(1.0, 2 * ORDINARY / max(1, ordinary.count()))
    ordinary = ordinary.where(F.shiftrightunsigned(place, 11) <= int(share * (1 << 53))).orderBy(place).limit(ORDINARY)
    return made.unionByName(ordinary.select(F.lit(0).alias("label"), "text", (F.pmod(F.xxhash64("text"), F.lit(4)) == 3).alias("held")))


def _vectors(rows: DataFrame) -> DataFrame:
    return HashingTF(inputCol="terms", outputCol="vector", numFeatures=TERMS, binary=True).transform(rows.withColumn("terms", terms(F.col("text"))))


def _probabilities(raw: Column, temperature: float) -> Column:
    highest = F.array_max(raw)
    powers = F.transform(raw, lambda x: F.exp((x - highest) / temperature))
    return F.transform(F.array(powers), lambda p: F.transform(p, lambda x: x / F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))[0]


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the temperature at which its probabilities fit the held-out paragraphs best."""
    rows = _vectors(examples(docs)).select("label", "vector", "held").cache()
    learner = LogisticRegression(featuresCol="vector", labelCol="label", family="multinomial", regParam=0.002, maxIter=60, rawPredictionCol="raw")
    model = learner.fit(rows.where("NOT held"))
    held = model.transform(rows.where("held")).select("label", vector_to_array("raw").alias("raw"))
    tried = [2.0**k for k in range(-3, 4)]
    losses = [F.avg(-F.log(F.greatest(F.get(_probabilities(F.col("raw"), t), F.col("label")), F.lit(1e-9)))) for t in tried]
    found = held.agg(*losses).first()
    rows.unpersist()
    return model, min((loss if loss is not None else math.inf, t) for loss, t in zip(found, tried, strict=True))[1]


def licence_notices(docs: DataFrame, model: LogisticRegressionModel, temperature: float) -> DataFrame:
    """Paragraphs that read like a licence notice.

    Gives ``doc_id``, ``paragraph``, ``text``, ``family``, its ``probability``, the
    share of a notice's terms found (``shared``) and ``confirmed``. A notice that fits
    no known family has the family ``unknown`` and is never confirmed. Null and empty
    texts have no paragraphs.
    """
    scored = model.transform(_vectors(paragraphs(docs))).select("doc_id", "paragraph", "text", "terms", F.col("prediction").cast("int").alias("best"), vector_to_array("raw").alias("raw"))
    grants = F.col("text").rlike(GRANT)
    read = scored.where((F.col("best") != 0) | grants).withColumn("p", _probabilities(F.col("raw"), temperature))
    likely = (F.col("best") != 0) & (F.get("p", F.col("best")) >= LEAST_PROBABILITY)
    marked = reduce(lambda a, b: a | b, [(F.col("best") == FAMILIES.index(f)) & F.col("text").rlike(f"(?i){m}") for f, m in MARKS.items()])
    found = read.where(likely | grants).withColumn("best", F.when(likely & marked, F.col("best")).otherwise(0))
    notices = [(f, n) for f, texts in NOTICES.items() for n in texts]
    templates = docs.sparkSession.createDataFrame(notices, "family string, notice string").select("family", terms(F.col("notice")).alias("notice"))
    # The notices are the few written above.
    templates = F.broadcast(templates.groupBy("family").agg(F.collect_list("notice").alias("notices")))
    family = F.element_at(F.array(*[F.lit(f) for f in FAMILIES]), F.col("best") + 1)
    shared = F.coalesce(F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("terms"))) / F.size(n))), F.lit(0.0))
    return (
        found.withColumn("family", family)
        .join(templates, "family", "left")
        .select("doc_id", "paragraph", "text", "family", F.get("p", F.col("best")).alias("probability"), shared.alias("shared"), (shared >= LEAST_SHARED).alias("confirmed"))
    )
