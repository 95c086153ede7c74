"""The licence classifier on notices it has not seen word for word, and on odd rows."""

from __future__ import annotations

from flightnet.llm import licences


def test_finds_notices_and_leaves_prose(spark, sf01):
    corpus = spark.read.parquet(f"{sf01}/documents.parquet")
    model = licences.train(corpus)
    # Texts made up for the test.
    texts = {
        "apache": "prose before\nThis file is licensed under the Apache License, Version 2.0\nmore prose",
        "gpl": "This program is licensed under the GNU General Public License, Version 2.",
        "mit": "It is released under the MIT License.",
        "creative commons": "licensed under CC BY-NC 3.0.",
        "": "The committee released a new version.\n\nNothing here is licensed, they said.",
    }
    rows = [(i, t, "x", 1) for i, t in enumerate(texts.values())] + [(90, None, "x", 1), (91, "", "x", 1), (92, "word " * 50_000, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms string, label int")
    got = {(r.doc_id, r.family) for r in licences.licence_notices(docs, *model).where("confirmed").collect()}
    assert got == {(i, f) for i, f in enumerate(texts) if f}
    found = licences.licence_notices(corpus, *model).where("confirmed")
    assert found.count() == licences.paragraphs(corpus).where("text rlike '(?i)licen[cs]ed under|released under the'").count()


def test_other_families_and_unknown_ones(spark, sf01):
    # Notices as projects write them, and made-up licence names for the test.
    texts = {
        "Released under the ISC License.": "isc",
        "Made available under the terms of the Eclipse Public License 2.0": "epl",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "It is released under the zlib License.": "zlib",
        "Released under the Sleepyhead License.": "unknown",
        "Licensed under the Wobbly Teapot License, Version 7.0.": "unknown",
        "SPDX-License-Identifier: Teapot-1.0": "unknown",
        "The committee released a new version.": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = licences.train(spark.read.parquet(f"{sf01}/documents.parquet"))
    found = licences.licence_notices(docs, *model).collect()
    assert {r.text: r.family for r in found} == {t: f for t, f in texts.items() if f}
    assert all(r.confirmed == (r.family != "unknown") for r in found)


def test_learns_ordinary_lines_of_the_whole_corpus(spark):
    # Lines made up for the test: two sources, one after the other.
    docs = spark.range(8000).selectExpr("id AS doc_id", "concat(if(id < 4000, 'early', 'late'), ' line ', id) AS text")
    learnt = licences.examples(docs).where("text LIKE '% line %'")
    assert learnt.count() == licences.ORDINARY and learnt.where("text LIKE 'late%'").count() > 1000


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licences.licence_notices(docs, *licences.train(docs)).count() == 0
