"""The corpus pipeline on a small folder and on odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_whole_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = corpus_pipeline.run(spark, folder).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        assert len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_stages_take_odd_rows(spark, data_root):
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(80))
    same = prose()
    # Texts made up for the test; nulls in every column, copies, repeated rows and an extra column.
    rows = [(1, same, "en", "a"), (2, same, None, "a"), (2, same, None, "a"), (3, None, "en", None), (4, "", None, None), (None, prose(), "en", "a"), (5, prose() * 400, "en", "a"), (6, prose(), "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").select("*", F.length("text").cast("long").alias("n_chars"), F.lit(7).alias("distance"))
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), f"{data_root}/sf0.001")
        assert empty.count() == 0
        kept = stage(spark, docs, f"{data_root}/sf0.001")
        if name != "packing":
            assert kept.columns == docs.columns
        if name == "near copies":
            assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 6]
        if name == "quality rules":
            assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 2, 6]


def test_near_copies_with_shared_and_missing_ids(spark):
    rng = random.Random(7)
    # Texts made up for the test.
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(4))
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (None, c), (None, c), (None, c + " more"), (None, a), (2, d), (3, d)], "doc_id long, text string")
    kept = [(r.doc_id, r.text.removesuffix(" more")) for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (None, c), (2, d)], key=str)


def test_passages_of_just_over_fifty_words_go(spark):
    rng = random.Random(8)
    # Texts made up for the test: each of two passages stands in two documents, amid prose of their own.
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))
    passages = [prose(51), prose(60)]
    docs = [(i, prose(80), passages[i % 2] if i < 4 else "", prose(80)) for i in range(8)]
    table = spark.createDataFrame([(i, f"{a} {shared} {b}") for i, a, shared, b in docs], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, table, "").collect()}
    for i, a, shared, b in docs:
        assert kept[i] == (a + b if shared else f"{a}  {b}")
