"""Fingerprints against plain Python."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from flightnet.llm import spots


def plain(text: str | None) -> set:
    words = re.sub(r"[^\w]+|_", " ", (text or "").lower()).split()
    found, run = set(), []
    content = [(i, w) for i, w in enumerate(words) if w not in spots.COMMON_WORDS or i == len(words) - 1]
    for k, (i, w) in enumerate(content):
        run = words[content[k - 1][0] + 1 if k else 0 : i]
        if run:
            found.add((*run, w, content[k + 1][1] if k + 1 < len(content) else ""))
    return found or {text or ""}


def test_likeness(spark):
    texts = [None, "", "no anchors here", "The cat sat on the mat, and the dog of the house ran to a tree.", "The cat sat on the mat, and the dog of the house ran to a bush", "of", "the of", "12 $$ ##", "é la maison; de la ville " * 50]
    rows = [(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, j int, a string, b string").select("*", spots.signatures(F.col("a")).alias("x"), spots.signatures(F.col("b")).alias("y"))
    for r in df.select("*", spots.likeness(F.col("x"), F.col("y")).alias("s"), spots.alike(F.col("x"), F.col("y"), 0.5).alias("near"), spots.length_class(F.col("x"), 0.5).alias("cx"), spots.length_class(F.col("y"), 0.5).alias("cy")).collect():
        a, b = plain(r.a), plain(r.b)
        assert abs(r.s - len(a & b) / len(a | b)) < 1e-9, (r.a, r.b)
        assert r.near == (r.s >= 0.5) and (not r.near or abs(r.cx - r.cy) <= 1)


@pytest.mark.parametrize("threshold", [0.8, 0.5, 0.1])
def test_finds_all_alike_texts(spark, threshold, monkeypatch):
    # Texts made up for the test: edited and exact copies, of many lengths.
    rng = random.Random(4)
    part = lambda: f"{rng.choice(['the', 'of the', 'in', 'and'])} {''.join(rng.choices('xyzvw', k=3))} {''.join(rng.choices('xyzvw', k=2))}"
    texts = [None, "", "no anchors here", "no anchors here"]
    for _ in range(12):
        parts = [part() for _ in range(rng.choice([1, 2, 5, 10, 60]))]
        texts += [" ".join(p for p in parts if rng.random() < kept) for kept in (1, 1, 0.95, 0.9, 0.7, 0.5)]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[5])], "doc_id long, text string")
    sets = [plain(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if j != i and len(a & b) / len(a | b) >= threshold] for i, a in enumerate(sets)]
    want = {}
    for i in range(len(texts)):
        group, ahead = set(), [i]
        while ahead:
            group.add(k := ahead.pop())
            ahead += set(near[k]) - group
        want[i] = (min(group), len(near[i]))
    for block in (spots.BLOCK, 3):
        monkeypatch.setattr(spots, "BLOCK", block)
        rows = spots.alike_texts(docs, threshold=threshold).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == want | {None: (None, 0)} and len(rows) == len(texts) + 1
    assert spots.alike_texts(docs.limit(0)).count() == 0


def test_next_document(spark):
    for ids in ([5], [3, 9], [40, -7, 12, 10**12, 8, 0, 3, 11, 99, 100], []):
        docs = spark.createDataFrame([(i, str(i), 1) for i in ids], "doc_id long, text string, range int")
        for ranges in (1, 4):
            got = {r.doc_id: r.next_text for r in spots.with_next(docs, ranges).collect()}
            down = sorted(ids, reverse=True)
            assert got == {a: str(b) for a, b in zip(down, down[1:] + down[:1], strict=True)}
