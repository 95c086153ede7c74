"""The n-gram join against all pairs."""

from __future__ import annotations

import random

import pytest

from flightnet.llm import similar


def brute(rows: list[tuple[int, str | None]], threshold: float) -> dict[int, tuple[int, int]]:
    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)}

    sets = [grams(t) for _, t in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in label}
    return {rows[i][0]: (smallest[label[i]], links[i]) for i in range(len(rows))}


@pytest.mark.parametrize("block", [256, 4])
def test_links_and_classes(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rng = random.Random(4)
    prose = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("aeiou") for _ in range(n)]
    texts: list[str | None] = [None, "", " \n", "one two", "One  two", "one two three"]
    for _ in range(6):  # copies with a few words changed, made up for the test
        base = prose(150)
        for changes in (0, 0, 1, 1, 2, 3, 4, 30):
            words = list(base)
            for at in rng.sample(range(150), changes):
                words[at] = "changed"
            texts.append(" ".join(words))
    texts += [" ".join(prose(60)) for _ in range(20)]
    rows = [(500 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows] + [(None, "x", 1, 2)], "doc_id long, text string, node int, bucket int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar.similar_texts(docs, recall=0.9999999).collect()}
    assert got.pop(None) == (None, 0)
    assert got == brute(rows, 0.8)


def test_banding_reaches_its_recall():
    for threshold in (0.05, 0.1, 0.3, 0.5, 0.8, 0.95):
        for recall in (0.9, 0.99, 0.999):
            bands, rows = similar.banding(threshold, recall)
            assert 1 - (1 - threshold**rows) ** bands >= recall


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(1, "other text"), (2, "a b c d e f")], "doc_id long, text string")
    rows = sorted(tuple(r) for r in similar.similar_texts(docs).collect())
    assert rows == [(1, 1, 0)] + [(1, 1, 3)] * 3 + [(2, 1, 3)]
    assert similar.similar_texts(docs.limit(0)).count() == 0
