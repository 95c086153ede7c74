"""Repeated passages against a plain count of every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from flightnet.llm import repeats


def brute(texts: list[bytes], width: int) -> list[bytes]:
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for t in texts:
        gone = {j for i in range(len(t) - width + 1) if seen[t[i : i + width]] > 1 for j in range(i, i + width)}
        out.append(bytes(b for j, b in enumerate(t) if j not in gone))
    return out


def made_texts() -> list[str | None]:
    """Texts made up for the test: shared passages, copies, periodic and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgé ") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, short = prose(90), prose(40)
    texts = [prose(60) + shared + prose(50) for _ in range(6)] + [short + prose(100) for _ in range(4)]
    texts += [texts[0], texts[0], texts[1][:-100] + prose(30), "ab" * 500, "ab" * 450 + "x", "日本語" * 200, None, "", "short", "short"]
    return texts + [prose(30) + shared[50:] + shared[:-70], shared[20:]]


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(3)
    for data in (rng.integers(97, 99, 700).astype(np.uint8), np.full(300, 97, np.uint8), np.zeros(1, np.uint8)):
        text = data.tobytes()
        order = repeats.suffix_array(data, 1000)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = repeats.common_prefixes(data, order, 50)
        for k in range(1, len(order)):
            a, b = text[order[k - 1] :], text[order[k] :]
            n = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            assert shared[k] == min(n, 50)


@pytest.mark.parametrize("width", [400, 150])
def test_removes_exactly_the_repeated_bytes(spark, width):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    got = {r.row.doc_id: r for r in repeats.without_repeats(docs, width=width).collect()}
    want = brute([(t or "").encode() for t in texts], width)
    assert [bytes(got[i].kept) for i in range(len(texts))] == want
    for i, t in enumerate(texts):
        assert sum(s.end - s.start for s in got[i].removed) == len((t or "").encode()) - len(want[i])


@pytest.mark.parametrize("width", [400, 150])
def test_long_passages_in_varied_surroundings(spark, width):
    # Texts made up for the test; few letters, so that unrelated strings often share some bytes.
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abc", k=n))
    texts = []
    for _ in range(60):
        passage = letters(rng.randint(width, 3 * width))
        texts += [letters(rng.randint(0, 90)) + passage + letters(rng.randint(0, 90)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs, width=width).collect()}
    assert [got[i] for i in range(len(texts))] == brute([t.encode() for t in texts], width)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs).count() == 0
