"""Text counts against plain Python, and outliers among made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from flightnet.llm import quality


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts(spark):
    texts = [None, "", " \t\n", "one", "a b c d e a b c d e", "x " * 40, "a b c d e f\na b c d e f\n \n \nz a b c d e", "é日本 #a| \x0b\x0c b\r\n𝄞 𝄞\n𝄞 𝄞 x", "a b c d " * 3 + "q"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    for r in quality.text_statistics(docs).collect():
        s = r.statistics
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == counts(texts[r.doc_id])


def test_rejects_outliers_and_keeps_ordinary_texts(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(30, 300))).capitalize() + ".", "en", None) for i in range(400)]
    rows += [(1000 + i, " ".join(word() + "$$$" for _ in range(80)), "en", None) for i in range(60)]
    rows += [(2000, None, None, None), (2001, " ".join(word() for _ in range(50)), None, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("pool", F.lit(1))
    kept = {r.doc_id: r.kept for r in quality.judged(docs).select("row.doc_id", "kept").collect()}
    assert all(kept[i] for i in range(400)) and kept[2001]
    assert not any(kept[1000 + i] for i in range(60)) and not kept[2000]


def test_judges_small_remainders(spark):
    # Texts made up for the test: ordinary ones, and junk that passes the fixed rules.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    good = lambda n, *group: [(True, " ".join(word() for _ in range(rng.randint(30, 300))).capitalize() + ".", *group) for _ in range(n)]
    junk = lambda n, *group: [(False, " ".join(word() + "$$$" for _ in range(80)), *group) for _ in range(n)]
    tables = [
        good(500, "en", "old") + junk(150, "en", "new") + good(20, "en", "other"),
        good(500, "en", "old") + junk(100, "de", "new") + good(20, "fr", None),
        good(80, "en", "old") + junk(15, "en", "new"),
    ]
    for rows in tables:
        docs = spark.createDataFrame(rows, "good boolean, text string, lang string, source string")
        assert quality.judged(docs).where("kept != row.good").count() == 0


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 3), (2, " ".join(map(str, range(30))))], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality.judged(docs).select("row.doc_id", "kept").collect()} == {1: False, 2: True}
    assert quality.judged(docs.limit(0)).count() == 0
