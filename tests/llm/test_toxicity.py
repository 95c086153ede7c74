"""The toxicity network: gradients, windows and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flightnet.llm import toxicity


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, held = toxicity.gathered(rng.standard_normal((90, 3)).astype(np.float32), np.array([0, 10, 50]), np.array([32, 32, 7]))
    label = np.array([0, 1, 1])
    p = {k: np.asarray(v, np.float64) for k, v in toxicity.fit_network(x, held, label, steps=1).items()}
    loss = lambda: -np.mean(np.log(np.where(label == 1, *(lambda q: (q, 1 - q))(toxicity._sigmoid(toxicity.window_logits(p, x, held))))))
    found = toxicity.gradients(p, x, held, label)
    for name in p:
        at = tuple(0 for _ in p[name].shape)
        old, p[name] = p[name], p[name].copy()
        p[name][at] = old[at] + 1e-2
        up = loss()
        p[name][at] = old[at] - 1e-2
        assert abs((up - loss()) / 2e-2 - np.asarray(found[name])[at]) < 2e-3, name
        p[name] = old


def test_windows_cover_every_word():
    first, size, text = toxicity.windows(np.array([0, 1, 33, 66, 1066]))
    for k, (a, b) in enumerate([(0, 1), (1, 33), (33, 66), (66, 1066)]):
        spans = [(f, f + s) for f, s in zip(first[text == k], size[text == k], strict=True)]
        assert {i for s in spans for i in range(*s)} == set(range(a, b))


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    learn = F.pmod(F.col("doc_id"), F.lit(3)) != 1
    model = toxicity.train_on(docs, labels.where(learn))
    rows = docs.join(labels.where(~learn), "doc_id").select("toxic", model.score(F.col("text")).alias("score")).collect()
    right = np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in rows])
    assert right >= 0.97
    odd = model.scores(pa.array([None, "", " ", "x" * 100_000, "a b " * 20_000]))
    assert ((odd >= 0) & (odd <= 1)).all()


def test_few_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.train_on(docs, known)
        assert all(0 <= r[0] <= 1 for r in docs.select(model.score(F.col("text"))).collect())
        assert docs.limit(0).select(model.score(F.col("text"))).count() == 0
