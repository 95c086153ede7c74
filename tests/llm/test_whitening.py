from __future__ import annotations

import numpy as np
import pytest

from flightnet.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def checked(vectors: list[tuple[int, list]], found: list, components: int = 16) -> None:
    """Holds rows against an eigendecomposition of the covariance of the different grid vectors."""
    points = {i: np.floor(64 * np.array(v, float)).astype(int) + 1_000_000 for i, v in vectors}
    distinct = np.unique(list(points.values()), axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    count = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(found) == len(vectors) * count
    signs: dict[int, float] = {}
    for row in found:
        k = row["component"] - 1
        wanted = (points[row["vec_id"]] - sums / n) @ directions[:, k] / np.sqrt(values[k])
        if abs(wanted) > 1e-6:
            signs.setdefault(k, np.sign(wanted * row["whitened"]))
        assert row["whitened"] * signs.get(k, 1) == pytest.approx(wanted, abs=1e-7)
        assert row["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert row["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(points[row["vec_id"]], sums, strict=True))
        assert row["n"] == n and row["identity_error"] < 1e-9


def test_odd_vectors_are_left_out_and_copies_count_once(spark):
    random = np.random.default_rng(5)
    good = [(i, (random.normal(size=6) * [9, 5, 3, 2, 1, 0.5]).astype(np.float32).tolist()) for i in range(300)]
    good += [(1000 + i, good[0][1]) for i in range(200)]
    bad = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] + [0.0] * 5), (2003, [float("-inf")] + [0.0] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in good + bad], SCHEMA).repartition(5)
    checked(good, whitening.whitened(table).collect())
    checked(good, whitening.whitened(table, components=2).collect(), 2)


def test_dependent_dimensions_give_fewer_components(spark):
    random = np.random.default_rng(6)
    base = random.integers(-500, 500, (100, 2)) / 64
    vectors = [(i, [x, y, x + y, 0.0]) for i, (x, y) in enumerate(base.tolist())]
    checked(vectors, whitening.whitened(spark.createDataFrame([(i, v, "x") for i, v in vectors], SCHEMA)).collect())


def test_tables_without_any_spread(spark):
    same = [(i, [0.5, 0.25], "x") for i in range(5)]
    assert whitening.whitened(spark.createDataFrame(same, SCHEMA)).collect() == []
    assert whitening.whitened(spark.createDataFrame([], SCHEMA)).collect() == []


def test_small_eigenvalues_stay_accurate():
    random = np.random.default_rng(7)
    scales = 10.0 ** -np.arange(8)
    rotation = np.linalg.qr(random.normal(size=(8, 8)))[0]
    # A graded matrix: the scales stand outside, so the small eigenvalues are well defined.
    matrix = np.diag(scales) @ (np.eye(8) + 0.1 * (rotation + rotation.T)) @ np.diag(scales)
    norms = np.linalg.norm(whitening.orthogonal_columns(whitening.pivoted_cholesky(matrix)), axis=0)
    inverse = np.linalg.norm(whitening.orthogonal_columns(np.linalg.inv(np.linalg.cholesky(matrix)).T), axis=0)
    assert norms == pytest.approx(1 / inverse[::-1], rel=1e-8)


def test_products_beyond_doubles_are_exact():
    rows = np.array([[2**31 + 1, 3], [2**30 + 7, -(2**31) + 5]], np.int64)
    assert whitening._exact_products(rows).tolist() == (rows.astype(object).T @ rows.astype(object)).tolist()


def test_whole_table(spark, sf001):
    rows = queries.read(spark, sf001, "embeddings").collect()
    checked([(r["vec_id"], r["embedding"]) for r in rows], queries.whitened_embeddings(spark, sf001).collect())
