"""Whitening of embeddings: centred, decorrelated, with unit variance along each component.

Vectors are put on an integer grid, so that their sums and products are exact however
many tasks add them up. The scatter about the mean is factored by Cholesky with
pivoting, and one-sided Jacobi rotations make the columns of the triangular factor
orthogonal: their norms are the square roots of the eigenvalues, the columns
themselves the components. Working on the factor keeps small eigenvalues as accurate
as large ones. Only sums over vectors, whose number depends on the dimensions alone,
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightnet.session import scratch_path

# Grid points to a unit, and the number of the point at zero.
GRID, ORIGIN = 64, 1_000_000
COMPONENTS = 16
# Whole numbers up to this are exact as doubles.
EXACT = 1 << 53


class Whitening(NamedTuple):
    n: int
    sums: list[int]
    components: np.ndarray  # one row each, by falling eigenvalue
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float


def on_grid(vector: Column) -> Column:
    """The grid point below each entry; null for a vector that is null or has a null or non-finite entry."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    points = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + ORIGIN)
    return F.when(F.forall(vector, finite), points)


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch, one a row; all must have as many entries."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers."""
    largest = int(np.abs(rows).max(initial=0))
    step = EXACT // max(largest**2, 1)
    if not step:
        rows = rows.astype(object)
        return rows.T @ rows
    total = np.zeros((rows.shape[1],) * 2, object)
    for k in range(0, len(rows), step):
        part = rows[k : k + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter(points: DataFrame, centre: list[int]) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors ``x``, sums of ``x - centre``, and sums of the products of each two of its entries.

    Each task sends one row for each pair of dimensions.
    """

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre) + 1
        total = np.zeros((size, size), object)
        for batch in batches:
            if batch.num_rows:
                # A leading one makes the products hold the count and the sums as well.
                rows = np.column_stack([np.ones(batch.num_rows, np.int64), _matrix(batch["x"]) - np.array(centre)])
                total += _exact_products(rows)
        i, j = np.triu_indices(size)
        values = pa.array([str(v) for v in total[i, j]], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), values], ["i", "j", "value"])

    sums = points.select("x").mapInArrow(partial, "i int, j int, value string").groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    products = [[0] * (len(centre) + 1) for _ in range(len(centre) + 1)]
    for i, j, value in sums.collect():
        products[i][j] = products[j][i] = int(value)
    return products[0][0], products[0][1:], [row[1:] for row in products[1:]]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix``, one column for each rank; the largest remaining diagonal entry is taken first."""
    rest, columns = matrix.copy(), []
    tolerance = len(matrix) * np.finfo(float).eps * max(matrix.diagonal().max(initial=0), 0)
    for _ in range(len(matrix)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= tolerance:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        # What is eliminated is exactly zero from here on.
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), len(columns))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor after rotating pairs of its columns until all are orthogonal to machine precision, by falling norm."""
    columns = np.array(factor.T, order="C")
    turned = True
    while turned:
        turned = False
        for p in range(len(columns)):
            for q in range(p + 1, len(columns)):
                pp, qq, pq = columns[p] @ columns[p], columns[q] @ columns[q], columns[p] @ columns[q]
                if abs(pq) <= len(factor) * np.finfo(float).eps * np.sqrt(pp * qq):
                    continue
                turned = True
                half = (qq - pp) / (2 * pq)
                tangent = (1 if half >= 0 else -1) / (abs(half) + np.hypot(1, half))
                cosine = 1 / np.hypot(1, tangent)
                columns[[p, q]] = np.array([[1, -tangent], [tangent, 1]]) * cosine @ columns[[p, q]]
    norms = np.linalg.norm(columns, axis=1)
    return columns[np.argsort(-norms, kind="stable")].T


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits on the different vectors ``x`` of ``points``, each counted once; None if there are none.

    There are fewer components than asked for where the vectors span fewer dimensions.
    """
    path = scratch_path(points.sparkSession, "vectors")
    points.select("x").distinct().write.parquet(path)
    points = points.sparkSession.read.parquet(path)
    # Near the mean products are small; any whole centre gives the same exact result.
    means = points.select(F.posexplode("x")).groupBy("pos").agg(F.avg("col").alias("mean")).orderBy("pos").collect()
    if not means:
        return None
    centre = [round(row["mean"]) for row in means]
    n, off, products = scatter(points, centre)
    # What the whole centre is off the mean is taken back in whole numbers too.
    covariance = np.array([[float(Fraction(n * p - a * b, n * n)) for p, b in zip(row, off, strict=True)] for row, a in zip(products, off, strict=True)])
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    norms = np.linalg.norm(columns, axis=0)
    directions = (columns / norms).T
    spread = directions / norms[:, None]
    error = float(np.abs(spread @ covariance @ spread.T - np.eye(len(spread))).max(initial=0))
    return Whitening(n, [s + n * c for s, c in zip(off, centre, strict=True)], directions, norms**2, float(np.trace(covariance)), error)


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of ``(n * x - S) ** 2``, exact; an error where it exceeds a long."""
    off = rows.astype(object) * n - sums
    if int(np.abs(off).max(initial=0)) ** 2 * rows.shape[1] < 1 << 63:
        off = off.astype(np.int64)
    return pa.array((off**2).sum(1).tolist(), pa.int64())


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """Every vector ``x`` of ``points`` in whitened coordinates, one row for each component, beside its ``vec_id``.

    ``deviation`` is the squared distance from the mean, times ``n`` squared.
    """
    added = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    schema = StructType(points.select("vec_id").schema.fields + StructType.fromDDL(added).fields)
    count = len(model.eigenvalues)
    scaled = (model.components / np.sqrt(model.eigenvalues)[:, None]).T
    centre = [round(Fraction(s, model.n)) for s in model.sums]
    rest = np.array([float(Fraction(s, model.n) - c) for s, c in zip(model.sums, centre, strict=True)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            rows = _matrix(batch["x"])
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            constant = lambda value, kind: pa.array(np.full(len(rows) * count, value), kind)
            columns = [
                batch["vec_id"].take(each),
                pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
                constant(model.n, pa.int64()),
                _deviations(rows, model.n, np.array(model.sums, object)).take(each),
                pa.array(((rows - np.array(centre) - rest) @ scaled).ravel()),
                pa.array(np.tile(model.eigenvalues / model.total_variance, len(rows))),
                constant(model.identity_error, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return points.select("vec_id", "x").mapInArrow(run, schema)


def whitened(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Fits a whitening on the column ``vector`` and applies it to every row; needs ``vec_id``.

    Rows whose vector is null, or holds a null or non-finite entry, are left out.
    Repeated vectors count once in the fit and each get their rows. Where no two
    vectors differ there is no component and thus no row.
    """
    points = vectors.select("vec_id", on_grid(F.col(vector)).alias("x")).where("x is not null")
    model = fit(points, components)
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    return whiten(points, model)
