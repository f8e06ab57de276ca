"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors, as rows of a tall matrix X, are factored into Q R, with Q
orthogonal and R small, by passes over the vectors.  A pass sums the products
X'X of all tasks, takes their Cholesky factor, and solves each row against it,
which brings the rows closer to orthogonal.  The first pass adds a small shift
so that the factor exists even if dimensions depend on each other; two more
passes remove what the shift and rounding left.  R is the product of the
factors, and its singular values and vectors are those of X.

Tasks send one small matrix each, which other tasks add up, so the driver
receives at most ``ADDERS`` matrices, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import briefly_staged
from .vectors import matrix, of_one_length

ADDERS = 8
PASSES = 3


@dataclass(frozen=True)
class Whitening:
    """Rows, sums by dimension, and the components with their eigenvalues, the largest first."""

    rows: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    #: The sum of all eigenvalues, those without a component included.
    variance: float
    #: The largest absolute entry of the whitened vectors' covariance minus the identity, as measured.
    identity_error: float

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.rows, self.sums) @ self.components.T / np.sqrt(self.eigenvalues)


def centred(vectors: np.ndarray, rows: int, sums: tuple[int, ...]) -> np.ndarray:
    return vectors - np.array([s / rows for s in sums])


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, by substitution."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def total(fit: DataFrame, summand: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``summand`` over matrices that hold all vectors of ``fit`` as rows."""

    def add(batches: Iterator[pa.RecordBatch], read: Callable[[pa.Array], np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                part = read(batch.column(0))
                found = part if found is None else found + part
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.ravel().tolist()], pa.list_(pa.from_numpy_dtype(found.dtype)))], names=["sum"])

    kind = "array<long>" if summand(np.zeros((1, 1), np.int64)).dtype.kind == "i" else "array<double>"
    parts = fit.select("vector").mapInArrow(lambda b: add(b, lambda v: summand(matrix(v))), f"sum {kind}")
    sums = parts.repartition(ADDERS).mapInArrow(lambda b: add(b, lambda v: matrix(v).sum(axis=0)), f"sum {kind}")
    return np.sum([r["sum"] for r in sums.collect()], axis=0)


def exact_sums(vectors: np.ndarray) -> np.ndarray:
    """Count, then the sums of the upper and the lower 32 bits by dimension, which do not overflow."""
    return np.r_[len(vectors), (vectors >> 32).sum(axis=0), (vectors & 0xFFFFFFFF).sum(axis=0)]


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of ``gram``; ``shift`` is added, and ten times more until the factor exists."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = 10 * max(shift, np.finfo(float).eps)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn the first ``components`` whitening components from the distinct vectors in the column ``vector``.

    Vectors hold whole numbers and have one length.  There are fewer
    components where the vectors vary in fewer directions, and no result
    where they do not vary at all.
    """
    with briefly_staged(vectors.select("vector").distinct(), "distinct-vectors") as distinct:
        if distinct.isEmpty():
            return None
        n, *halves = (int(x) for x in total(distinct, exact_sums))
        size = len(halves) // 2
        sums = tuple((high << 32) + low for high, low in zip(halves[:size], halves[size:]))
        factors: list[np.ndarray] = []

        def orthogonal(vectors: np.ndarray) -> np.ndarray:
            rows = centred(vectors, n, sums)
            for factor in factors:
                rows = solved(rows, factor)
            return rows

        def gram(vectors: np.ndarray) -> np.ndarray:
            rows = orthogonal(vectors)
            return rows.T @ rows

        for k in range(PASSES):
            products = total(distinct, gram).reshape(size, size)
            shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(products) if k == 0 else 0.0
            if not np.trace(products):
                return None
            factors.append(cholesky(products, shift))
        combined = factors[0]
        for factor in factors[1:]:
            combined = factor @ combined
        _, spread, directions = np.linalg.svd(combined)
        real = spread[:components] > spread[0] * size * 1e-12
        found = Whitening(n, sums, directions[:components][real], spread[:components][real] ** 2 / n, float((spread**2).sum() / n), 0.0)

        def moments(vectors: np.ndarray) -> np.ndarray:
            white = found.whiten(vectors)
            return np.c_[white.T @ white, white.sum(axis=0)]

        measured = total(distinct, moments).reshape(len(found.eigenvalues), -1) / n
        covariance = measured[:, :-1] - np.outer(measured[:, -1], measured[:, -1])
        error = float(np.abs(covariance - np.eye(len(covariance))).max())
        return Whitening(n, sums, found.components, found.eigenvalues, found.variance, error)


def deviations(vectors: np.ndarray, rows: int, sums: tuple[int, ...]) -> list[int | None]:
    """Squared distance of ``rows`` times each vector from ``sums``, exact; null beyond 64 bits."""
    most = rows * int(np.abs(vectors).max(initial=0)) + max(map(abs, sums))
    exact = np.int64 if most**2 * len(sums) < 1 << 63 else object
    far = ((vectors.astype(exact) * rows - np.array(sums, exact)) ** 2).sum(axis=1).tolist()
    return [d if d < 1 << 63 else None for d in far]


def whitened(rows: DataFrame, id_col: str = "vec_id", components: int = 4) -> DataFrame:
    """One row for each vector and component: the vector's whitened coordinate and what is known of the component.

    ``rows`` has ``id_col`` and ``vector``, an array of whole numbers.  Returns
    the id, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors learned from), ``deviation`` (squared distance of n times the
    vector from the sum of those vectors), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``.

    Repeated vectors count once in the fit and are all returned, as are rows
    with a null id.  Vectors of another length than most are left out.
    Directions without variance have no component, so equal vectors alone, or
    an empty table, give no rows.
    """
    rows = of_one_length(rows.select(id_col, "vector").where("size(vector) > 0"))
    model = fit(rows, components)
    kind = rows.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    k = len(model.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column(1))
                each = np.repeat(np.arange(len(vectors)), k)
                across = lambda values: pa.array(np.tile(values, len(vectors)))
                far = pa.array(deviations(vectors, model.rows, model.sums), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(each)), across(np.arange(1, k + 1, dtype=np.int32)), across(np.array([model.rows] * k)),
                    far.take(pa.array(each)), pa.array(model.whiten(vectors).ravel()),
                    across(model.eigenvalues / model.variance), across(np.array([model.identity_error] * k))],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
