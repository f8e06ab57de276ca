"""Whitening compared with an eigendecomposition of the whole covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardaudit.llm.vectors import usable, whole_numbers
from cardaudit.llm.whitening import whitened

SCHEMA = "vec_id int, vector array<long>, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)


def test_equals_the_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 7)) @ np.diag([90, 60, 40, 25, 9, 5, 3]) @ rng.normal(size=(7, 7))).astype(int)
    vectors = x.tolist() + x[:40].tolist() * 3
    got = whitened(table(spark, vectors).repartition(5)).orderBy("vec_id", "component").toPandas()
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, components = values[::-1], components[:, ::-1]
    want = (np.array(vectors) - sums / n) @ components[:, :4] / np.sqrt(values[:4])
    white = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(white * np.sign(white[0]) * np.sign(want[0]), want, atol=1e-9)
    assert (got.deviation.to_numpy().reshape(-1, 4)[:, 0] == ((n * np.array(vectors) - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(got.explained[:4], values[:4] / values.sum()) and (got.n == n).all()
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_dependent_and_constant_dimensions(spark):
    rng = np.random.default_rng(2)
    a = rng.integers(-90, 90, size=(50, 2))
    vectors = np.c_[a, a[:, 0] * 2, np.full(50, 7), a.sum(axis=1)].tolist()
    got = whitened(table(spark, vectors)).toPandas()
    assert set(got.component) == {1, 2} and got.identity_error[0] < 1e-9 and abs(got.explained[:2].sum() - 1) < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2]] * 5, [[]], [[0, 0], None]])
def test_without_variance_there_are_no_rows(spark, vectors):
    assert whitened(table(spark, vectors)).collect() == []


def test_odd_rows(spark):
    far = 1 << 62
    got = whitened(table(spark, [[1, 2], [3, 1], [5, 5], [1, 2, 3], None, [far, -far]])).collect()
    assert {r.vec_id for r in got} == {0, 1, 2, 5} and {r.deviation for r in got} == {None}
    raw = spark.createDataFrame([([0.1, -0.1],), ([float("nan"), 1.0],), ([None, 1.0],), ([float("inf"), 1.0],), (None,), ([-0.0, 0.0],)], "e array<float>")
    kept = raw.where(usable("e")).select(whole_numbers("e").alias("x")).collect()
    assert [r.x for r in kept] == [[25, -26], [0, 0]]
    assert raw.where(~usable("e")).agg(F.count(F.lit(1))).first()[0] == 4
