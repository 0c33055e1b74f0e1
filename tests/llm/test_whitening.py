"""Whitening against a full eigendecomposition, with rows that take no part and directions without variance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm.whitening import fit_whitening, principal_components, whitened, whitening_report


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_match_a_full_decomposition(size):
    rng = np.random.default_rng(size)
    mixed = rng.standard_normal((size, size))
    flat = mixed[:, : size // 2]
    for matrix in (mixed @ mixed.T, flat @ flat.T, np.eye(size), np.zeros((size, size)), np.ones((size, size)), np.diag(np.arange(size) * 1.0)):
        values, vectors = principal_components(matrix)
        scale = max(np.linalg.norm(matrix), 1)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * scale)


def test_whitened_values_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    rows = np.floor(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 50).astype(int) + 1000
    rows = np.column_stack([rows, np.full(300, 7)])  # a direction without variance
    odd = [(-1, None, 0), (-2, [1, 2], 0), (-3, [], 0), (0, rows[0].tolist(), 0)]
    frame = spark.createDataFrame([(i, r.tolist(), i) for i, r in enumerate(rows)] + odd, "vec_id long, v array<long>, found int")
    fitted = fit_whitening(frame, "v", 7)
    fit_list = np.vstack([rows, rows[:1]])
    assert fitted.count == 301 and (fitted.sums == fit_list.sum(axis=0)).all() and fitted.identity_error < 1e-9
    got = {r.vec_id: r.w for r in frame.select("vec_id", whitened(fitted, F.col("v")).alias("w")).collect()}
    assert [got[i] for i in (-1, -2, -3)] == [None] * 3
    white = np.array([got[i]["values"] for i in range(300)])
    values, axes = np.linalg.eigh(np.cov(fit_list.T, bias=True))
    for k in range(6):
        assert np.allclose(np.abs(white[:, k]), np.abs((rows - fit_list.mean(axis=0)) @ axes[:, -1 - k]) / np.sqrt(values[-1 - k]))
    assert (white[:, 6] == 0).all() and np.isclose(fitted.explained.sum(), 1)
    assert [got[i]["deviation"] for i in range(300)] == ((301 * rows - fit_list.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_tables_without_usable_vectors(spark, tmp_path):
    rows = [(1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening_report(spark, str(tmp_path)).count() == 0
    assert fit_whitening(spark.createDataFrame([], "v array<long>"), "v") is None


def test_equal_vectors_are_whitened_to_zero(spark):
    frame = spark.createDataFrame([([5, 5],)] * 3, "v array<long>")
    found = frame.select(whitened(fit_whitening(frame, "v"), F.col("v")).alias("w")).collect()
    assert [(r.w["values"], r.w["deviation"]) for r in found] == [([0.0, 0.0], 0)] * 3
