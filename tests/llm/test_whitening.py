"""Whitening against the eigenvectors of a covariance worked out at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerscope.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, whiten, whitened_embeddings, whole_vectors


def _check(rows, vectors: list[tuple], most: int = 16) -> None:
    """``rows`` are those of the query; ``vectors`` are (id, vector) pairs."""
    whole = {i: [math.floor(64 * x) + 1_000_000 for x in v] for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    fit = np.array(sorted(set(map(tuple, whole.values()))))
    n, sums = len(fit), [sum(int(x) for x in column) for column in fit.T]
    values, directions = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    count = min(most, int((values > 1e-9 * values[0]).sum()))
    assert len(rows) == len(whole) * count
    mean = np.array(sums) / n
    signs: dict[int, float] = {}
    for r in rows:
        x = whole[r.vec_id]
        assert (r.n, r.deviation) == (n, sum((n * a - s) ** 2 for a, s in zip(x, sums)))
        k = r.component - 1
        expected = (np.array(x) - mean) @ directions[:, k] / math.sqrt(values[k])
        sign = signs.setdefault(k, math.copysign(1, expected * r.whitened)) if abs(expected) > 1e-3 else signs.get(k, 1)
        assert r.whitened == pytest.approx(sign * expected, abs=1e-6)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-6) and r.identity_error < 1e-9


def test_embeddings(spark, medium_dir):
    vectors = spark.read.parquet(f"{medium_dir}/embeddings.parquet")
    _check(whitened_embeddings(spark, medium_dir).collect(), [(r.vec_id, r.embedding) for r in vectors.collect()])


def test_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 3)) @ rng.normal(size=(3, 6))  # six dimensions that vary in three directions, but for rounding
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(base)] + [(7, [float(x) for x in base[3]])] * 20
    odd = [(100, None), (101, [None] * 6), (102, [float("nan")] * 6), (103, [float("-inf")] * 6)]
    (tmp_path / "t").mkdir()
    spark.createDataFrame(rows[:40] + odd, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "t" / "embeddings.parquet"))
    _check(whitened_embeddings(spark, str(tmp_path / "t")).collect(), rows[:40] + odd)
    repeated = spark.createDataFrame([(*r, "old") for r in rows + odd], "vec_id long, embedding array<double>, whitened string")
    whole = whole_vectors(repeated, 64.0)
    model = fit_whitening(whole)
    assert model.count == 40 and whiten(whole, model).count() == 60


def test_no_variance_or_no_rows(spark):
    same = spark.createDataFrame([(None, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for rows, count in ((same, 2), (same.limit(0), 0)):
        whole = whole_vectors(rows, 64.0)
        model = fit_whitening(whole)
        got = whiten(whole, model).collect()
        assert len(got) == count and not len(model.eigenvalues) and all(r.whitened == [] and r.deviation == 0 for r in got)
    short = whole_vectors(spark.createDataFrame([(1, [1.0]), (2, []), (3, [1.0, -1.0])], "vec_id long, embedding array<double>"), 1.0, 5)
    assert sorted(r._whole for r in short.collect()) == [[5, 5], [6, 4], [6, 5]]


def test_deviation_beyond_64_bits(spark):
    df = spark.createDataFrame([(i, [float(i) * 1e10]) for i in range(3)], "vec_id long, embedding array<double>")
    whole = whole_vectors(df, 1.0)
    got = {r.vec_id: r.deviation for r in whiten(whole, fit_whitening(whole)).collect()}
    assert got == {0: (1 << 63) - 1, 1: 0, 2: (1 << 63) - 1}


def test_small_eigenvalues_keep_their_digits():
    rng = np.random.default_rng(1)
    directions, _ = np.linalg.qr(rng.normal(size=(12, 12)))
    scales = 10.0 ** (-np.arange(12) / 2)
    graded = scales[:, None] * (np.eye(12) + 0.1 * (directions + directions.T)) * scales  # well scaled but for its rows and columns
    factor = pivoted_cholesky(graded)
    assert np.allclose(factor @ factor.T, graded, rtol=1e-10, atol=0)
    turned = orthogonal_columns(factor)
    lengths = np.sqrt(np.square(turned).sum(0))
    assert np.abs((turned / lengths).T @ (turned / lengths) - np.eye(12)).max() < 1e-13
