import numpy as np
import pytest

from mercato.llm import whitening


def test_components_of_a_flat_spectrum():
    """A made-up matrix whose wanted and unwanted eigenvalues lie close together."""
    rng = np.random.default_rng(5)
    q = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    values = np.concatenate([[40.0, 30.0], np.linspace(12, 9, 88)])
    matrix, calls = (q * values) @ q.T, []
    found, axes = whitening.leading_components(lambda x: calls.append(x.shape[1]) or matrix @ x, 90, 20, spare=10)
    assert np.allclose(found, values[:20], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(axes * q[:, :20], axis=0)), 1, atol=1e-10)
    assert max(calls) == 30, "the matrix itself is never formed"
    with pytest.raises(ArithmeticError):
        whitening.leading_components(lambda x: matrix @ x, 90, 20, spare=1, degree=1, rounds=2)


def test_whitened_vectors_are_uncorrelated_with_unit_variance(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((700, 24)) @ rng.standard_normal((24, 24)) + 5
    x[:, 3] = 2.0
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(x)]
    # Made-up faulty vectors: missing, with a gap, not finite, and too short.
    rows += [(-1, None, "", ""), (-2, [None] + [0.0] * 23, "", ""), (-3, [float("nan")] * 24, "", ""), (-4, [float("inf")] * 24, "", ""), (-5, [1.0], "", ""), (-6, [], "", "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string, row string")
    vectors = whitening.usable(table)
    model = whitening.fit(vectors, components=30)
    assert model.rows == 700 and len(model.variances) == 23 and model.identity_error < 1e-9
    found = sorted(whitening.whiten(vectors, model).collect(), key=lambda r: r["row"]["vec_id"])
    assert [r["row"]["vec_id"] for r in found] == list(range(700)) and found[0]["row"]["whitened"] == "x"
    y = np.array([r["whitened"] for r in found])
    assert np.allclose(y.T @ y / 700, np.eye(23), atol=1e-9) and np.allclose(y.mean(0), 0, atol=1e-9)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :23] / np.sqrt(values[::-1][:23])
    assert np.allclose(y * np.sign((y * want).sum(0)), want, atol=1e-7)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.fit(whitening.usable(spark.createDataFrame([(1, None)], schema))) is None
    assert len(whitening.fit(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)).variances) == 0
