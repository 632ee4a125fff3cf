from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from duesbook.llm.whitening import characteristic_polynomial, largest_roots, whiten

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def exact_polynomial(m):
    """Faddeev-LeVerrier in fractions."""
    d, own, out = len(m), np.array([[Fraction(0)] * len(m)] * len(m), dtype=object), [Fraction(1)]
    one = np.array([[Fraction(i == j) for j in range(d)] for i in range(d)], dtype=object)
    for k in range(1, d + 1):
        own = m @ own + out[-1] * one
        out.append(-np.trace(m @ own) / k)
    return [int(c) for c in out[::-1]]


@pytest.mark.parametrize("d", [1, 2, 7, 12])
def test_polynomial_is_exact(spark, d):
    x = np.random.default_rng(d).integers(-(10**6), 10**6, (d + 3, d))
    x[:, d // 2] = x[:, 0]
    m = (x.T @ x).astype(object)
    assert characteristic_polynomial(spark, m) == exact_polynomial(m)


def test_roots_with_multiplicity():
    polynomial = [1]
    for root in (0, 2, 5, 5, 9):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0], strict=True)]
    assert [round(r, 20) for r in largest_roots(polynomial, 9)] == [Decimal(r) for r in (9, 5, 5, 2)]


def check(spark, x, rows, components=4):
    df = spark.createDataFrame(rows, SCHEMA)
    found = {(r.vec_id, r.component): r for r in whiten(df, components).collect()}
    whole = np.floor(256 * x.astype(np.float32).astype(float))
    fit = np.unique(whole, axis=0)
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == len(x) * components
    for k in range(components):
        own = np.array([found[i, k + 1].whitened for i in range(len(x))])
        expected = (whole - fit.mean(0)) @ directions[:, k] / np.sqrt(values[k])
        assert min(np.abs(own - expected).max(), np.abs(own + expected).max()) < 1e-6
        assert abs(found[0, k + 1].explained - values[k] / values.sum()) < 1e-9
    off = len(fit) * whole.astype(int) - fit.sum(0).astype(int)
    assert [found[i, 1].deviation for i in range(len(x))] == (off * off).sum(1).tolist()
    assert found[0, 1].n == len(fit) and found[0, 1].identity_error < 1e-9


def test_equals_eigenvectors(spark):
    """Vectors made up for the test, some repeated, beside rows that can't be used."""
    r = np.random.default_rng(1)
    x = r.normal(size=(300, 12)) * np.linspace(3, 0.5, 12)
    x[200:] = x[:100]
    odd = [(900, None), (901, [None] + [1.0] * 11), (902, [NAN] * 12), (903, [INF] * 12), (904, []), (905, [1.0] * 5), (906, [1e30] * 12)]
    check(spark, x, [(i, v.tolist(), "a", 1) for i, v in enumerate(x)] + [(i, v, None, None) for i, v in odd])


def test_equal_variances_give_independent_components(spark):
    corners = np.array([[a, b, c] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)], dtype=float)
    found = whiten(spark.createDataFrame([(i, v.tolist(), "", 0) for i, v in enumerate(corners)], SCHEMA)).collect()
    assert len(found) == 24 and found[0].identity_error < 1e-9


def test_no_variance_gives_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0), (3, None, "", 0)], SCHEMA)
    assert whiten(same).collect() == [] and whiten(same.limit(0)).collect() == []
    assert whiten(same).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
