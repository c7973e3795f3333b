"""Exact sums and whitened components, against plain integer and matrix arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from staytrace.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


@pytest.mark.parametrize("low, high", [(0, 1), (-3, 4), (-300, 300), (-(1 << 40), 1 << 41), (-(1 << 63), (1 << 63) - 1), (7, 8)])
def test_cross_products_are_exact(low, high):
    rows = np.random.default_rng(1).integers(low, high, (130, 5), endpoint=low == 0)
    plain = rows.astype(object)
    assert (cross_products(rows) == plain.T @ plain).all()


def _rows():
    draw = np.random.default_rng(2)
    mixed = draw.normal(0, 0.3, (150, 8)) @ draw.normal(0, 1, (8, 8))
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(mixed)]
    rows += [(1000 + i, rows[3][1], 1, "x") for i in range(400)] + [(5, rows[5][1], 1, "x")]
    return rows


def test_components_whiten_the_distinct_vectors(spark):
    rows = _rows()
    odd = [(1, None, 1, "x"), (2, [1.0] * 7 + [None], 1, "x"), (3, [float("nan")] * 8, 1, "x"), (4, [float("inf")] * 8, 1, "x"), (6, [], 1, "x")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(got) == 4 * len(rows)
    x = {i: [math.floor(float(np.float32(c)) * 256) for c in v] for i, v, *_ in rows}
    distinct = sorted(set(map(tuple, x.values())))
    n, sums = len(distinct), np.array(distinct, object).sum(axis=0)
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums))
    by_vector = {}
    for r in got:
        by_vector.setdefault(tuple(x[r.vec_id]), {})[r.component] = r.whitened
    white = np.array([[by_vector[v][k] for k in (1, 2, 3, 4)] for v in distinct])
    assert np.allclose(white.mean(axis=0), 0) and np.allclose(white.T @ white / n, np.eye(4))
    values = np.linalg.eigvalsh(np.cov(np.array(distinct, float).T, bias=True))[::-1]
    assert sorted({r.explained for r in got}, reverse=True) == pytest.approx((values / values.sum())[:4].tolist())


def test_few_equal_or_uneven_vectors(spark):
    def found(*vectors):
        rows = whiten(spark.createDataFrame([(i, list(v), 1, "x") for i, v in enumerate(vectors)], SCHEMA)).collect()
        return {(r.vec_id, r.component): r.whitened for r in rows}

    assert found() == {} and found([1.0, 2.0], [1.0, 2.0]) == {}
    pair = found([0.0, 1.0], [2.0, 1.0], [5.0], [9.0], [7.0])
    assert {k: abs(v) for k, v in pair.items() if k[0] < 2} == pytest.approx({(0, 1): 1, (1, 1): 1})
    assert abs(pair[2, 1]) == pytest.approx(math.sqrt(Fraction(3, 2))) and abs(pair[4, 1]) < 1e-12


def test_huge_entries_stay_exact_or_null(spark):
    rows = [(i, [v, 0.0], 1, "x") for i, v in enumerate((1e9, -3e9, 2e38))]
    got = whiten(spark.createDataFrame(rows[:2], SCHEMA)).collect()
    assert {int(r.deviation) for r in got} == {(1_000_000_000 * 256 + 3_000_000_000 * 256) ** 2}
    assert len(whiten(spark.createDataFrame(rows, SCHEMA)).collect()) == 3
