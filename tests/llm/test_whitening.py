"""Exact whitening against numpy and plain integers, on made-up vectors."""

from fractions import Fraction

import numpy as np
import pytest

from pairflow.llm import whitening


def as_polynomial(roots):
    out = [1]
    for r in roots:
        out = [a - r * b for a, b in zip([0, *out], [*out, 0])]
    return out


def test_greatest_roots():
    one = 1 << 160
    found = whitening.greatest_roots(as_polynomial([7, 0, 3, 7, 10**40, 0]), 9)
    assert [r + 1 for r in found] == [10**40 * one, 7 * one, 7 * one, 3 * one]
    close = whitening.greatest_roots([1, -4, 2], 2)  # 2 t^2 - 4 t + 1 has the roots 1 +- sqrt(1 / 2)
    assert [c / one for c in close] == pytest.approx([1 + 0.5 ** 0.5, 1 - 0.5 ** 0.5], abs=1e-15)


def test_characteristic_polynomial(spark):
    draw = np.random.default_rng(3)
    for d in (1, 2, 3, 7):
        x = draw.integers(-50, 50, (d, d)).astype(object) * 10**9
        m = (x @ x.T).tolist()
        m[0] = [0] * d if d == 7 else m[0]  # a column without a pivot
        power, expected = [[Fraction(i == j) for j in range(d)] for i in range(d)], [1]
        for k in range(1, d + 1):  # Faddeev and Leverrier's recurrence
            power = np.array(m, object) @ np.array(power, object)
            expected.insert(0, -sum(power[i][i] for i in range(d)) / k)
            power = power + np.eye(d, dtype=int).astype(object) * expected[0]
        assert whitening.characteristic_polynomial(spark, m) == expected


def expected_rows(vectors, count=4):
    """{id: (deviation, whitened)}, explained, by numpy; whitened up to sign."""
    good = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v in vectors.items()}
    x = np.unique(np.stack(list(good.values())), axis=0)
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    rows = {i: (sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)), abs((v - sums / n) @ axes / np.sqrt(values))) for i, v in good.items()}
    return n, rows, values / np.trace(np.cov(x.T, bias=True))


def test_equals_numpy(spark):
    draw = np.random.default_rng(5)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(size=(300, 9)) * np.linspace(1, 2, 9) + 3)}
    vectors[300] = vectors[301] = vectors[7]
    odd = [(400, None), (401, []), (402, [None] * 9), (403, [1.0] * 8), (404, [float("nan")] * 9), (405, [1.0] * 8 + [float("-inf")])]
    table = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id bigint, embedding array<double>, x int")
    rows, model, error = whitening.whiten_embeddings(table.repartition(4))
    n, expected, explained = expected_rows(vectors)
    got = {r["vec_id"]: (int(r["deviation"]), abs(np.array(r["whitened"]))) for r in rows.collect()}
    assert got.keys() == expected.keys() and model.n == n and error < 1e-12
    assert model.explained == pytest.approx(explained)
    for i, (deviation, whitened) in expected.items():
        assert got[i][0] == deviation and got[i][1] == pytest.approx(whitened, abs=1e-9)


def test_huge_and_repeated_directions(spark):
    """Made-up vectors with entries beyond 2^31 and the same spread in every direction."""
    vectors = [(2 * i + s, [float(s * 2**40 - 2**39) * (j == i) for j in range(5)]) for i in range(5) for s in (0, 1)]
    rows, model, error = whitening.whiten_embeddings(spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>"))
    assert error < 1e-12 and np.allclose(model.components @ model.components.T, np.eye(4), atol=1e-15)
    assert {r["deviation"] for r in rows.collect()} == {(10 * 2**47) ** 2}


def test_too_few_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0])], "vec_id bigint, embedding array<float>")
    for table, components in ((same.limit(0), 0), (same, 0), (line, 1)):
        rows, model, _ = whitening.whiten_embeddings(table)
        assert len(model.components) == components and rows.count() == 2 * components
