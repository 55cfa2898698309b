"""Whitening against a plain eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n string, at string"


def _vectors(n: int = 700, size: int = 12) -> np.ndarray:
    rng = np.random.default_rng(4)
    rows = np.floor(rng.normal(size=(n, size)) * np.linspace(5, 60, size)) @ rng.integers(-2, 3, (size, size))
    rows[:, 3] = 7               # no variance
    rows[:, 5] = rows[:, 4]      # no variance of its own
    rows[100:400] = rows[0]      # copies
    return rows.astype(np.int64) + 1_000_000


@pytest.mark.parametrize("parts", [1, 40])
def test_components_equal_a_plain_decomposition(spark, parts):
    rows = _vectors()
    table = [(i, row.tolist(), "x", "y") for i, row in enumerate(rows)]
    odd = [(1000, None, "x", "y"), (1001, [], "x", "y"), (1002, [1, None] * 6, "x", "y")]
    found = whitening.whiten(spark.createDataFrame(table + odd, SCHEMA).repartition(parts), components=5).toPandas()
    n, apart = len(rows), rows - rows.mean(axis=0)
    values, basis = np.linalg.eigh(apart.T @ apart / n)
    assert len(found) == 5 * n and set(found["n"]) == {n}
    assert found["identity_error"].iloc[0] < 1e-9
    for k in range(1, 6):
        one = found[found.component == k].sort_values("vec_id")
        want = apart @ basis[:, -k] / np.sqrt(values[-k])
        got = one["whitened"].to_numpy()
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-8)
        assert one["explained"].iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-10)
        exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, rows.sum(axis=0))) for row in rows]
        assert [int(v) for v in one["deviation"]] == exact


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [5, 5 + (i % 2), 9], "x", "y") for i in range(10)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}
    for none in ([], rows[:1], [(1, [3, 4], "x", "y")] * 5, [(1, None, "x", "y")]):
        assert whitening.whiten(spark.createDataFrame(none, SCHEMA)).count() == 0


def test_rank_one_updates():
    rng = np.random.default_rng(9)
    found, total = whitening.Spectrum.empty(20), np.zeros((20, 20))
    for k in range(120):
        update = rng.normal(size=20) * 10.0 ** rng.integers(-6, 3) * (rng.random(20) < 0.5)
        found.update(update)
        total += np.outer(update, update)
        if k % 10 == 0:
            assert np.allclose(found.basis * found.values @ found.basis.T, total, atol=1e-11 * np.trace(total))
            assert np.allclose(found.basis.T @ found.basis, np.eye(20), atol=1e-11)


def test_eigenvalues_very_close_to_a_pole():
    for tiny in 10.0 ** -np.arange(6, 16):
        d, z = np.array([0.0, 1.0, 3.0]), np.array([tiny, 0.5, tiny])
        values, turn = whitening._secular(d, z)
        assert np.allclose(turn * values @ turn.T, np.diag(d) + np.outer(z, z), atol=1e-14)
        assert np.allclose(turn.T @ turn, np.eye(3), atol=1e-14)
