"""Whitened embeddings against floating-point linear algebra, and the exact steps one by one."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(whitened, explained, deviations) by an ordinary eigenvalue decomposition."""
    x = np.floor(64 * vectors.astype(float))
    centred = x - x.mean(axis=0)
    values, columns = np.linalg.eigh(centred.T @ centred / len(x))
    values, columns = values[::-1][:count], columns[:, ::-1][:, :count]
    exact = len(x) * x.astype(int) - x.astype(int).sum(axis=0)
    return centred @ columns / np.sqrt(values), values / centred.var(axis=0).sum(), (exact**2).sum(axis=1)


def _compare(found, vectors: np.ndarray, components: int) -> None:
    rows = sorted(found, key=lambda r: (r.vec_id, r.component))
    assert len(rows) == len(vectors) * components
    got = np.array([r.whitened for r in rows]).reshape(len(vectors), components)
    whitened, explained, deviations = _expected(vectors, components)
    signs = np.sign((got * whitened).sum(axis=0))
    assert np.allclose(got, whitened * signs, atol=1e-8)
    assert np.allclose([r.explained for r in rows[:components]], explained)
    assert [r.deviation for r in rows[::components]] == deviations.tolist()
    assert {r.n for r in rows} == {len(vectors)} and all(r.identity_error < 1e-9 for r in rows)


def test_whitened_values_match_linear_algebra(stored):
    vectors = np.random.default_rng(1).normal(size=(300, 9)) * np.arange(1, 10)
    rows = [(k, v.tolist(), None) for k, v in enumerate(vectors.astype(np.float32))]
    unusable = [(900, None, 1), (901, [1.0] * 8 + [None], 1), (902, [float("nan")] * 9, 1), (903, [float("inf")] * 9, 1), (904, [], 1), (905, [1.0, 2.0], 1)]
    _compare(whitening.whitened(stored(rows + unusable, SCHEMA)).collect(), vectors.astype(np.float32), 9)
    assert whitening.whitened(stored(rows, SCHEMA), 4).filter("component > 4").count() == 0


def test_constant_and_dependent_dimensions_have_no_component(stored):
    base = np.random.default_rng(2).integers(-50, 50, (40, 3)).astype(float)
    vectors = np.column_stack([base, base[:, 0] + base[:, 1], np.full(40, 7.0)])
    _compare(whitening.whitened(stored([(k, v.tolist(), 0) for k, v in enumerate(vectors)], SCHEMA)).collect(), vectors, 3)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], [(None, None, None)]])
def test_tables_without_variance_give_no_rows(stored, rows):
    assert whitening.whitened(stored(rows, SCHEMA)).count() == 0


def test_repeated_ids_and_large_entries(stored):
    rows = [(k % 3, [1e30 if k == 5 else float(k), float(k * k % 7)], 0) for k in range(12)]
    found = whitening.whitened(stored(rows, SCHEMA)).collect()
    assert len(found) == 24 and all(np.isfinite(r.whitened) for r in found)
    assert {r.deviation for r in found} == {None}  # beyond a long


def test_equal_eigenvalues_span_their_space(spark):
    reflection = np.eye(6, dtype=int) * 6 - 2 * np.ones((6, 6), int)  # 6 five times, -6 once
    matrix = (reflection + 6 * np.eye(6, dtype=int)).astype(object)  # 12 five times, 0 once
    columns, values = whitening.components(spark, matrix)
    assert [a / b for a, b in values] == [12.0] * 5
    assert np.allclose(columns.T @ columns, np.eye(5)) and np.allclose(matrix.astype(float) @ columns, 12 * columns)


def test_characteristic_polynomial_and_roots(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 5]], object)
    assert whitening.characteristic(spark, matrix) == [-15, 23, -9, 1]  # (x - 1)(x - 3)(x - 5)
    roots = whitening.largest_roots([-15, 23, -9, 1], 2)
    assert [(a / (1 << bits), many) for a, bits, many in roots] == [(5.0, 1), (3.0, 1)]
    assert whitening.largest_roots([0, 0, 1], 2) == []


def test_scatter_is_exact_for_entries_of_any_size():
    vectors = np.random.default_rng(5).integers(-(1 << 62), 1 << 62, (50, 3))
    assert (whitening.exact_scatter(vectors) == vectors.astype(object).T @ vectors.astype(object)).all()
