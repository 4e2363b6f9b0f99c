"""Whitened embeddings against a dense eigensolver, with equal eigenvalues and odd vectors."""

import numpy as np
import pytest

from basketry.llm.whitening import eigenvectors, exact_products, largest_roots, polynomial_modulo, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, whitened string, n string"


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows):
        table = [(i, None if v is None else [None if c is None else float(c) for c in v], "x", "y") for i, v in rows]
        spark.createDataFrame(table, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
        return str(tmp_path)

    return write


def test_components_equal_those_of_a_dense_solver(spark, folder):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 12)) * np.linspace(0.2, 2, 12)).astype(np.float32)
    odd = [(None, vectors[0]), (7, vectors[7]), (900, None), (901, [1, None]), (902, [np.nan] * 12), (903, [np.inf] * 12), (904, [0.5] * 3), (905, [])]
    rows = whitened_embeddings(spark, folder([*enumerate(vectors), *odd])).collect()
    padded = np.zeros((2, 12))
    padded[0, :3] = 0.5
    x = np.floor(np.vstack([vectors, vectors[:1], vectors[7:8], padded]).astype(float) * 1024) + 100_000
    n = len(x)
    assert len(rows) == 8 * n and {r.n for r in rows} == {n} and {r.vec_id for r in rows if (r.vec_id or 0) > 400} == {904, 905}
    centred = x - x.mean(axis=0)
    values, dense = np.linalg.eigh(centred.T @ centred / n)
    deviations = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for r in rows:
        if r.vec_id is None or r.vec_id == 7 or r.vec_id > 400:
            continue
        expected = centred[r.vec_id] @ dense[:, -r.component] / values[-r.component] ** 0.5
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-12)
        assert r.deviation == int(deviations[r.vec_id])
    assert 0 <= rows[0].identity_error < 1e-9


@pytest.mark.parametrize("rows, expected", [([], 0), ([(1, None)], 0), ([(1, [1, 2]), (2, [1, 2])], 0), ([(1, [1, 2]), (2, [1, 3])], 2), ([(1, [1e30, 0]), (2, [0, 1])], 2)])
def test_tables_with_little_variance(spark, folder, rows, expected):
    assert whitened_embeddings(spark, folder(rows)).count() == expected


def test_equal_eigenvalues_get_orthogonal_components():
    turn = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]])  # orthogonal, 3 long
    matrix = (turn @ np.diag([7, 7, 2]) @ turn.T).astype(object)
    p = 2**31 - 1
    polynomial = [c - p if 2 * c > p else c for c in polynomial_modulo(matrix, p)]
    values = largest_roots(polynomial, 3)
    assert [round(float(v), 9) for v in values] == [63, 63, 18]
    vectors = eigenvectors(matrix, values)
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15)
    assert np.allclose(vectors @ matrix.astype(float), np.diag([63, 63, 18]) @ vectors, atol=1e-12)


def test_products_of_large_entries_are_exact():
    x = np.array([[2**50, -3], [-(2**49) - 1, 2**21]])
    assert exact_products(x).tolist() == (x.astype(object).T @ x.astype(object)).tolist()
