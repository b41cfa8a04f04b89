"""Whitening of embeddings, against a dense decomposition."""

import numpy as np
import pytest

from crashlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def vectors(spark, rows):
    """Rows with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


def dense(kept):
    """(distinct vectors, eigenvalues, eigenvectors) of whole-number vectors."""
    x = np.unique(np.floor(np.float32(kept).astype(float) * 256), axis=0)
    z = x - x.mean(0)
    values, directions = np.linalg.eigh(z.T @ z / len(z))
    return x, values[::-1], directions[:, ::-1]


def test_components_match_a_dense_decomposition(spark):
    r = np.random.default_rng(3)
    made = (r.standard_normal((400, 12)) * np.linspace(2, 0.5, 12) - 0.3).tolist()
    odd = [None, [], [None] * 12, [0.1] * 11 + [float("nan")], [float("inf")] * 12, [1.0] * 3]
    rows = [*enumerate(made + odd), *((7, made[7]) for _ in range(200)), (None, made[1])]
    got = whitening.whiten_embeddings(vectors(spark, rows)).collect()
    x, values, directions = dense(made)
    assert len(got) == 4 * 601 and {g.n for g in got} == {len(x)}
    for k in range(4):
        own = [g for g in got if g.component == k + 1]
        raw = np.floor(np.float32([made[1 if g.vec_id is None else g.vec_id] for g in own]).astype(float) * 256)
        expected = (raw - x.mean(0)) @ directions[:, k] / np.sqrt(values[k])
        found = np.array([g.whitened for g in own])
        assert np.abs(found * np.sign(found @ expected) - expected).max() < 1e-9
        exact = [sum((len(x) * int(a) - int(b)) ** 2 for a, b in zip(v, x.sum(0))) for v in raw]
        assert [int(g.deviation) for g in own] == exact
        assert own[0].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
    assert got[0].identity_error < 1e-9


def test_eigenpairs_of_close_and_repeated_values():
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((40, 40)))[0]
    for values in ([5, 5, 5, 5, 5, 1], [9, 9 - 1e-6, 3, 3, 2, 1], [1, 0, 0, 0, 0, 0]):
        full = np.concatenate([values, np.linspace(0.9, 0, 34) * values[-1]])
        operator = turn * full @ turn.T
        found, directions = whitening.leading_eigenpairs(operator, 40, 4)
        assert np.abs(found - full[:4]).max() < 1e-12
        assert np.abs(operator @ directions - directions * found).max() < 1e-11
        assert np.abs(directions.T @ directions - np.eye(4)).max() < 1e-12


def test_minres_solves_in_as_many_steps_as_dimensions():
    r = np.random.default_rng(2)
    a = r.standard_normal((9, 9))
    a, right = a + a.T, r.standard_normal((9, 3))
    assert np.abs(a @ whitening.minres(lambda v: a @ v, right, 9) - right).max() < 1e-8


def test_few_or_flat_vectors(spark):
    flat = [(i, [float(i), 2.0 * i, 1.0]) for i in range(5)]
    got = whitening.whiten_embeddings(vectors(spark, flat)).collect()
    assert [g.component for g in got] == [1] * 5  # the others don't vary
    assert sorted(abs(g.whitened) for g in got) == pytest.approx([0, 0.5**0.5, 0.5**0.5, 2**0.5, 2**0.5])
    for rows in ([], [(1, None)], [(1, [0.5, 0.5])] * 3):
        assert whitening.whiten_embeddings(vectors(spark, rows)).count() == 0
