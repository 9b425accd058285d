"""Whitened vectors against a direct eigendecomposition; all vectors are made up for the tests."""

import numpy as np
import pytest

from wardstat.llm.whitening import Spectrum, whiten_vectors

SCHEMA = "vec_id long, embedding array<double>, n string"


@pytest.mark.parametrize("kind", ["random", "repeated", "few", "tiny"])
def test_rank_one_updates(kind):
    rng = np.random.default_rng(7)
    rows = {
        "random": rng.normal(size=(60, 12)),
        "repeated": np.repeat(rng.normal(size=(4, 12)), 10, axis=0),
        "few": np.eye(12)[:5],
        "tiny": rng.normal(size=(40, 12)) * np.logspace(0, -12, 12),
    }[kind]
    found, whole = Spectrum.of(rows), rows.T @ rows
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(12), atol=1e-12)
    assert np.allclose((found.vectors * found.values) @ found.vectors.T, whole, atol=1e-12 * np.abs(whole).max())


def test_whitening_matches_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(3000, 10)) * np.linspace(3, 0.5, 10) + 5, 3)
    vectors[2000:] = vectors[0]
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("inf")] + [0.0] * 9, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(None, vectors[1].tolist(), "x")]
    frame = spark.createDataFrame(rows + [(9000 + i, v, None) for i, v in enumerate(odd)], SCHEMA).repartition(13)
    got = whiten_vectors(frame).collect()
    assert len(got) == 4 * 3001 and sum(r.vec_id is None for r in got) == 4

    x = np.floor(vectors * 256).astype(int)
    points = np.unique(x, axis=0)
    n, centred = len(points), points - points.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for k in range(4):
        rows = sorted((r for r in got if r.component == k + 1 and r.vec_id is not None), key=lambda r: r.vec_id)
        want = (x - points.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        mine = np.array([r.whitened for r in rows])
        assert np.allclose(mine * np.sign(mine[5] * want[5]), want, atol=1e-9)
        assert abs(rows[0].explained - values[-1 - k] / values.sum()) < 1e-12 and rows[0].identity_error < 1e-9
    deviation = ((n * x - points.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in rows] == deviation.tolist() and {r.n for r in got} == {n}


def test_small_and_extreme_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whiten_vectors(empty).count() == 0 and "whitened" in whiten_vectors(empty).columns
    same = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).collect()
    assert {(r.component, r.whitened, r.explained, r.deviation) for r in same} == {(1, None, None, 0), (2, None, None, 0)}
    huge = whiten_vectors(spark.createDataFrame([(i, [1e30 * i, 2.0, 1.0 * i], "") for i in range(5)], SCHEMA)).collect()
    assert len(huge) == 15 and all(r.deviation is None for r in huge)
