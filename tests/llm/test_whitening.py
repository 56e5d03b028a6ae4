"""Whitened embeddings against a plain numpy version."""

import math

import numpy as np
import pytest

from kairos.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, weight long, result string"


def _vectors(spark, vectors):
    return spark.createDataFrame([(i, v, 5, "mine") for i, v in enumerate(vectors)], SCHEMA)


def _plain(vectors, most=8):
    """Whitening by the textbook, over all rows."""
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100000 for c in v] for v in vectors])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return (centred @ axes / np.sqrt(values))[:, :most], values / values.sum(), [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]


def test_like_plain_whitening(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(0, 1, (300, 12)) @ rng.normal(0, 0.2, (12, 12)) + 0.3).astype(np.float32)
    vectors = [[float(c) for c in v] for v in np.concatenate([vectors, np.repeat(vectors[:1], 150, axis=0), vectors[5:40]])]
    odd = [None, [], [float("nan")] + [0.0] * 11, [0.1] * 11 + [None], [float("-inf")] * 12, [3e38] * 12, [0.5] * 3]
    found = {r.row.vec_id: r for r in whiten_vectors(_vectors(spark, vectors + odd).repartition(5)).collect()}
    assert sorted(found) == list(range(len(vectors)))
    white, explained, deviation = _plain(vectors)
    own = np.array([found[i].result.whitened for i in range(len(vectors))])
    signs = np.sign((own * white).sum(axis=0))
    assert own.shape[1] == 8 and np.abs(own * signs - white).max() < 1e-7
    assert [found[i].result.deviation for i in range(len(vectors))] == deviation
    assert found[0].result.explained == pytest.approx(explained[:8].tolist(), rel=1e-9)
    assert found[0].result.n == len(vectors) and found[0].result.identity_error < 1e-9
    assert found[0].row.result == "mine" and found[0].row.weight == 5


def test_each_distinct_vector_once(spark):
    vectors = [[0.0, 0.0], [1.0, 0.5], [1.0, 0.5], [1.0, 0.5], [0.25, 2.0]]
    found = {r.row.vec_id: r.result for r in whiten_vectors(_vectors(spark, vectors), by_count=False).collect()}
    white, _, _ = _plain([vectors[0], vectors[1], vectors[4]])
    own = np.array([found[i].whitened for i in (0, 1, 4)])
    assert np.abs(np.abs(own) - np.abs(white)).max() < 1e-9 and found[1] == found[3] and found[0].n == 3


def test_without_variance_or_rows(spark):
    same = whiten_vectors(_vectors(spark, [[1.0, 2.0]] * 4)).collect()
    assert [(r.result.whitened, r.result.deviation, r.result.n) for r in same] == [([], 0, 4)] * 4
    assert whiten_vectors(_vectors(spark, [None, []])).collect() == []
    assert whiten_vectors(_vectors(spark, [[1.0]]).limit(0)).collect() == []


def test_deviation_beyond_64_bits(spark):
    far = whiten_vectors(_vectors(spark, [[1e9], [-1e9], [0.0], [0.0]])).collect()
    x = [math.floor(1024 * c) + 100000 for c in (1e9, -1e9, 0, 0)]
    exact = [(4 * v - sum(x)) ** 2 for v in x]
    assert [r.result.deviation for r in sorted(far, key=lambda r: r.row.vec_id)] == [v if v < 2 ** 63 else None for v in exact]
