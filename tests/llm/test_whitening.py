"""Whitened embeddings against numpy on one machine."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clinstar.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


@pytest.fixture(scope="module")
def rows():
    """Correlated vectors; copies make up a third, and some can't be used."""
    rng = np.random.default_rng(2)
    mix = rng.normal(size=(6, 6))
    vectors = (rng.normal(size=(200, 6)) @ mix).astype(np.float32).tolist()
    vectors += [vectors[0]] * 100
    found = [(i, v, "x") for i, v in enumerate(vectors)] + [(5, vectors[5], "x"), (None, vectors[6], "x")]
    return found + [(900, None, "x"), (901, [1.0, None] + [0.0] * 4, "x"), (902, [math.nan] * 6, "x"),
                    (903, [math.inf] * 6, "x"), (904, [1.0], "x"), (905, [], "x")]


def _expected(rows):
    used = [(i, np.floor(256 * np.array(v, dtype=float)).astype(np.int64)) for i, v, _ in rows
            if v and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.unique(np.array([x for _, x in used]), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-variance)[:4]
    out = []
    for i, x in used:
        places = (x - sums / n) @ axes[:, order] / np.sqrt(variance[order])
        for c in range(4):
            out.append((i, c + 1, n, int(((n * x - sums) ** 2).sum()), places[c],
                        variance[order[c]] / variance.sum()))
    return out


def test_whitening_equals_numpy(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    key = lambda r: (str(r[0]), r[1], r[3], abs(r[4]))
    found, expected = sorted(map(tuple, found), key=key), sorted(_expected(rows), key=key)
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    for component in range(1, 5):
        ours = np.array([r[4] for r in found if r[1] == component])
        theirs = np.array([r[4] for r in expected if r[1] == component])
        sign = np.sign(ours[np.abs(theirs).argmax()] * theirs[np.abs(theirs).argmax()])
        assert np.allclose(sign * ours, theirs, atol=1e-8)
    assert np.allclose([r[5] for r in found], [r[5] for r in expected])
    assert {r[6] for r in found} == {found[0][6]} and found[0][6] < 1e-6


def test_slabs_change_nothing(spark, rows):
    vectors = whitening.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(6).drop("x"))
    whole, cut = (whitening.fit(vectors, slab_bytes=b) for b in (1 << 30, 6 * 8 * 60))
    assert np.allclose(np.abs(whole.matrix), np.abs(cut.matrix)) and whole.sums == cut.sums
    a, b = ({(r.vec_id, tuple(r.x)): r.whitened for r in
             whitening.whiten(vectors, whole, slab_bytes=s).collect()} for s in (1 << 30, 6 * 8 * 60))
    assert a.keys() == b.keys() and all(np.allclose(a[k], b[k]) for k in a)


@pytest.mark.parametrize("some", [[], [(1, None, "x")], [(1, [0.5, 0.25], "x")] * 3])
def test_too_few_vectors_have_no_components(spark, tmp_path, some):
    spark.createDataFrame(some, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
