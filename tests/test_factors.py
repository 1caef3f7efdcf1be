"""Movies with similar factors against all cosines, also where a bucket is compared in parts."""

import numpy as np

from quarry.operators import model


def test_closest_vectors_in_parts_equal_all_cosines(monkeypatch):
    monkeypatch.setattr(model, "BUCKET_ROWS", 7)
    rng = np.random.default_rng(2)
    vectors = rng.integers(0, 3, (30, 4)) / 4
    ids = np.arange(30) * 3
    parts = [model._closest(ids, vectors, begin, 4, 0.5) for begin in range(0, 30, 7)]
    got = list(zip(*(np.concatenate(c).tolist() for c in zip(*parts, strict=True)), strict=True))
    cosines = vectors @ vectors.T
    want = [(3 * i, 3 * j, cosines[i, j]) for i in range(30)
            for j in sorted((j for j in range(30) if j != i), key=lambda j: (-cosines[i, j], j))[:4]
            if cosines[i, j] >= 0.5]
    assert got == want


def test_pairs_are_compared_inside_their_buckets(spark):
    vectors = [(i, [float(np.cos(i)), float(np.sin(i))]) for i in range(40)]
    got = model.similar_by_factors(spark.createDataFrame(vectors, "movie_id bigint, vec array<double>"), 3)
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == 120
