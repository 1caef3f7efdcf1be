"""Co-rating similarity against hand-computed values and brute-force pair enumeration."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from helpers import rows
from quarry.plans import movies as M

SCHEMA = "user_id bigint, movie_id bigint, rating int, ts bigint"
# Made-up ratings: user -> {movie: rating}.
TABLE = {1: {10: 5, 20: 1, 30: 3, 40: 0}, 2: {10: 4, 20: 2, 30: 3}, 3: {10: 1, 20: 5, 30: 3}}


def ratings(spark, extra=()):
    data = [(u, m, r, 1000 + i) for i, (u, ms) in enumerate(TABLE.items()) for m, r in ms.items()]
    return spark.createDataFrame(data + list(extra), SCHEMA)


def scores(df):
    return {(r[0], r[1]): (r[2], r[3]) for r in rows(df)}


def test_cosine_values(spark):
    got = scores(M.movie_cosine_pairs(ratings(spark)))
    assert got[(10, 20)][0] == pytest.approx(0.507093, abs=1e-6) and got[(10, 20)][1] == 3
    assert got[(10, 30)][0] == pytest.approx(0.890871, abs=1e-6)
    assert got[(20, 30)][0] == pytest.approx(0.843274, abs=1e-6)
    assert got[(10, 40)] == (0.0, 1) and got[(20, 40)] == (0.0, 1) and got[(30, 40)] == (0.0, 1)


def test_nullable_cosine(spark):
    df = ratings(spark, [(4, 10, None, 5), (4, 20, None, 6)])
    got = scores(M.movie_cosine_nullable(df))
    assert got[(10, 40)] == (None, 1)
    assert got[(10, 20)][1] == 3 and got[(10, 20)][0] == pytest.approx(0.507093, abs=1e-6)


def test_pearson_values(spark):
    got = scores(M.movie_pearson_pairs(ratings(spark)))
    assert got[(10, 20)] == (1.0, 2)
    assert got[(10, 30)] == (None, 2)
    assert got[(20, 30)] == (None, 1)
    assert (20, 40) not in got and (30, 40) not in got


def brute_force(data, left_above=None):
    """Cosine sums by enumerating every pair of rows of every user."""
    by_user = defaultdict(list)
    for u, m, r, _ in data:
        if r is not None:
            by_user[u].append((m, r))
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for items in by_user.values():
        for m1, x in items:
            for m2, y in items:
                if m1 < m2 and (left_above is None or x > left_above):
                    a = acc[(m1, m2)]
                    a[0] += x * y
                    a[1] += x * x
                    a[2] += y * y
                    a[3] += 1
    out = {}
    for k, (sxy, sxx, syy, n) in acc.items():
        den = math.sqrt(sxx) * math.sqrt(syy)
        out[k] = (0.0 if den == 0 else sxy / den, n)
    return out


def random_ratings(seed=3, users=30, movies=25):
    import random

    rnd = random.Random(seed)
    data = []
    for u in range(users):
        # One heavy user and many light ones, with copies and re-ratings (made-up data).
        n = 60 if u == 0 else rnd.randint(1, 8)
        for _ in range(n):
            m = rnd.randint(1, movies)
            r = rnd.choice([1, 2, 3, 4, 5, 5, None, 0, 6])
            data.append((u, m, r, rnd.randint(0, 100)))
            if rnd.random() < 0.1:
                data.append(data[-1])
    return data
