"""The as-of join against a plain search, with busy keys, ties and versions across periods."""

import random

import pytest

from quarry.operators.asof import as_of


@pytest.mark.parametrize("period", [1, 7, 10_000])
def test_newest_version_at_each_time(spark, period):
    rng = random.Random(period)
    facts = [(rng.choice([1, 1, 1, 2, 3]), rng.randint(-40, 60), i) for i in range(300)]
    versions = [(rng.choice([1, 2, 4]), t, None if t % 5 == 0 else t * 10) for t in range(-30, 60, 3)]
    got = as_of(spark.createDataFrame(facts, "user bigint, at bigint, version bigint"),
                spark.createDataFrame(versions + versions[:5], "user bigint, t bigint, v bigint"),
                "user", "at", "t", ["v"], period)
    want = []
    for user, at, i in facts:
        mine = [(t, v) for u, t, v in versions if u == user and t <= at]
        want.append((user, at, i, max(mine, key=lambda x: x[0])[::-1] if mine else None))
    assert sorted((tuple(r[:3]) + (r[3] and tuple(r[3]),) for r in got.collect()), key=str) == sorted(want, key=str)
