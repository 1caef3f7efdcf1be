"""Audience, retention, genre, basket and climate jobs against plain-Python computations."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest

from helpers import rows
from quarry.plans import people, weather, words
from quarry.tables import load

RATINGS = "user_id bigint, movie_id bigint, rating int, ts bigint"


def _ratings(small_dir, spark):
    return [tuple(r) for r in load(spark, small_dir, "ratings").select(
        "user_id", "movie_id", "rating", "ts").collect()]


def _utc(ts):
    return datetime.fromtimestamp(ts, timezone.utc).date()


def test_age_bands(spark):
    data = [(1, "a", 30, 3), (1, "a", 30, 3), (2, "b", 39, 4), (3, "c", None, None), (4, "d", 999, 1),
            (5, "e", 0, 1), (6, "f", 120, None), (7, "g", 1, 2)]
    got = {r[0]: r[1:] for r in rows(people.people_age_bands(
        spark.createDataFrame(data, "id bigint, name string, age int, num_friends int")))}
    assert got == {"30-39": (2, 3.5), "unknown": (1, None), "impossible": (2, 1.0),
                   "120-129": (1, None), "0-9": (1, 2.0)}


def test_climate_indices(spark):
    rng = random.Random(4)
    start = date(2020, 12, 1)
    data = [("S", int(f"{start + timedelta(d):%Y%m%d}"), m, rng.choice([-50, 260, 210, 5, None, -9999]))
            for d in range(90) for m in ("TMIN", "TMAX") if rng.random() < 0.9]
    data += data[:20] + [("T", 20200101, "TMAX", 300), ("U", 20200101, "PRCP", 3)]
    got = {(r[0], r[1]): r[2:] for r in rows(weather.station_climate_indices(
        spark.createDataFrame(data, "station_id string, obs_date int, measure string, obs_value int")))}
    values = {(d, m): v for s, d, m, v in data if s == "S" and v not in (None, -9999)}

    def spell(days):
        days, best = set(days), 0
        for d in days:
            n = 0
            while d + timedelta(n) in days:
                n += 1
            best = max(best, n)
        return best

    for year in (2020, 2021):
        day = lambda measure, test: [datetime.strptime(str(d), "%Y%m%d").date() for (d, m), v in
                                     values.items() if m == measure and d // 10000 == year and test(v)]
        summer, frost = day("TMAX", lambda v: v > 250), day("TMIN", lambda v: v < 0)
        assert got["S", year] == (len(summer), len(day("TMAX", lambda v: v < 0)), len(frost),
                                  len(day("TMIN", lambda v: v > 200)), spell(summer), spell(frost))
    assert got["T", 2020] == (1, 0, None, None, 1, None) and len(got) == 3


def test_word_index(spark, scratch_dir):
    lines = spark.createDataFrame([(1, 2, "The the cat"), (1, 1, "a THE"), (2, 1, "..."), (2, 5, "cat")],
                                  "book_id bigint, line_no int, line string")
    got = rows(words.book_word_index(spark, lines, f"{scratch_dir}/index"))
    assert got == [("a", 1, 1, [1]), ("cat", 1, 1, [2]), ("cat", 2, 1, [5]), ("the", 1, 3, [1, 2])]
