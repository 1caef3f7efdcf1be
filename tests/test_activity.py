"""Stretches of activity from streams in any order, against plain loops over all rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import rows
from quarry.streaming import activity as ac

T0 = dt.datetime(2024, 3, 30, 22)


def plain_sessions(events, gap):
    found = {}
    for user, at in sorted((u, t) for u, t in events if u is not None and t is not None):
        mine = found.setdefault(user, [])
        if mine and at - mine[-1][1] <= gap:
            mine[-1] = (mine[-1][0], at, mine[-1][2] + 1)
        else:
            mine.append((at, at, 1))
    return sorted((u, *x) for u, mine in found.items() for x in mine)


def made_up_events(seed):
    """Events made up for the test: neighbours are often exactly half an hour apart."""
    rng = random.Random(seed)
    return [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None] + [T0 + dt.timedelta(
        minutes=15 * rng.randint(0, 300), microseconds=rng.choice([0, 0, 1])) for _ in range(9)]))
        for _ in range(400)]


def test_nothing_arrived(spark, scratch_dir):
    assert rows(ac.current_silences(spark, scratch_dir)) == []
    assert rows(ac.current_sessions(spark, scratch_dir)) == []
