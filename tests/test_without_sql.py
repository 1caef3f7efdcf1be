"""Jobs without reference SQL, checked on the stored tables against brute force in Python,
an exact limiting case, or the structure their answer must have."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest

from helpers import data_root, rows
from quarry import tables
from quarry.plans import heroes as H

FOLDERS = ["sf0.001", "odd"]


def brute_names(raw_lines):
    """Name lines parsed in plain Python: id before the first quote, name up to the next."""
    out = []
    for b in raw_lines:
        line = bytes(b).decode("latin-1")
        if '"' not in line:
            continue
        head, rest = line.split('"', 1)
        name = rest.split('"', 1)[0]
        if re.fullmatch(r"\s*[+-]?[0-9]+\s*", head) and name:
            out.append((int(head.strip()), name))
    return out


def brute_degrees(lines):
    deg = defaultdict(int)
    for line in lines:
        toks = line.split()
        deg[int(toks[0])] += len(toks) - 1
    return deg


@pytest.mark.parametrize("folder", FOLDERS)
def test_hero_names_and_extremes_match_brute_force(spark, folder):
    d = f"{data_root()}/{folder}"
    raw = [r[0] for r in rows(tables.load(spark, d, tables.HERO_NAMES).select("line_bytes"))]
    names = brute_names(raw)
    assert sorted(rows(H.parse_hero_names_quoted_job(spark, d))) == sorted(names)
    lookup = {}
    for i, n in names:
        lookup[i] = max(lookup.get(i, n), n)
    lines = [r[0] for r in rows(tables.load(spark, d, tables.GRAPH_LINES).select("line"))]
    deg = brute_degrees(lines)
    best = max(deg.items(), key=lambda kv: (kv[1], kv[0]))
    assert rows(H.most_popular_hero_job(spark, d)) == [(best[0], lookup.get(best[0]), best[1])]
    low = min(deg.values())
    want = sorted((i, lookup[i], low) for i, v in deg.items() if v == low and i in lookup)
    assert sorted(rows(H.most_obscure_heroes_job(spark, d))) == want
