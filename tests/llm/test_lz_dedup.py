"""Repeated passages against a dictionary of all 35-word windows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from quarry.llm import lz_dedup, repeats

WORD = re.compile("[^\x20\x09-\x0d]+")


def _expected(rows, size=35):
    texts = {i: WORD.findall(t or "") for i, t in rows}
    seen = Counter(tuple(w[a:a + size]) for w in texts.values() for a in range(len(w) - size + 1))
    out = {}
    for i, words in texts.items():
        gone = {k for a in range(len(words) - size + 1) if seen[tuple(words[a:a + size])] > 1
                for k in range(a, a + size)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def _rows():
    """Texts made up for the test, with shared passages around the limit of 35 words."""
    rng = random.Random(6)
    fresh = lambda n: [rng.choice(["", "é"]) + str(rng.randrange(400)) for _ in range(n)]
    shared = [fresh(n) for n in (20, 34, 35, 36, 50, 120)]
    texts = [fresh(rng.randint(0, 150)) for _ in range(60)]
    for _ in range(90):
        a, b = rng.choice(shared), rng.choice(shared)
        texts.append(fresh(rng.randint(0, 9)) + a + fresh(rng.choice([0, 1])) + b[rng.randint(0, 9):])
    texts += [["x"] * 34, ["y"] * 36, ["a", "b"] * 300, texts[70], texts[70], texts[3] * 2]
    joined = [rng.choice([" ", "  ", "\n", "\t\r\n"]).join(t) + rng.choice(["", " "]) for t in texts]
    joined += [None, "", " \n"]
    rng.shuffle(joined)
    return list(enumerate(joined))


def test_result_matches_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in lz_dedup.repeated_passages(docs).collect()}
    assert found == _expected(rows)


@pytest.mark.parametrize("common_uses", [1, 12])
def test_spread_windows_give_the_same_result(spark, common_uses):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    out = repeats.find_repeats(docs, lz_dedup.PASSAGES, lz_dedup._finish, "id bigint, n_words bigint, n_removed bigint, kept_sha256 string", common_uses=common_uses)
    assert {r[0]: tuple(r)[1:] for r in out.collect()} == _expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert lz_dedup.repeated_passages(docs).count() == 0
