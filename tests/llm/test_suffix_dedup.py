"""Repeated substrings against a dictionary of all 200-byte strings."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import repeats
from quarry.llm import suffix_dedup as sd


def _expected(rows, size=200):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[a:a + size] for t in texts.values() for a in range(len(t) - size + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for a in range(len(t) - size + 1):
            if seen[t[a:a + size]] > 1:
                gone[a:a + size] = b"\1" * size
        spans = sum(gone[a] and (a == 0 or not gone[a - 1]) for a in range(len(t)))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def _rows():
    """Texts made up for the test, with shared passages around the limit of 200 bytes."""
    rng = random.Random(8)
    fresh = lambda n: "".join(rng.choices("abcdefg é", k=n))
    shared = [fresh(n) for n in (150, 185, 199, 200, 201, 260, 700)]
    texts = [fresh(rng.randint(0, 900)) for _ in range(60)]
    for _ in range(90):
        a, b = rng.choice(shared), rng.choice(shared)
        texts.append(fresh(rng.randint(0, 50)) + a + fresh(rng.choice([0, 3])) + b[rng.randint(0, 40):])
    texts += [None, "", "x" * 150, "x" * 201, "ab" * 500, "abc" * 70 + "q" + "abc" * 70,
              *[texts[3] * 2] * 3, texts[70], texts[70]]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_result_matches_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in sd.repeated_substrings(docs).collect()}
    assert found == _expected(rows)


def test_merge_gives_sorted_order_and_shared_prefixes():
    rng = random.Random(2)
    runs = [sorted({bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(0, 40))})
            for _ in range(7)]
    coded = [sd.front_decode(sd.front_code(r)) for r in runs]
    assert [c[0] for c in coded] == runs
    merged = [(runs[r][k], n) for r, k, n in sd.merge_runs(coded)]
    assert [m[0] for m in merged] == sorted(s for r in runs for s in r)
    for (a, _), (b, n) in zip(merged, merged[1:]):
        assert n == sd.shared_prefix(a, b)


@pytest.mark.parametrize("common_uses", [1, 12])
def test_spread_windows_give_the_same_result(spark, common_uses):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    out = repeats.find_repeats(docs, sd.SUFFIXES, sd._finish, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", common_uses=common_uses)
    assert {r[0]: tuple(r)[1:] for r in out.collect()} == _expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert sd.repeated_substrings(docs).count() == 0


def test_no_range_gets_a_stretch_per_text_of_a_common_passage(monkeypatch):
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage = fresh(400)
    texts = [(fresh(150) + passage + fresh(150)).encode() for _ in range(300)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.arange(0, len(data) + 1, 700)
    monkeypatch.setattr(repeats, "_slices", lambda folder, chunk: [(None, data, offsets)])
    found = repeats._report(sd.SUFFIXES, "", 0)
    grams = np.sort(found["gram"].to_numpy().view(np.uint64)[found["uses"].to_numpy() > 1])
    sent = repeats._send(sd.SUFFIXES, "", 0, grams, np.ones(len(grams), bool), 50)
    sizes = [len(p) for r, p in zip(sent["range"].to_pylist(), sent["packed"].to_pylist()) if r >= 0]
    assert len(sizes) == 50 and max(sizes) < 2 * sum(sizes) / len(sizes)
