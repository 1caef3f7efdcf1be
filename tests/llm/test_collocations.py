"""Collocations against a plain count of all phrases, and exact arithmetic on large counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import collocations as co

SCHEMA = "doc_id bigint, text string, lang string, n double, phrase string"


def _plain(docs, max_words, min_count, percent, top):
    count, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang, text = lang or "und", text or ""
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for m in range(1, max_words + 1):
                count[lang].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= percent * a
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def _docs(seed=1):
    rng = random.Random(seed)
    words = ["new", "york", "City", "stock", "Éx", "a", "b", "to", "the", "#x"]
    texts = []
    for i in range(150):
        parts = [rng.choice(["new york city", "stock  exchange", rng.choice(words), rng.choice(words)])
                 + rng.choice([" ", " ", "\t ", ". ", ",", "\n", " \x0b"]) for _ in range(rng.randint(1, 40))]
        texts.append(("".join(parts), rng.choice(["en", "de", None])))
    return texts + texts[:5] + [(None, "en"), ("", None), (" . ", "fr"), ("new york " * 3000, "en")]


@pytest.mark.parametrize(("max_words", "min_count", "percent", "top"),
                         [(5, 5, 100, 2000), (5, 3, 60, 20), (2, 2, 100, 10), (3, 1, 100, 5000)])
def test_equals_plain_counts(spark, monkeypatch, max_words, min_count, percent, top):
    monkeypatch.setattr(co, "SLICE_BYTES", 700)  # many slices, also with counts handed on early
    monkeypatch.setattr(co, "TALLY_PHRASES", 40 * min_count)
    docs = _docs()
    rows = spark.createDataFrame([(i, t, g, 1.0, "x") for i, (t, g) in enumerate(docs)], SCHEMA)
    got = co.collocations(rows.repartition(3), max_words=max_words, min_count=min_count,
                          covered_percent=percent, top=top, filter_bits=1 << 12)
    assert sorted(map(tuple, got.collect())) == _plain(docs, max_words, min_count, percent, top)


def test_words_that_are_names_of_languages(spark):
    docs = [("es de en " * 30, "de"), ("de es " * 70, "es"), ("en es de " * 20, "en"), ("es und", None)]
    rows = spark.createDataFrame([(i, t, g, 1.0, "x") for i, (t, g) in enumerate(docs)], SCHEMA)
    got = co.collocations(rows.coalesce(1), max_words=3, min_count=10, filter_bits=1 << 12)
    assert sorted(map(tuple, got.collect())) == _plain(docs, 3, 10, 100, 2000)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    a, l, r, n = 10**15 + 7, 3 * 10**15 + 1, 10**15 + 9, 10**17 + 3
    counts = spark.createDataFrame([("en", "", n), ("en", "x y", a), ("en", "x", l), ("en", "y", r)],
                                   "lang string, phrase string, n bigint")
    monkeypatch.setattr(co, "count_phrases", lambda *_: counts)
    (row,) = co.collocations(spark.createDataFrame([], SCHEMA)).collect()
    assert tuple(row) == ("en", 1, "x y", a, l, r, n, 1000 * a * n // (l * r))


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
