"""Repetition rules against a plain-Python count of the same quantities."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from quarry.llm import repetition
from quarry.llm import textbytes as tb

WORD = re.compile("[^\x20\x09-\x0d]+")


def _plain(text, sizes=(3, 5, 8, 10)):
    words = WORD.findall(text or "")
    out = {"n_words": len(words), "word_chars": sum(map(len, words)),
           "n_symbols": len(re.findall(r"[#*$%&|<>]", text or ""))}
    for n in sizes:
        grams = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        seen = Counter(grams)
        inside = {j for i, g in enumerate(grams) if seen[g] > 1 for j in range(i, i + n)}
        out[f"chars_{n}"] = sum(len(words[j]) for j in inside)
        if n == 3:
            out["n_repeat_words"] = len(inside)
    earlier, out["n_dup_lines"], out["line_chars"] = set(), 0, 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            if line in earlier:
                out["n_dup_lines"] += 1
                out["line_chars"] += sum(map(len, WORD.findall(line)))
            earlier.add(line)
    return out


def _texts():
    rng = random.Random(3)
    vocabulary = ["a", "b", "é", "日本", "x#", "|", "long-word", " ", "\x1f"]
    gaps = [" ", "  ", "\n", "\t", "\r\n", "\x0b"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randint(0, 90)))
             for _ in range(150)]
    return [None, "", " ", "\n\n", "one", "same line\nsame line", "w " * 5000, *texts]


def test_counts_match_plain_python(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r.asDict() for r in repetition.repetition_quality(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = _plain(text)
        assert {k: found[i][k] for k in want} == want, text
        base = want["n_words"] < 50 or 2 * want["n_repeat_words"] > want["n_words"]
        assert found[i]["base_failed"] == base
        assert not (base and found[i]["kept"])


def test_varied_text_is_kept_and_repeated_text_is_not(spark):
    varied = " ".join(f"w{i * 7919 % 1000}" for i in range(300))
    looped = " ".join(f"w{i % 100}" for i in range(150)) + " " + " ".join(map(str, range(160)))
    docs = spark.createDataFrame([(1, varied, "x"), (2, looped, "y")],
                                 "doc_id bigint, text string, n_words string")
    found = {r["doc_id"]: (r["base_failed"], r["kept"])
             for r in repetition.repetition_quality(docs).collect()}
    assert found == {1: (False, True), 2: (False, False)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repetition.repetition_quality(docs).count() == 0


def test_many_texts_need_little_memory_at_a_time():
    data, offsets = tb.as_bytes(pa.array(["some words that are made up for this test " * 50] * 2000))
    tracemalloc.start()
    for lo, hi in tb.slices(offsets):
        own = offsets[lo:hi + 1]
        repetition._measure(data[own[0]:own[-1]], own - own[0], [3, 5, 8, 10])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
