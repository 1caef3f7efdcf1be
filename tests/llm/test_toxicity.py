"""Toxicity scores: features, trees and calibration against plain definitions, held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa

from quarry.llm import textbytes as tb
from quarry.llm import toxicity as tx


def _made_up(n, seed=1):
    """Texts made up for the test. A fifth holds words of an invented insulting vocabulary, which no
    built-in list has, or known insults in obfuscated spelling."""
    rng = random.Random(seed)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(400)]
    bad = ["zorkel", "zorkelig", "brumfitz", "1d!ot", "quazzle", "m0ron"]
    texts, labels = [], []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(15, 200))
        labels.append(int(i % 5 == 0))
        if labels[-1]:
            for _ in range(rng.randint(2, 6)):
                words.insert(rng.randrange(len(words)), rng.choice(["you ", "", ""]) + rng.choice(bad))
        texts.append(" ".join(words) + ".")
    return texts, np.array(labels)


def _tokens(texts):
    return tx.Tokens.of(*tb.as_bytes(pa.array(texts)))


def test_obfuscated_words_count_as_the_words_they_stand_for():
    both = _tokens(["an idiot", "AN 1diot", "5 $ a!", "1d!ot"])
    clear, words = both.terms[0][1], both.terms[0]
    assert words[-1] == clear == words[3]
    assert both.rates[3][4] > both.rates[0][4] == both.rates[2][4] == 0


def test_second_person_near_an_insult():
    x = tx.Lexicon().features(_tokens(["you idiot", "you " + "a " * 9 + "idiot", "", "idiot"]))
    density, near = x[:, 5], x[:, 6]
    assert near.tolist() == [1, 0, 0, 0] and density[0] == 0.5 and density[2] == 0


def test_own_words_are_left_out_of_training_features():
    """A term of exactly the least number of toxic texts describes none of them."""
    texts = ["zorkel one", "zorkel two", "zorkel six"] + [f"plain text {i}" for i in range(60)]
    labels = np.array([1] * 3 + [0] * 60)
    tokens = _tokens(texts)
    lexicon = tx.Lexicon.mined([tokens], [labels])
    assert lexicon.features(tokens, labels)[:3, 1].tolist() == [0, 0, 0]
    assert (lexicon.features(tokens)[:3, 1] > 0).all()


def test_first_split_is_the_best_one():
    rng = np.random.default_rng(1)
    binned, slope = rng.integers(0, tx.BINS, (200, 3)), rng.standard_normal(200)
    slope[binned[:, 1] > 11] += 3
    curve = np.full(200, 0.25)
    gain = lambda m: slope[m].sum()**2 / (curve[m].sum() + 1)
    best = max((gain(binned[:, k] <= c) + gain(binned[:, k] > c), k, c)
               for k in range(3) for c in range(tx.BINS))
    feature, cut, _ = tx._grow(binned, slope, curve)
    assert (feature[0], cut[0]) == best[1:]


def test_isotonic_curve_is_the_closest_rising_one():
    rng = np.random.default_rng(3)
    score, y = rng.permutation(40) / 40.0, rng.integers(0, 2, 40).astype(float)
    at, level = tx.isotonic(score, y, np.ones(40))
    assert (np.diff(at) > 0).all() and (np.diff(level) > 0).all()
    order = np.argsort(score)
    y = y[order]
    # The definition: the least, over all ends, of the greatest mean from a start to that end.
    want = [min(max(y[a:b + 1].mean() for a in range(i + 1)) for b in range(i, 40)) for i in range(40)]
    assert np.allclose(sorted(set(np.round(want, 9))), level)


def test_held_out_accuracy(spark):
    texts, labels = _made_up(900)
    docs = spark.createDataFrame(
        [(i, t, 0.5) for i, t in enumerate(texts)] + [(9000, None, None), (9001, "", None), (9001, "", 1.0)],
        "doc_id bigint, text string, score double")
    marks = spark.createDataFrame([(i, int(q)) for i, q in enumerate(labels)] + [(9000, None)],
                                  "doc_id bigint, toxic int")
    rows = tx.score(docs, tx.fit_on_labels(docs, marks)).collect()
    out = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == 903 and all(0 <= s <= 1 for s in out.values()) and out[9000] == out[9001]
    held = [i for i in range(900) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([(out[i] >= 0.3) == labels[i] for i in held]) > 0.97


def test_no_labels_empty_table_and_long_text(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    marks = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert tx.score(none, tx.fit_on_labels(none, marks)).count() == 0
    docs = spark.createDataFrame([(1, "word " * 1_000_000)], "doc_id bigint, text string")
    assert tx.score(docs, tx.fit_on_labels(docs, marks)).first()["score"] == 0
