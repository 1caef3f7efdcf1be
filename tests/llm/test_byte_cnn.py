"""The byte classifier: coverage of whole texts, gradients, and accuracy on held-out texts."""

import random
import zlib

import numpy as np
import pyarrow as pa

from quarry.llm import byte_cnn as cnn
from quarry.llm import textbytes as tb


def _made_up(n, seed=1):
    """Texts made up for the test: plain words, or words with symbols somewhere (label 0)."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 300))]
        label = int(i % 4 != 0)
        if not label:
            at = rng.randrange(len(words))
            words[at:at + 15] = [w + "##%" for w in words[at:at + 15]] + ["##%"]
        texts.append(" ".join(words))
        labels.append(label)
    return texts, np.array(labels)


def test_chunks_cover_every_byte_once_or_more():
    lengths = [0, 1, 63, 64, 65, 511, 512, 513, 960, 961, 5000]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    begin, first = cnn._chunks(np.zeros(offsets[-1], np.uint8), offsets)
    for i, n in enumerate(lengths):
        own = begin[first[i]:first[i + 1]] - offsets[i]
        seen = {b for s in own for b in range(s, min(s + cnn.CHUNK, n))}
        assert seen == set(range(n)) and len(own) >= 1


def test_gradients_match_finite_differences():
    texts, labels = _made_up(6)
    data, offsets = tb.as_bytes(pa.array(texts))
    model = cnn.ByteCnn(*[w.astype(np.float64) for w in cnn.ByteCnn.fresh(3).weights()])
    weight = np.ones(6)

    def loss():
        p = cnn.score_texts(model, data, offsets)
        return -np.mean(np.where(labels == 1, np.log(p), np.log(1 - p)))

    grads = cnn._gradients(model, data, offsets, labels, weight)
    rng = np.random.default_rng(0)
    for w, g in zip(model.weights()[3:], grads[3:], strict=True):
        at = tuple(rng.integers(0, s) for s in w.shape)
        keep, step = w[at], 1e-3
        w[at] = keep + step
        up = loss()
        w[at] = keep - step
        down = loss()
        w[at] = keep
        assert abs((up - down) / (2 * step) - g[at]) < 0.02 * max(1, abs(g[at]))


def test_held_out_accuracy_and_rule(spark):
    texts, labels = _made_up(700)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(9000, None), (9001, "")],
                                 "doc_id bigint, text string")
    marks = spark.createDataFrame([(i, int(q)) for i, q in enumerate(labels)] + [(9000, None)],
                                  "doc_id bigint, quality int")
    model = cnn.fit_on_labels(docs, marks)
    out = {r["doc_id"]: r["score"] for r in cnn.score(docs, model).collect()}
    assert len(out) == 702 and all(0 <= s <= 1 for s in out.values())
    assert out[9000] == out[9001]
    held = [i for i in range(700) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([(out[i] >= 0.5) == labels[i] for i in held]) > 0.95
    marked = docs.where(cnn.held_out()).collect()
    assert {r["doc_id"] for r in marked} >= set(held)


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    marks = spark.createDataFrame([], "doc_id bigint, quality int")
    assert cnn.score(docs, cnn.fit_on_labels(docs, marks)).count() == 0
