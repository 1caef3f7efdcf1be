"""A byte-level convolutional text classifier in numpy.

A text is cut into overlapping chunks that together cover all of it. Learned filters slide over
the bytes of each chunk and their strongest responses are kept (max pooling). A small layer turns
each chunk's responses into features; their mean and their maximum over all chunks give one
probability for the text. No vocabulary and no language detection is involved.

The model is fitted once on a bounded sample of labelled texts and then shipped to the tasks that
score; it takes a few kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import textbytes as tb
from quarry.tables import load

CHUNK, OVERLAP = 512, 64
WIDTH, CODE, FILTERS, HIDDEN = 7, 8, 24, 16
#: Labelled texts to fit on, per label, and the longest text taken for that.
SAMPLE_PER_LABEL, SAMPLE_TEXT_BYTES = 1500, 1 << 16
EPOCHS, BATCH, RATE = 12, 32, 0.004
_STEP = CHUNK - OVERLAP
_AT_ONCE = 128


@dataclass
class ByteCnn:
    """The weights: byte codes, filters, chunk layer and output layer."""

    code: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    layer: np.ndarray
    layer_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 0) -> ByteCnn:
        rng = np.random.default_rng(seed)
        make = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(make(256, CODE, scale=0.5), make(WIDTH * CODE, FILTERS, scale=0.2),
                   np.zeros(FILTERS, np.float32), make(FILTERS, HIDDEN, scale=0.25),
                   np.full(HIDDEN, 0.1, np.float32), make(2 * HIDDEN, scale=0.2),
                   np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(begin, first): where each chunk starts, and each text's first chunk. An empty text has
    one chunk; the last chunk of a text may be short."""
    count = np.maximum(1, -(-(np.diff(offsets) - OVERLAP) // _STEP))
    first = np.concatenate([[0], np.cumsum(count)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], count)
    return np.repeat(offsets[:-1], count) + within * _STEP, first


def _filled(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of each chunk, filled up with zero bytes."""
    at = begin[:, None] + np.arange(CHUNK)
    inside = at < end[:, None]
    padded = data if len(data) else np.zeros(1, np.uint8)
    return np.where(inside, padded[np.minimum(at, len(padded) - 1)], 0)


def _pooled(model: ByteCnn, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of every filter in each chunk, and where it was."""
    codes = model.code[text].reshape(len(text), CHUNK * CODE)
    seen = np.lib.stride_tricks.sliding_window_view(codes, WIDTH * CODE, axis=1)[:, ::CODE]
    response = (np.ascontiguousarray(seen).reshape(-1, WIDTH * CODE) @ model.filters)
    response = response.reshape(len(text), -1, FILTERS)
    return response.max(axis=1) + model.filter_bias, response


def score_texts(model: ByteCnn, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of every text, from all of its chunks."""
    begin, first = _chunks(data, offsets)
    end = np.minimum(begin + CHUNK, np.repeat(offsets[1:], np.diff(first)))
    features = np.empty((len(begin), HIDDEN), np.float32)
    for lo in range(0, len(begin), _AT_ONCE):
        part = slice(lo, lo + _AT_ONCE)
        best, _ = _pooled(model, _filled(data, begin[part], end[part]))
        features[part] = np.maximum(np.maximum(best, 0) @ model.layer + model.layer_bias, 0)
    mean = np.add.reduceat(features, first[:-1]) / np.diff(first)[:, None]
    most = np.maximum.reduceat(features, first[:-1])
    logit = np.concatenate([mean, most], axis=1) @ model.out + model.out_bias
    return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -50, 50)))


def _gradients(model: ByteCnn, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray,
               weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted logistic loss, in the order of ``ByteCnn.weights``."""
    begin, first = _chunks(data, offsets)
    counts = np.diff(first)
    text = _filled(data, begin, np.minimum(begin + CHUNK, np.repeat(offsets[1:], counts)))
    best, response = _pooled(model, text)
    where = response.argmax(axis=1)
    pooled = np.maximum(best, 0)
    hidden = np.maximum(pooled @ model.layer + model.layer_bias, 0)
    mean = np.add.reduceat(hidden, first[:-1]) / counts[:, None]
    most = np.maximum.reduceat(hidden, first[:-1])
    doc = np.concatenate([mean, most], axis=1)
    score = 1 / (1 + np.exp(-np.clip(doc @ model.out + model.out_bias, -50, 50)))

    d_logit = ((score - labels) * weight / weight.sum()).astype(np.float32)
    d_doc = d_logit[:, None] * model.out
    owner = np.repeat(np.arange(len(counts)), counts)
    d_hidden = (d_doc[:, :HIDDEN] / counts[:, None])[owner]
    d_hidden += np.where(hidden == most[owner], d_doc[owner, HIDDEN:], 0)
    d_hidden *= hidden > 0
    d_best = (d_hidden @ model.layer.T) * (best > 0)
    # Only the winning window of each filter takes part in the rest.
    window = text[np.arange(len(text))[:, None, None],
                  where[:, :, None] + np.arange(WIDTH)]
    codes = model.code[window].reshape(len(text), FILTERS, -1)
    d_codes = (d_best[:, :, None] * model.filters.T).reshape(-1, CODE)
    d_code = np.stack([np.bincount(window.ravel(), d_codes[:, k], 256) for k in range(CODE)], 1)
    return [d_code.astype(np.float32), np.einsum("cf,cfw->wf", d_best, codes), d_best.sum(0),
            pooled.T @ d_hidden, d_hidden.sum(0), doc.T @ d_logit, d_logit.sum(keepdims=True)]


def fit(texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, share_of_ones: float,
        seed: int = 0) -> ByteCnn:
    """Fit on labelled texts with Adam. ``share_of_ones`` is the share of label 1 where the model
    will be used; the sample is weighted to it."""
    model, rng = ByteCnn.fresh(seed), np.random.default_rng(seed)
    data, offsets = tb.as_bytes(texts)
    ones = labels.mean() if len(labels) else 0.5
    weight = np.where(labels == 1, share_of_ones / max(ones, 1e-9),
                      (1 - share_of_ones) / max(1 - ones, 1e-9))
    first = [np.zeros_like(w) for w in model.weights()]
    second = [np.zeros_like(w) for w in model.weights()]
    steps = EPOCHS * -(-len(labels) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for lo in range(0, len(order), BATCH):
            pick = order[lo:lo + BATCH]
            own = np.concatenate([data[offsets[i]:offsets[i + 1]] for i in pick])
            bounds = np.concatenate([[0], np.cumsum(offsets[pick + 1] - offsets[pick])])
            step += 1
            rate = RATE * (1 - 0.95 * step / steps)
            grads = _gradients(model, own, bounds, labels[pick], weight[pick])
            for w, g, m, v in zip(model.weights(), grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(id_col: str = "doc_id") -> Column:
    """Every third document by a checksum of its id is kept out of fitting."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  per_label: int = SAMPLE_PER_LABEL,
                  max_bytes: int = SAMPLE_TEXT_BYTES) -> ByteCnn:
    """Fit on at most ``per_label`` documents of each label, held-out ones left alone.

    The sample is random but repeatable (smallest hashes of the id). Texts over ``max_bytes`` are
    left out of it. Without any usable label the model stays untrained and scores near 0.5.
    """
    usable = labels.where(~held_out(id_col) & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    share = usable.agg(F.avg("label")).first()[0]
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_label)
              for k in (0, 1)]
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
              .select("id", "text", "label").toArrow().sort_by("id"))
    if not len(sample):
        return ByteCnn.fresh()
    return fit(sample["text"], sample["label"].to_numpy(), float(share))


def score(docs: DataFrame, model: ByteCnn, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(id, score): the model's probability of label 1 for every whole text, NULL as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.as_bytes(batch.column(1))
            if len(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(score_texts(model, data, offsets))],
                    names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model fitted on the labelled ones."""
    docs = load(spark, data_dir, "documents")
    model = fit_on_labels(docs, load(spark, data_dir, "labels"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
