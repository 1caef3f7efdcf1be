"""Toxicity scores from boosted trees over a few dense features of each text.

A lexicon of insulting words comes from the labelled texts: words, and beginnings of words, that occur
in a far larger share of toxic texts than of others. A short list of common insults is added to it.
Texts are then described by how dense their lexicon words are, how close these stand to a second
person ("you"), and their rates of capitals, punctuation and obfuscated spelling ("1d!ot" is read as
"idiot"). Small regression trees, each fitted to what the ones before it leave over, turn this into a
score, and an isotonic fit on texts that the trees have not seen turns the score into a probability.

The model is fitted on a bounded sample of labelled texts and takes less than a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import textbytes as tb
from quarry.tables import load

#: Common insults in English, German, French and Spanish.
INSULTS = ("idiot moron stupid scum loser trash worthless pathetic disgusting clown dumb jerk "
           "idiotisch dumm dummkopf abschaum arschloch trottel wertlos widerlich "
           "imbécile stupide connard ordure minable crétin dégoûtant débile "
           "idiota estúpido imbécil basura escoria inútil patético asqueroso tonto").split()
#: Words that address somebody, in the same languages.
SECOND_PERSON = ("you your yours yourself u du dich dir dein deine ihr euch euer tu te toi ton ta tes "
                 "vous votre vos tú ti tus usted ustedes vosotros").split()

#: Labelled texts to fit on, per label, and the longest text taken for that.
SAMPLE_PER_LABEL, SAMPLE_TEXT_BYTES = 3000, 1 << 15
#: Bytes of a word's beginning, texts that a lexicon term needs, and its least log odds.
BEGINNING, TERM_TEXTS, TERM_ODDS = 6, 3, 2.0
TREES, DEPTH, RATE, BINS, FOLDS = 80, 3, 0.15, 32, 5
NEAR_WORDS = 5

_UPPER, _LETTER, _FOLD, _PUNCT = (np.zeros(256, dtype=bool), np.zeros(256, dtype=bool),
                                  np.arange(256, dtype=np.uint8), np.zeros(256, dtype=bool))
_UPPER[65:91] = True
_LETTER[97:123] = _LETTER[128:] = True
_PUNCT[[ord(c) for c in "!?.,;:"]] = True
_FOLD[65:91] += 32
#: Characters that stand for letters when one follows.
_MASKS = np.zeros(256, dtype=np.uint8)
_MASKS[[ord(c) for c in "013457@$!"]] = [ord(c) for c in "oieastasi"]


def _spelled(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters with all else blanked, and which of them were obfuscated."""
    low = _FOLD[data]
    letter = _LETTER[low]
    masked = _MASKS[low] > 0
    masked[:-1] &= letter[1:]
    masked[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.where(masked, _MASKS[low], np.where(letter, low, 32)).astype(np.uint8), masked


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = tb.as_bytes(pa.array(words))
    return np.sort(tb.SpanHasher(data)(offsets[:-1], offsets[1:]))


_INSULTS, _SECOND = _hashes(INSULTS), _hashes(SECOND_PERSON)


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the sorted array ``known``, and where."""
    if not len(known):
        return np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


@dataclass
class Tokens:
    """The words of some texts: hashes of each word and of its beginning, and rates of marks."""

    first: np.ndarray
    owner: np.ndarray
    terms: np.ndarray
    rates: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Tokens:
        plain, masked = _spelled(data, offsets)
        starts, ends, first = tb.words(plain, offsets)
        spans, owner = tb.SpanHasher(plain), tb.owners(first)
        whole = spans(starts, ends)
        # A beginning is a term of its own, also where it is a whole word.
        start = spans(starts, np.minimum(ends, starts + BEGINNING)) ^ np.uint64(1)
        letters = np.maximum(tb.totals(plain != 32, offsets), 1)
        words, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
        same = np.zeros(len(plain), dtype=bool)
        same[2:] = (plain[2:] == plain[1:-1]) & (plain[1:-1] == plain[:-2]) & (plain[2:] != 32)
        rates = np.stack([np.log1p(np.diff(first)), tb.totals(_UPPER[data], offsets) / letters,
                          tb.totals(_PUNCT[data], offsets) / size,
                          tb.totals(data == ord("!"), offsets) / size,
                          (tb.totals(masked, offsets) + tb.totals(same, offsets)) / letters,
                          tb.totals(ends - starts == 1, first) / words,
                          tb.totals(_among(whole, _SECOND)[0], first) / words], axis=1)
        return cls(first, owner, np.stack([whole, start]), rates)


@dataclass
class Lexicon:
    """Terms with the number of toxic and of other texts that hold them."""

    terms: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    toxic: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    other: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    texts: tuple[int, int] = (0, 0)

    @classmethod
    def mined(cls, parts: list[Tokens], labels: list[np.ndarray]) -> Lexicon:
        found: tuple[list, list] = ([], [])
        for tokens, label in zip(parts, labels, strict=True):
            salt = tb.mixed(np.arange(1, len(label) + 1, dtype=np.uint64))[tokens.owner]
            for terms in tokens.terms:
                once = ~tb.repeats(terms ^ salt)[1]
                for k in (0, 1):
                    found[k].append(terms[once & (label[tokens.owner] == k)])
        other, toxic = (np.unique(np.concatenate(f or [np.empty(0, np.uint64)]), return_counts=True)
                        for f in found)
        terms, toxic = toxic[0][toxic[1] >= TERM_TEXTS], toxic[1][toxic[1] >= TERM_TEXTS]
        known, at = _among(terms, other[0])
        other = np.where(known, other[1][at] if len(other[0]) else 0, 0)
        ones = int(sum(x.sum() for x in labels))
        lexicon = cls(terms, toxic, other, (sum(map(len, labels)) - ones, ones))
        # One other text less, as when its own words are left out, may lift a term over the limit.
        keep = lexicon.odds(toxic, np.maximum(other - 1, 0)) >= TERM_ODDS
        return cls(terms[keep], toxic[keep], other[keep], lexicon.texts)

    def odds(self, toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
        odds = np.log((toxic + 0.5) / (self.texts[1] + 1)) - np.log((other + 0.5) / (self.texts[0] + 1))
        return np.where(toxic >= TERM_TEXTS, odds, 0)

    def features(self, tokens: Tokens, own: np.ndarray | None = None) -> np.ndarray:
        """One row per text. ``own`` has the labels of texts that the lexicon was mined from; each
        is then described as if it had not been among them."""
        first, owner = tokens.first, tokens.owner
        words = np.maximum(np.diff(first), 1)
        columns, hit = [], _among(tokens.terms[0], _INSULTS)[0]
        columns.append(tb.totals(hit, first) / words)
        for terms in tokens.terms:
            known, at = _among(terms, self.terms)
            odds = np.zeros(len(terms))
            at, who = at[known], owner[known]
            toxic, other = self.toxic[at], self.other[at]
            if own is not None:
                toxic, other = toxic - own[who], other - (1 - own[who])
            odds[known] = self.odds(toxic, other)
            odds[odds < TERM_ODDS] = 0
            hit = hit | (odds > 0)
            total = np.bincount(owner, odds, len(words))
            columns += [total / words, np.log1p(total)]
        near = tb.covered(_among(tokens.terms[0], _SECOND)[0], 1, len(hit)).astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(near)])
        place = np.arange(len(hit))
        around = (sums[np.minimum(place + NEAR_WORDS + 1, first[1:][owner])]
                  - sums[np.maximum(place - NEAR_WORDS, first[:-1][owner])])
        hits = tb.totals(hit, first)
        columns += [hits / words, tb.totals(hit & (around > 0), first) / np.maximum(hits, 1)]
        return np.column_stack([*columns, tokens.rates])


def _grow(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, ...]:
    """One tree of full depth: the feature and bin of every inner node, and the leaves' values."""
    n, width = binned.shape
    feature, cut = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, BINS)
    node = np.zeros(n, np.int64)
    for level in range(DEPTH):
        begin, count = 2**level - 1, 2**level
        best = np.full(count, 1e-9)
        for k in range(width):
            slot = (node - begin) * BINS + binned[:, k]
            left = [np.cumsum(np.bincount(slot, v, count * BINS).reshape(count, BINS), axis=1)
                    for v in (slope, curve)]
            all_g, all_h = left[0][:, -1:], left[1][:, -1:]
            gain = (left[0]**2 / (left[1] + 1) + (all_g - left[0])**2 / (all_h - left[1] + 1)
                    - all_g**2 / (all_h + 1))
            at = gain.argmax(axis=1)
            better = gain[np.arange(count), at] > best
            best = np.where(better, gain[np.arange(count), at], best)
            feature[begin:begin + count][better], cut[begin:begin + count][better] = k, at[better]
        node = 2 * node + 1 + (binned[np.arange(n), feature[node]] > cut[node])
    leaf = node - (2**DEPTH - 1)
    value = np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, curve, 2**DEPTH) + 1)
    return feature, cut, RATE * value


@dataclass
class Trees:
    """Boosted trees over binned features."""

    edges: np.ndarray
    start: float
    trees: list[tuple[np.ndarray, ...]]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Trees:
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        share = np.clip((y * weight).sum() / weight.sum(), 1e-3, 1 - 1e-3)
        model = cls(edges, float(np.log(share / (1 - share))), [])
        binned, score = model._binned(x), np.full(len(y), model.start)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            tree = _grow(binned, weight * (y - p), weight * p * (1 - p))
            model.trees.append(tree)
            score += cls._leaf(tree, binned)
        return model

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(self.edges[:, k], x[:, k]) for k in range(x.shape[1])])

    @staticmethod
    def _leaf(tree: tuple[np.ndarray, ...], binned: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node, rows = np.zeros(len(binned), np.int64), np.arange(len(binned))
        for _ in range(DEPTH):
            node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
        return value[node - (2**DEPTH - 1)]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x)
        return self.start + sum((self._leaf(t, binned) for t in self.trees), np.zeros(len(x)))


def isotonic(score: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to ``y``: neighbours that fall are pooled until none do. Returns the
    mean score and the mean of ``y`` of each pool."""
    pools: list[list[float]] = []
    for k in np.argsort(score, kind="stable"):
        pools.append([weight[k], weight[k] * score[k], weight[k] * y[k]])
        while len(pools) > 1 and pools[-2][2] * pools[-1][0] >= pools[-1][2] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    w, s, t = np.array(pools).T
    return s / w, t / w


@dataclass
class Toxicity:
    """Lexicon, trees and calibration curve; without any, every text scores 0."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    trees: Trees | None = None
    curve: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if self.trees is None:
            return np.zeros(len(offsets) - 1)
        found = self.trees(self.lexicon.features(Tokens.of(data, offsets)))
        return np.interp(found, *self.curve)


def fit(texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, share_of_ones: float,
        seed: int = 0) -> Toxicity:
    """Fit on labelled texts (0 or 1), weighted to the share of label 1 where the model is used."""
    data, offsets = tb.as_bytes(texts)
    parts, own = [], []
    for lo, hi in tb.slices(offsets):
        cut = offsets[lo:hi + 1]
        parts.append(Tokens.of(data[cut[0]:cut[-1]], cut - cut[0]))
        own.append(labels[lo:hi].astype(np.int64))
    lexicon = Lexicon.mined(parts, own)
    x = np.concatenate([lexicon.features(p, y) for p, y in zip(parts, own, strict=True)])
    ones = labels.mean()
    weight = np.where(labels == 1, share_of_ones / max(ones, 1e-9), (1 - share_of_ones) / max(1 - ones, 1e-9))
    fold = np.random.default_rng(seed).permutation(len(labels)) % FOLDS
    unseen = np.zeros(len(labels))
    for k in range(FOLDS):
        rest = fold != k
        if rest.any() and not rest.all():
            unseen[~rest] = Trees.fit(x[rest], labels[rest], weight[rest])(x[~rest])
    return Toxicity(lexicon, Trees.fit(x, labels, weight), isotonic(unseen, labels, weight))


def held_out(id_col: str = "doc_id") -> Column:
    """Every fourth document by a checksum of its id is kept out of fitting."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", per_label: int = SAMPLE_PER_LABEL,
                  max_bytes: int = SAMPLE_TEXT_BYTES) -> Toxicity:
    """Fit on at most ``per_label`` documents of each label, held-out ones left alone.

    The sample is random but repeatable (smallest hashes of the id); texts over ``max_bytes`` are
    left out of it. Labels other than 0 and 1 are ignored, and a document labelled twice counts
    twice. Without labels of both kinds every text scores 0.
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
    marks = sample["label"].to_numpy()
    if len(np.unique(marks)) < 2:
        return Toxicity()
    return fit(sample["text"], marks, float(share))


def score(docs: DataFrame, model: Toxicity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): the probability that a text is toxic, for every whole text. NULL counts as empty,
    and repeated rows each get their score. A very long text needs about 100 bytes of a task's memory
    for each of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.as_bytes(batch.column(1))
            for lo, hi in tb.slices(offsets):
                cut = offsets[lo:hi + 1]
                found = model(data[cut[0]:cut[-1]], cut - cut[0])
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], pa.array(found)],
                                                 names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the labelled ones."""
    docs = load(spark, data_dir, "documents")
    model = fit_on_labels(docs, load(spark, data_dir, "labels"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))
