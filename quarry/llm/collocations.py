"""Phrases whose words occur together far more often than apart, mined from a whole corpus.

Counting comes first. A phrase can only be as frequent as its rarest word pair, so one pass over the
texts counts words and pairs by hash, and a second one counts phrases by their text, but only those
whose pairs can all reach the least count. Hashes that collide make a phrase look more frequent, never
less, so no phrase is lost and the counts are exact.

The table of counts is then used in two orders, as in external language-model estimation. Sorted by
beginnings it is merge-joined with the cut phrases for the counts of their first parts, sorted by ends
for those of the rest, and once more for the counts of longer phrases around each one. All of these are
joins of two sorted streams that move in lockstep; neither side is held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm import textbytes as tb
from quarry.llm.storage import stored
from quarry.tables import load

MAX_WORDS, MIN_COUNT, TOP, COVERED_PERCENT = 5, 100, 2000, 100
#: The filter of frequent words and pairs has this many bits, 16 MB, however large the corpus is.
FILTER_BITS = 1 << 27
SLICE_BYTES = 1 << 20
#: A task counts this many words and pairs at a time.
PAIR_HASHES = 1 << 20
#: A task hands on its counts when it has this many phrases, and at its end.
TALLY_PHRASES = 500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CUT = np.zeros(256, dtype=bool)
_CUT[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True


class _Words:
    """The words of some texts: their hashes, by language, and the pieces that they lie in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        data = _LOWER[data]
        cuts = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(_CUT[data], out=cuts[1:])
        self.data = np.where(_CUT[data], np.uint8(32), data)
        self.starts, self.ends, first = tb.words(self.data, offsets)
        self.text = tb.owners(first)
        new = (np.diff(cuts[self.starts], prepend=-1) != 0) | (np.diff(self.text, prepend=-1) != 0)
        self.piece = np.cumsum(new)
        # Mixed once more, as a word may be the name of a language ("de" in es, "es" in de).
        self.hashes = tb.SpanHasher(self.data)(self.starts, self.ends) ^ tb.mixed(~langs)[self.text]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every ``size`` words in a row, and whether they lie in one piece."""
        keys = tb.window_hashes(self.hashes, size)
        return keys, self.piece[:len(keys)] == self.piece[size - 1:]

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words from each word of ``first`` on, joined by one space."""
        at = (first[:, None] + np.arange(size)).ravel()
        lengths = self.ends[at] - self.starts[at] + 1
        stops = np.cumsum(lengths)
        place = np.arange(stops[-1] if len(stops) else 0)
        source = place + np.repeat(self.starts[at] - (stops - lengths), lengths)
        out = self.data[np.minimum(source, len(self.data) - 1)]
        out[stops - 1] = 32
        bounds = np.concatenate([[0], stops[size - 1::size]])
        # The space after each phrase's last word is left out.
        keep = np.ones(len(out), dtype=bool)
        keep[bounds[1:] - 1] = False
        bounds = bounds - np.arange(len(bounds))
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)),
                                                pa.py_buffer(out[keep])).cast(pa.string())


class _Tally:
    """Phrases of many slices with their counts, found by hash."""

    def __init__(self):
        self.keys, self.n, self.place = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.names: list[tuple[pa.Array, pa.Array]] = []

    def add(self, words: _Words, langs: pa.Array, at: np.ndarray, size: int) -> None:
        """Count the phrases of ``size`` words that begin at the words ``at``."""
        keys, first, n = np.unique(words.windows(size)[0][at], return_index=True, return_counts=True)
        where = np.searchsorted(self.keys, keys)
        known = where < len(self.keys)
        known[known] = self.keys[where[known]] == keys[known]
        self.n[where[known]] += n[known]
        first = at[first[~known]]
        if len(first):
            self.names.append((langs.take(pa.array(words.text[first])).cast(pa.string()),
                               words.phrases(first, size)))
            where = where[~known]
            self.place = np.insert(self.place, where, np.arange(len(first)) + len(self.place))
            self.keys = np.insert(self.keys, where, keys[~known])
            self.n = np.insert(self.n, where, n[~known])

    def rows(self) -> Iterator[pa.RecordBatch]:
        counts, begin = np.empty_like(self.n), 0
        counts[self.place] = self.n
        for langs, phrases in self.names:
            yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts[begin:begin + len(langs)])],
                                             names=["lang", "phrase", "n"])
            begin += len(langs)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Array]]:
    """The words of slices of rows (lang, text), and the languages."""
    for batch in batches:
        names = batch.column(0).dictionary_encode()
        coded, spans = tb.as_bytes(names.dictionary)
        salts = tb.SpanHasher(coded)(spans[:-1], spans[1:])[names.indices.to_numpy()]
        data, offsets = tb.as_bytes(batch.column(1))
        for lo, hi in tb.slices(offsets, SLICE_BYTES):
            cut = offsets[lo:hi + 1]
            yield _Words(data[cut[0]:cut[-1]], cut - cut[0], salts[lo:hi]), batch.column(0)[lo:hi]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int32))],
                                          names=["key", "n"])

    found: list[np.ndarray] = []
    for words, _ in _sliced(batches):
        pairs, whole = words.windows(2)
        found += [words.hashes, pairs[whole]]
        if sum(map(len, found)) >= PAIR_HASHES:
            yield counted()
            found = []
    if found:
        yield counted()


def _frequent_filter(texts: DataFrame, min_count: int, bits: int) -> np.ndarray:
    """A bit for every hash that words or pairs with ``min_count`` occurrences may have. At most
    ``bits`` / 64 short rows reach the driver."""
    keys = (texts.mapInArrow(_count_pairs, "key bigint, n int").groupBy("key")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    bit = F.pmod("key", F.lit(bits))
    blocks = keys.groupBy(F.shiftright(bit, 6).cast("int").alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(pmod(key, 64) AS INT))")).alias("bits")).toArrow()
    found = np.zeros(bits // 64, dtype=np.int64)
    found[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return found.view(np.uint8)


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                  max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to ``max_words`` words that occur ``min_count`` times in a
    language. The empty phrase holds the number of all words."""
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_filter(texts, min_count, filter_bits))

    def may_reach(keys: np.ndarray) -> np.ndarray:
        at = (keys % np.uint64(filter_bits)).astype(np.int64)
        return (frequent.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for words, langs in _sliced(batches):
            totals = np.bincount(words.text, minlength=len(langs))
            yield pa.RecordBatch.from_arrays(
                [langs.cast(pa.string()), pa.array([""] * len(langs)), pa.array(totals)],
                names=["lang", "phrase", "n"])
            pairs, whole = words.windows(2)
            pairs = np.append(whole & may_reach(pairs), False)
            good = may_reach(words.hashes)
            for size in range(1, max_words + 1):
                if size > 1:  # all pairs inside the phrase
                    good = good[:-1] & pairs[size - 2:len(good) + size - 3] if size > 2 else pairs[:-1]
                at = np.flatnonzero(good)
                if not len(at):
                    break
                tally.add(words, langs, at, size)
            if len(tally.keys) >= TALLY_PHRASES:
                yield from tally.rows()
                tally = _Tally()
        yield from tally.rows()

    return (texts.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == "")))


def _part(start: str, length: str) -> F.Column:
    return F.expr(f"array_join(slice(words, {start}, {length}), ' ')")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                 max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 covered_percent: int = COVERED_PERCENT, top: int = TOP,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    Texts are cut into pieces at ``.,;:!?`` and line ends, A to Z count as a to z, and words are split
    at spaces and tabs. A phrase of two or more words that occurs ``a`` >= ``min_count`` times is cut
    in two where its parts hold together least: ``score`` is the smallest floor(1000 * a * n / (l * r))
    of all cuts, the first of equal ones, with ``l`` and ``r`` the parts' counts and ``n`` the number of
    words. Phrases inside a longer one that has ``covered_percent`` of their occurrences are left out.
    NULL texts are empty; documents without a language share the language ``und``. Repeated rows count
    every time.
    """
    counts = stored(count_phrases(docs, lang_col, text_col, max_words, min_count, filter_bits), "phrases")
    parts = counts.where("phrase != ''").withColumnRenamed("n", "f")
    phrases = (parts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
               .where("size > 1"))
    heads = parts.toDF("lang", "head", "l").hint("merge")
    tails = parts.toDF("lang", "tail", "r").hint("merge")
    totals = counts.where("phrase = ''").select("lang", "n")
    big = lambda c: F.col(c).cast("decimal(18,0)")
    cut = (phrases.select("lang", "phrase", F.col("f").alias("a"), "words", "size",
                          F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
           .select("lang", "phrase", "a", "k", _part("1", "k").alias("head"),
                   _part("k + 1", "size - k").alias("tail"))
           .join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
           .withColumn("above", (F.col("a") * 1000).cast("decimal(19,0)") * big("n"))
           .withColumn("below", big("l") * big("r"))
           .groupBy("lang", "phrase", "a", "n").agg(
               F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), "
                   "i -> array_join(slice(words, i, m), ' '))))")
    longer = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")).hint("merge"))
    covered = 100 * F.coalesce("longer", F.lit(0)) >= covered_percent * F.col("a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (cut.join(longer, ["lang", "phrase"], "left").where(~covered)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                    "n", "cut.score"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    return collocations(load(spark, data_dir, "documents"))
