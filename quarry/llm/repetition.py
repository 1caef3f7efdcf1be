"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

For several run lengths, every window of consecutive words is hashed with a rolling hash and the
windows that occur more than once in the text are marked. What counts is coverage: the share of
the text's word characters that lie inside marked windows, however many of them overlap. Lines
that repeat an earlier line are measured the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm import textbytes as tb
from quarry.tables import load

MIN_WORDS = 50
BASE_WINDOW = 3
MAX_REPEAT_WORDS_PERCENT = 50
#: Largest accepted share of word characters inside repeated windows, by window length in words.
MAX_RUN_COVERAGE = {5: 0.40, 8: 0.35, 10: 0.30}
#: Largest accepted share of word characters in lines that repeat an earlier line.
MAX_LINE_COVERAGE = 0.30

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _measure(data: np.ndarray, offsets: np.ndarray, windows: list[int]) -> dict[str, np.ndarray]:
    """Counts per text for one slice of texts; characters are code points."""
    starts, ends, first = tb.words(data, offsets)
    owner = tb.owners(first)
    spans = tb.SpanHasher(data)
    lead = (data & 0xC0) != 0x80
    chars = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(lead, out=chars[1:])
    lengths = chars[ends] - chars[starts]
    salt = tb.mixed(np.arange(1, len(offsets), dtype=np.uint64))
    hashes = spans(starts, ends)
    out = {"n_words": np.diff(first), "word_chars": tb.totals(lengths, first),
           "n_symbols": tb.totals(_SYMBOL[data], offsets)}
    for size in windows:
        keys = tb.window_hashes(hashes, size)
        inside = owner[:len(keys)] == owner[size - 1:]
        at = np.flatnonzero(inside)
        marks = np.zeros(len(keys), dtype=bool)
        marks[at] = tb.repeats(keys[at] ^ salt[owner[at]])[0]
        cover = tb.covered(marks, size, len(hashes))
        if size == BASE_WINDOW:
            out["n_repeat_words"] = tb.totals(cover, first)
        out[f"chars_{size}"] = tb.totals(np.where(cover, lengths, 0), first)

    # Lines: cut after every newline and at every text's start; keep those with a word.
    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    begin, stop = cuts[:-1], cuts[1:]
    has_word = np.searchsorted(starts, stop) > np.searchsorted(starts, begin)
    begin, stop = begin[has_word], stop[has_word]
    stop = stop - (data[stop - 1] == 10)
    text = np.searchsorted(offsets, begin, side="right") - 1
    later = tb.repeats(spans(begin, stop) ^ salt[text])[1]
    in_line = tb.totals(lengths, np.append(np.searchsorted(starts, begin), len(starts)))
    out["n_dup_lines"] = np.bincount(text[later], minlength=len(offsets) - 1)
    out["line_chars"] = np.bincount(text[later], in_line[later], len(offsets) - 1).astype(np.int64)
    return out


def measure(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
            windows: Mapping[int, float] = MAX_RUN_COVERAGE) -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    Columns: ``kept_row``, a struct of the ``keep`` columns, then n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words (words inside 3-word windows that occur twice or more), chars_N
    (word characters inside repeated N-word windows) and line_chars (word characters of lines
    equal to an earlier one).
    """
    sizes = sorted({BASE_WINDOW, *windows})
    inside = list(keep).index(text_col) if text_col in keep else None  # a text is sent only once
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             *(f"chars_{n}" for n in sizes), "line_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1) if inside is None else batch.column(0).field(inside)
            data, offsets = tb.as_bytes(texts)
            for lo, hi in tb.slices(offsets):
                own = offsets[lo:hi + 1]
                found = _measure(data[own[0]:own[-1]], own - own[0], sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], *(pa.array(found[n], pa.int64()) for n in names)],
                    names=["kept_row", *names])

    rows = docs.select(F.struct(*keep).alias("kept_row"),
                       *([F.col(text_col).alias("text")] if inside is None else []))
    schema = StructType([rows.schema["kept_row"], *(StructField(n, LongType()) for n in names)])
    return rows.mapInArrow(run, schema)


def judge(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
          max_run_coverage: Mapping[int, float] = MAX_RUN_COVERAGE,
          max_line_coverage: float = MAX_LINE_COVERAGE) -> DataFrame:
    """The counts of ``measure`` with the verdicts ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated 3-word
    windows. ``kept``: not that, and no coverage above its limit. NULL and empty texts have no
    words and are not kept. Repeated rows are judged one by one.
    """
    found = measure(docs, keep, text_col, max_run_coverage)
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_WORDS_PERCENT * F.col("n_words"))
    fine = F.col("line_chars") <= max_line_coverage * F.col("word_chars")
    for size, limit in max_run_coverage.items():
        fine &= F.col(f"chars_{size}") <= limit * F.col("word_chars")
    return found.withColumns({"base_failed": base, "kept": ~base & fine})


def repetition_quality(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The id, counts and verdicts of every document."""
    found = judge(docs, (id_col,), text_col)
    return found.select("kept_row.*", *found.columns[1:])


def drop_repetitive(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns."""
    return judge(docs, docs.columns, text_col).where("kept").select("kept_row.*")


def repetition_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by how much of it repeats itself."""
    return repetition_quality(load(spark, data_dir, "documents"))
