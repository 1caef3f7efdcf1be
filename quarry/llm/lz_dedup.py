"""Passage de-duplication by relative Lempel-Ziv parsing.

Words covered by any 35-word window that occurs more than once in the corpus are removed. The
reference is the corpus itself, split by leading gram into indexed blocks (see ``repeats``); every
stretch of text goes to the one block that can hold its windows. There it is factored greedily: a
factor starts at the first window found elsewhere in the block and follows that place for as long
as the words agree. Where a factor ends, the next window is looked up again, so that a passage put
together from several places is found as well. All factors of 35 words and more are repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm import textbytes as tb
from quarry.llm.repeats import Items, Method, find_repeats
from quarry.tables import load

WINDOW, GRAM, HEAD = 35, 12, 8


def _items(data: np.ndarray, offsets: np.ndarray) -> Items:
    starts, ends, first = tb.words(data, offsets)
    hashes = tb.SpanHasher(data)(starts, ends)
    windows = tb.window_hashes(hashes, WINDOW)
    return Items(first, tb.window_hashes(hashes, GRAM),
                 lambda a, b: windows[a:b - WINDOW + 1].tobytes(), (starts, ends))


def _pack(stretches: list[bytes]) -> bytes:
    """The number of windows of each stretch, then the hashes of all windows."""
    sizes = np.array([len(s) // 8 - 1 for s in stretches], np.int32)
    return len(sizes).to_bytes(4, "little") + sizes.tobytes() + b"".join(s[HEAD:] for s in stretches)


def _windows(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all windows of the stretches, and how many each has."""
    return (np.frombuffer(b"".join(s[HEAD:] for s in stretches), np.uint64),
            np.array([len(s) // 8 - 1 for s in stretches]))


def factorise(windows: np.ndarray, stretch: np.ndarray, several: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """(first, last): the factors of all stretches, as positions in ``windows``.

    ``windows`` are the hashes of all windows of a block, in text order within each stretch.
    ``several`` marks windows of stretches that stand for more than one place.
    """
    n = len(windows)
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if n else np.empty(0, bool)
    group_first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    # The place to copy from is the next one with the same window, after the last the first.
    follows = np.arange(1, n + 1)
    last = np.append(new[1:], True)[:n]
    follows[last] = group_first[last]
    source = np.empty(n, np.int64)
    source[order] = order[follows] if n else order
    found = (source != np.arange(n)) | several
    goes_on = np.zeros(n, bool)
    goes_on[1:] = (found[1:] & found[:-1] & (stretch[1:] == stretch[:-1])
                   & (source[1:] == source[:-1] + 1))
    first = np.flatnonzero(found & ~goes_on)
    ends = np.flatnonzero(found & ~np.append(goes_on[1:], False)[:n])
    return first, ends


def _resolve(given: list[tuple[bytes, np.ndarray]]) -> list[np.ndarray]:
    """The factors of each chunk's stretches (see ``repeats.Method``)."""
    sizes, windows, several = [], [], []
    for packed, marks in given:
        n = int.from_bytes(packed[:4], "little")
        sizes.append(np.frombuffer(packed, np.int32, n, 4))
        windows.append(np.frombuffer(packed, np.uint64, -1, 4 + 4 * n))
        several.append(np.repeat(marks[:n], sizes[-1]))
    length = np.concatenate(sizes)
    begin = np.cumsum(length) - length
    stretch = np.repeat(np.arange(len(length)), length)
    first, last = factorise(np.concatenate(windows), stretch, np.concatenate(several))
    owner = stretch[first]
    chunk_first = np.cumsum([0, *(len(s) for s in sizes)])
    rows = np.stack([owner, first - begin[owner], last - begin[owner]], axis=1)
    cuts = np.searchsorted(owner, chunk_first)
    return [rows[a:b] - [c, 0, 0] for a, b, c in zip(cuts[:-1], cuts[1:], chunk_first[:-1])]


PASSAGES = Method(WINDOW, GRAM, _items, _pack, _resolve, _windows)


def _finish(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, items: Items,
            covered: np.ndarray) -> pa.RecordBatch:
    starts, ends = items.spans
    kept = np.flatnonzero(~covered)
    text = np.searchsorted(items.bounds, kept, side="right") - 1
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[kept]] += 1
    change[ends[kept]] -= 1
    mask = np.cumsum(change[:-1], dtype=np.int8) > 0
    joints = ends[kept[:-1]][text[1:] == text[:-1]]  # white space after a word with a next one
    mask[joints] = True
    joined = data.copy()
    joined[joints] = 0x20
    cuts = np.concatenate([[0], np.cumsum(tb.totals(mask, offsets))])
    raw = joined[mask].tobytes()
    digests = [hashlib.sha256(raw[a:b]).hexdigest()
               for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(items.bounds)), pa.array(tb.totals(covered, items.bounds)),
         pa.array(digests)], names=["id", "n_words", "n_removed", "kept_sha256"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: (id, n_words, n_removed, kept_sha256).

    Removed is every word covered by a window of 35 words that also starts anywhere else, in the
    same text (also overlapping itself) or another; what counts is the input, not what is left of
    it. White space between words makes no difference. NULL and blank texts have no words; texts
    under 35 words stay whole. Repeated rows repeat each other.
    """
    return find_repeats(docs, PASSAGES, _finish,
                        "id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
                        id_col, text_col).withColumnRenamed("id", id_col)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word passages that repeat anywhere in the documents; describe what is left."""
    return repeated_passages(load(spark, data_dir, "documents"))
