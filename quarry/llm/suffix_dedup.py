"""Substring de-duplication with a distributed, common-prefix-aware suffix sort.

Bytes covered by any 200-byte string that occurs more than once in the corpus are removed. Suffixes
are taken where the leading gram of the text's windows changes (see ``repeats``). Each chunk sorts
its suffixes and sends them front-coded: of every suffix only the length of the prefix it shares
with the one before it, and the rest. The receiving task merges these runs with a loser tree whose
entries remember how much they share with the last suffix that left the tree, so no known prefix is
ever compared again. In the merged order equal suffixes are neighbours; suffixes that only share a
leading gram are compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm import textbytes as tb
from quarry.llm.repeats import Items, Method, find_repeats
from quarry.tables import load

WINDOW, GRAM, HEAD = 200, 100, 8
#: Windows are compared once about this many bytes of suffixes have come together.
COMPARE_BYTES = 1 << 20


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    while known < end:
        step = min(64, end - known)
        x, y = a[known:known + step], b[known:known + step]
        if x != y:
            different = int.from_bytes(x) ^ int.from_bytes(y)
            return known + step - (different.bit_length() + 7) // 8
        known += step
    return end


def front_code(suffixes: list[bytes]) -> bytes:
    """A sorted run as shared lengths, remaining lengths and remaining bytes, compressed."""
    shared = [shared_prefix(a, b) for a, b in zip([b"", *suffixes], suffixes)]
    rest = b"".join(s[n:] for s, n in zip(suffixes, shared, strict=True))
    lengths = np.array([shared, [len(s) for s in suffixes]], np.int32)
    raw = len(suffixes).to_bytes(4) + lengths.tobytes() + rest
    return len(raw).to_bytes(8) + pa.Codec("zstd").compress(raw, asbytes=True)


def front_decode(packed: bytes) -> tuple[list[bytes], list[int]]:
    """The suffixes of a run, and what each shares with the one before it."""
    raw = pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8]), asbytes=True)
    n = int.from_bytes(raw[:4])
    shared, sizes = np.frombuffer(raw, np.int32, 2 * n, 4).reshape(2, n).tolist()
    out, last, at = [], b"", 4 + 8 * n
    for keep, size in zip(shared, sizes, strict=True):
        last = last[:keep] + raw[at:at + size - keep]
        at += size - keep
        out.append(last)
    return out, shared


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """(run, index, shared) of all suffixes in sorted order; ``shared`` is the common prefix with
    the suffix before.

    Every inner node holds the loser of its last match with what it shares with that match's
    winner. Of two entries the one that shares more with the last output is smaller; only if both
    share the same do bytes decide, from there on.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    at = [0] * width
    heads = [r[0][0] if r[0] else None for r in runs] + [None] * (width - len(runs))
    losers: list[tuple[int, int]] = [(0, 0)] * width

    def match(run: int, known: int, other: int, other_known: int) -> tuple[int, int, int, int]:
        """Winner and loser of two entries that share the same with the last output."""
        a, b = heads[run], heads[other]
        n = shared_prefix(a, b, known)
        first = n == len(a) or (n < len(b) and a[n] < b[n])
        return (run, known, other, n) if first else (other, other_known, run, n)

    def build(node: int) -> tuple[int, int]:
        if node >= width:
            return node - width, -1 if heads[node - width] is None else 0
        (run, known), (other, other_known) = build(2 * node), build(2 * node + 1)
        if known == other_known == 0:
            run, known, *losers[node] = match(run, 0, other, 0)
        elif known < other_known:
            losers[node] = (run, known)
            run, known = other, other_known
        else:
            losers[node] = (other, other_known)
        return run, known

    run, known = build(1)
    while known >= 0:
        yield run, at[run], known
        at[run] += 1
        suffixes, shared = runs[run]
        if at[run] < len(suffixes):
            heads[run], known = suffixes[at[run]], shared[at[run]]
        else:
            heads[run], known = None, -1
        node = (run + width) >> 1
        while node:
            other, other_known = losers[node]
            if other_known > known:
                losers[node] = (run, known)
                run, known = other, other_known
            elif other_known == known >= 0:
                run, known, *losers[node] = match(run, known, other, other_known)
            node >>= 1


def _window_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(at, hashes, sizes): where in the joined texts each window starts, its hash, and the
    length of every text. No window reaches across texts."""
    sizes = np.array([len(t) for t in texts])
    keys = tb.SpanHasher(np.frombuffer(b"".join(texts), np.uint8)).rolling(WINDOW)
    last = np.repeat(np.cumsum(sizes) - WINDOW, sizes)[:len(keys)]
    at = np.flatnonzero(np.arange(len(keys)) <= last)
    return at, keys[at], sizes


def _windows(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all windows of the suffixes, and how many each has."""
    _, hashes, sizes = _window_hashes([s[HEAD:] for s in suffixes])
    return hashes, sizes - WINDOW + 1


def _repeated_windows(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(text, first, last): the runs of windows that occur more than once among the texts."""
    at, hashes, sizes = _window_hashes(texts)
    first = np.cumsum(sizes) - sizes
    hit = np.zeros(sizes.sum() + 2, bool)  # no window starts at a text's end, so runs end there
    hit[at + 1] = tb.repeats(hashes)[0]
    starts, ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:]) - 1
    owner = np.repeat(np.arange(len(texts)), sizes)[starts]
    return zip(owner.tolist(), (starts - first[owner]).tolist(), (ends - first[owner]).tolist(),
               strict=True)


def _resolve(given: list[tuple[bytes, np.ndarray]]) -> list[np.ndarray]:
    """Windows of each run's suffixes that occur elsewhere (see ``repeats.Method``)."""
    runs = [front_decode(packed) for packed, _ in given]
    found: list[list[tuple[int, int, int]]] = [[] for _ in given]
    group: list[tuple[bytes, list[tuple[int, int]]]] = []
    texts: list[bytes] = []
    holders: list[tuple[int, int] | None] = []

    def close() -> None:
        """Settle all suffixes with one leading gram: equal ones repeat in full, the others are
        left for a comparison of windows, together with all that they may share one with."""
        alone = [len(who) == 1 and not given[who[0][0]][1][who[0][1]] for _, who in group]
        for (suffix, who), single in zip(group, alone, strict=True):
            if not single:
                for run, k in who:
                    found[run].append((k, 0, len(suffix) - HEAD - WINDOW))
            if any(alone):
                texts.append(suffix[HEAD:])
                holders.append(who[0] if single else None)
        group.clear()

    def compare() -> None:
        for text, first, last in _repeated_windows(texts) if texts else ():
            if holder := holders[text]:
                found[holder[0]].append((holder[1], first, last))
        texts.clear()
        holders.clear()

    waiting = 0
    for run, k, shared in merge_runs(runs):
        suffix = runs[run][0][k]
        if shared < HEAD and group:
            close()
            if waiting > COMPARE_BYTES:
                compare()
                waiting = 0
        waiting += len(suffix)
        if group and shared == len(suffix) == len(group[-1][0]):
            group[-1][1].append((run, k))
        else:
            group.append((suffix, [(run, k)]))
    if group:
        close()
    compare()
    return [np.array(f, np.int32).reshape(-1, 3) for f in found]


def _items(data: np.ndarray, offsets: np.ndarray) -> Items:
    raw = data.tobytes()
    return Items(offsets, tb.SpanHasher(data).rolling(GRAM), lambda a, b: raw[a:b])


SUFFIXES = Method(WINDOW, GRAM, _items, front_code, _resolve, _windows)


def _finish(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, items: Items,
            covered: np.ndarray) -> pa.RecordBatch:
    begins = covered & ~np.concatenate([[False], covered[:-1]])
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = covered[inner]
    removed = tb.totals(covered, offsets)
    cuts = offsets - np.concatenate([[0], np.cumsum(removed)])
    kept = data[~covered].tobytes()
    digests = [hashlib.sha256(kept[a:b]).hexdigest()
               for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(offsets)), pa.array(removed), pa.array(tb.totals(begins, offsets)),
         pa.array(digests)], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_substrings(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Per document: (id, n_bytes, n_removed, n_spans, kept_sha256).

    Removed is every byte covered by a 200-byte string that also starts anywhere else, in the same
    text (also overlapping itself) or another; what counts is the input, not what is left of it.
    NULL counts as empty; texts under 200 bytes stay whole. Repeated rows repeat each other.
    """
    return find_repeats(docs, SUFFIXES, _finish,
                        "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                        "kept_sha256 string", id_col, text_col).withColumnRenamed("id", id_col)


def repeated_substrings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove what repeats anywhere in the documents and describe what is left of each."""
    return repeated_substrings(load(spark, data_dir, "documents"))
