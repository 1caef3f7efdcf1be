"""Finding passages that occur more than once anywhere in a corpus.

A passage is a window of ``window`` consecutive items of one text (bytes, or words). Comparing all
windows of a corpus would mean moving far more data than the corpus has, so windows are led by
their minimizer: of the short grams inside a window, the one with the smallest hash. Equal windows
have equal minimizers, so

1. each chunk reports the minimizers it uses, and those used only once in the corpus are dropped,
   which rules out nearly all unrepeated text;
2. each chunk sends what is left, as stretches of windows with one minimizer, to the task that owns
   the minimizer's range; an operator's own method finds the repeated windows there;
3. the answers go back to the chunk, which removes the covered items.

Equal stretches of one chunk are sent once. Those at the edges of a passage still differ from text
to text, so a passage found in a third of all texts would bring its minimizers one stretch per text.
Windows of such common minimizers are spread by their own hash instead: each chunk counts its
distinct windows, sends the hashes to the tasks that own them, and learns which occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm import textbytes as tb
from quarry.llm.chunks import read_chunk, store_chunks
from quarry.llm.storage import new_folder, stored

#: A range task receives the stretches of about this many bytes of text.
RANGE_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
#: Longer stretches, which only text with a short period has, are sent in pieces.
MAX_STRETCH = 512
#: Minimizers used more often than this have their windows spread over all ranges.
COMMON_USES = 4000


@dataclass(frozen=True)
class Items:
    """The items of one slice of texts: ``bounds[i]`` is text i's first item, ``grams[j]`` the
    hash of the gram that starts at item j, ``passage(a, b)`` identifies items a to b, and
    ``spans`` has the first byte and the byte after the last of each item, if it isn't a byte."""

    bounds: np.ndarray
    grams: np.ndarray
    passage: Callable[[int, int], bytes]
    spans: tuple[np.ndarray, np.ndarray] | None = None


@dataclass(frozen=True)
class Method:
    """What tells one kind of passage from another.

    ``items`` reads a slice of texts. ``pack`` prepares one chunk's sorted stretches for a range,
    each led by its 8-byte minimizer. ``resolve`` gets, for one range, what every chunk has packed
    with a mark for the stretches it has several times, and gives for every chunk rows (stretch,
    first window, last window) of windows that occur elsewhere. ``windows`` gives the hashes of all
    windows of some stretches, in order, and how many each stretch has.
    """

    window: int
    gram: int
    items: Callable[[np.ndarray, np.ndarray], Items]
    pack: Callable[[list[bytes]], bytes]
    resolve: Callable[[list[tuple[bytes, np.ndarray]]], list[np.ndarray]]
    windows: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``size`` consecutive values, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def minimizers(items: Items, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(least, valid): the smallest gram hash in the window that starts at each item, and whether
    that window lies in one text."""
    n = max(0, items.bounds[-1] - window + 1)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, bool)
    least = _sliding(items.grams, window - gram + 1, np.minimum)[:n]
    crossing = np.zeros(n + 1, dtype=np.int32)
    for cut in np.unique(items.bounds[1:-1]):
        crossing[max(0, cut - window + 1):min(n, cut)] = 1
    return least, crossing[:n] == 0


def used_grams(items: Items, window: int, gram: int) -> np.ndarray:
    """The hashes of all gram positions that are some window's minimizer, repeats included."""
    least, valid = minimizers(items, window, gram)
    if not valid.any():
        return np.empty(0, np.uint64)
    span = window - gram + 1
    edge = np.zeros(span - 1, np.uint64)
    most = _sliding(np.concatenate([edge, np.where(valid, least, 0), edge]), span, np.maximum)
    grams = items.grams[:len(most)]
    return grams[grams == most[:len(grams)]]


def stretches(items: Items, window: int, gram: int, shared: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, minimizer) of each run of windows whose common minimizer is ``shared``."""
    least, valid = minimizers(items, window, gram)
    if not len(shared) or not valid.any():
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1])
                                         | (valid[1:] != valid[:-1])]))
    ends = np.append(new[1:], len(least))
    lead = least[new]
    at = np.minimum(np.searchsorted(shared, lead), len(shared) - 1)
    keep = valid[new] & (shared[at] == lead)
    new, ends, lead = new[keep], ends[keep], lead[keep]
    pieces = -(-(ends - new) // MAX_STRETCH)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(new, pieces) + part * MAX_STRETCH
    return first, np.minimum(first + MAX_STRETCH, np.repeat(ends, pieces)) - 1, np.repeat(lead, pieces)


def _slices(folder: str, chunk: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, data, offsets) of a chunk's texts, slice by slice."""
    for batch in read_chunk(folder, chunk):
        data, offsets = tb.as_bytes(batch.column(1))
        for lo, hi in tb.slices(offsets, SLICE_BYTES):
            own = offsets[lo:hi + 1]
            yield batch.column(0)[lo:hi], data[own[0]:own[-1]], own - own[0]


def _report(method: Method, folder: str, chunk: int) -> pa.Table:
    """The distinct minimizers of a chunk and how often it uses them."""
    found = [used_grams(method.items(data, offsets), method.window, method.gram)
             for _, data, offsets in _slices(folder, chunk)]
    grams, count = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
    return pa.table({"gram": grams.view(np.int64), "chunk": np.full(len(grams), chunk),
                     "uses": count.astype(np.int64)})


def _owner(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range, of ``ranges`` equal ones, that each hash lies in."""
    return (hashes >> np.uint64(32)).astype(np.int64) * ranges >> 32


def _runs(owner: np.ndarray, ranges: int) -> Iterator[tuple[int, int]]:
    """(begin, end) of the equal values in a sorted array of ranges."""
    cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=ranges))
    return zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)


def _places(stretch_places: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(counts, places): how many places each stretch has, and all places in a row."""
    return (np.array([len(x) for x in stretch_places], np.int32),
            np.array([p for x in stretch_places for p in x], np.int64))


def _spread(method: Method, chunk: int, places: dict[bytes, list[int]], ranges: int) -> list[tuple]:
    """Rows for stretches with common minimizers: one for each range of window hashes, numbered
    after those of minimizers, and one with range -1 that stays behind for the way back."""
    keys, hashes, sizes, at = list(places), [], [], 0
    while at < len(keys):
        end, n_bytes = at, 0
        while end < len(keys) and n_bytes < SLICE_BYTES:
            n_bytes += len(keys[end])
            end += 1
        found, size = method.windows(keys[at:end])
        hashes.append(found)
        sizes.append(size)
        at = end
    hashes, sizes = np.concatenate(hashes), np.concatenate(sizes).astype(np.int32)
    counts, where = _places([places[k] for k in keys])
    order = np.argsort(hashes)
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    several = np.add.reduceat(np.repeat(counts, sizes)[order], first, dtype=np.int64) > 1
    distinct = ranked[first]
    rows = [(-1, chunk, hashes.tobytes(), sizes.tobytes(), counts.tobytes(), where.tobytes())]
    owner = _owner(distinct, ranges)
    return rows + [(ranges + int(owner[lo]), chunk, distinct[lo:hi].tobytes(),
                    np.packbits(several[lo:hi]).tobytes(), b"", b"") for lo, hi in _runs(owner, ranges)]


def _repeated(given: list[tuple[bytes, np.ndarray]]) -> list[np.ndarray]:
    """For every chunk, those of its distinct window hashes that occur elsewhere or several times."""
    hashes = [np.frombuffer(packed, np.uint64) for packed, _ in given]
    again = tb.repeats(np.concatenate(hashes))[0]
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    return [h[r | marks[:len(h)]] for h, r, (_, marks) in
            zip(hashes, np.split(again, cuts), given, strict=True)]


def _found_windows(hashes: np.ndarray, sizes: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Rows (stretch, first window, last window) of the runs of windows with a repeated hash."""
    repeated = np.sort(repeated)
    if not len(repeated):
        return np.empty((0, 3), np.int64)
    near = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
    hit = repeated[near] == hashes
    begin = np.cumsum(sizes, dtype=np.int64) - sizes
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    goes_on = np.zeros(len(hit) + 1, bool)
    goes_on[1:-1] = hit[1:] & hit[:-1] & (stretch[1:] == stretch[:-1])
    first, last = np.flatnonzero(hit & ~goes_on[:-1]), np.flatnonzero(hit & ~goes_on[1:])
    owner = stretch[first]
    return np.stack([owner, first - begin[owner], last - begin[owner]], axis=1)


def _send(method: Method, folder: str, chunk: int, shared: np.ndarray, common: np.ndarray,
          ranges: int) -> pa.Table:
    """The chunk's stretches, one row per range: the packed stretches, which of them it has
    several times, and where each is (kept for the way back). ``common`` marks those of the
    ``shared`` minimizers whose windows are spread."""
    places: dict[bytes, list[int]] = {}
    spread: dict[bytes, list[int]] = {}
    base = 0
    for _, data, offsets in _slices(folder, chunk):
        items = method.items(data, offsets)
        first, last, lead = stretches(items, method.window, method.gram, shared)
        into = [spread if c else places for c in common[np.searchsorted(shared, lead)].tolist()]
        # Minimizers are small numbers; mixed, they spread evenly over the ranges.
        heads = tb.mixed(lead).astype(">u8").tobytes()
        for k, (a, b) in enumerate(zip(first.tolist(), last.tolist(), strict=True)):
            key = heads[8 * k:8 * k + 8] + items.passage(a, b + method.window)
            into[k].setdefault(key, []).append(base + a)
        base += int(items.bounds[-1])
    keys = sorted(places)
    owner = _owner(np.frombuffer(b"".join(k[:8] for k in keys), ">u8"), ranges)
    rows = _spread(method, chunk, spread, ranges) if spread else []
    for lo, hi in _runs(owner, ranges):
        counts, where = _places([places[k] for k in keys[lo:hi]])
        rows.append((int(owner[lo]), chunk, method.pack(keys[lo:hi]),
                     np.packbits(counts > 1).tobytes(), counts.tobytes(), where.tobytes()))
    columns = list(zip(*rows, strict=True)) or [[]] * 6
    return pa.table([pa.array(c, pa.int64() if k < 2 else pa.binary())
                     for k, c in enumerate(columns)],
                    names=["range", "chunk", "packed", "several", "counts", "places"])


def _cover(found: np.ndarray, counts: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """(first item, item after the last) of the repeated windows at every place of a stretch."""
    bounds = np.concatenate([[0], np.cumsum(counts)])
    each = counts[found[:, 0]]
    at = np.repeat(bounds[found[:, 0]] - (np.cumsum(each) - each), each) + np.arange(each.sum())
    return np.stack([places[at] + np.repeat(found[:, 1], each),
                     places[at] + np.repeat(found[:, 2], each) + window], axis=1)


def find_repeats(docs: DataFrame, method: Method, finish: Callable, schema: str,
                 id_col: str = "doc_id", text_col: str = "text",
                 common_uses: int = COMMON_USES) -> DataFrame:
    """Run ``finish`` on every slice of texts with the items that repeated windows cover.

    ``finish(ids, data, offsets, items, covered)`` gives a record batch with ``schema``.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "text-chunks")
    chunks, n_bytes = store_chunks(docs, folder, id_col, text_col)
    chunks = stored(chunks, "chunk-numbers")
    tasks = max(1, chunks.count())
    spread = chunks.repartition(tasks, "chunk")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column(0).to_pylist():
                yield from _report(method, folder, chunk).to_batches(100_000)

    reported = spread.mapInArrow(report, "gram bigint, chunk bigint, uses bigint")
    uses = F.sum("uses").over(Window.partitionBy("gram"))
    shared = reported.withColumn("all_uses", uses).where("all_uses > 1").select(
        "chunk", "gram", (F.col("all_uses") > common_uses).alias("common"))
    ranges = int(n_bytes // RANGE_BYTES) + 1

    def send(key: tuple, table: pa.Table) -> pa.Table:
        grams = table["gram"].to_numpy().view(np.uint64)
        order = np.argsort(grams)
        common = table["common"].to_numpy()[order]
        return _send(method, folder, key[0].as_py(), grams[order], common, ranges)

    sent = stored(shared.repartition(tasks, "chunk").groupBy("chunk").applyInArrow(
        send, "range bigint, chunk bigint, packed binary, several binary, counts binary, "
              "places binary"), "stretches")

    def resolve(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        given = [(p, np.unpackbits(np.frombuffer(s, np.uint8)).astype(bool)) for p, s in
                 zip(table["packed"].to_pylist(), table["several"].to_pylist(), strict=True)]
        if key[0].as_py() >= ranges:
            found = [x.tobytes() for x in _repeated(given)]
        else:
            found = [x.astype(np.int32).tobytes() for x in method.resolve(given)]
        return pa.table([table["range"], table["chunk"], pa.array(found, pa.binary())],
                        names=["range", "chunk", "found"])

    answers = stored(sent.where("range >= 0").select("range", "chunk", "packed", "several")
                     .repartition(min(2 * ranges, 4 * tasks), "range").groupBy("range")
                     .applyInArrow(resolve, "range bigint, chunk bigint, found binary"), "repeats")
    behind = F.col("range") < 0
    kept = sent.select("range", "chunk", "counts", "places", F.when(behind, F.col("packed")).alias(
        "hashes"), F.when(behind, F.col("several")).alias("sizes"))
    replies = chunks.join(kept.join(answers, ["range", "chunk"], "left"), "chunk", "left")

    def remove(key: tuple, table: pa.Table) -> pa.Table:
        spans = [np.empty((0, 2), np.int64)]
        repeated = b"".join(found for at, found in zip(
            table["range"].to_pylist(), table["found"].to_pylist(), strict=True)
            if found and at >= ranges)
        for at, found, counts, places, hashes, sizes in zip(*(table[c].to_pylist() for c in (
                "range", "found", "counts", "places", "hashes", "sizes")), strict=True):
            if hashes:
                rows = _found_windows(np.frombuffer(hashes, np.uint64), np.frombuffer(sizes, np.int32),
                                      np.frombuffer(repeated, np.uint64))
            elif found and at < ranges:
                rows = np.frombuffer(found, np.int32).reshape(-1, 3)
            else:
                continue
            spans.append(_cover(rows, np.frombuffer(counts, np.int32),
                                np.frombuffer(places, np.int64), method.window))
        spans = np.concatenate(spans)
        starts, ends = np.sort(spans[:, 0]), np.sort(spans[:, 1])
        base, out = 0, []
        for ids, data, offsets in _slices(folder, key[0].as_py()):
            items = method.items(data, offsets)
            n = int(items.bounds[-1])
            # No span is open where a slice begins, as spans lie within one text.
            begun = starts[slice(*np.searchsorted(starts, [base, base + n]))] - base
            ended = ends[slice(*np.searchsorted(ends, [base, base + n], side="right"))] - base
            change = np.bincount(begun, minlength=n + 1) - np.bincount(ended, minlength=n + 1)
            out.append(finish(ids, data, offsets, items, np.cumsum(change[:n]) > 0))
            base += n
        return pa.Table.from_batches(out)

    return (replies.repartition(tasks, "chunk").groupBy("chunk")
            .applyInArrow(remove, schema))
