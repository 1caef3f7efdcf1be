"""N-gram Jaccard join: near-duplicate texts through a MinHash LSH forest.

Texts are compared as sets of five-word shingles. Texts with the same set form a class, which is
compared once however many copies it has. Every class gets one MinHash signature per tree of the
forest. Sorted, the signatures of a tree form a prefix trie, and classes below one node are
candidates; the prefix that must agree is shortened until pairs at the wanted similarity are found
with the wanted recall. Candidates are then gathered by connected component and compared exactly.

Nothing is exchanged per pair of texts: candidates hang on the smallest class of their trie node,
and each comparison task returns one row per class with its number of links and its group. Very
large components are cut into blocks, and every pair of blocks is one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import textbytes as tb
from quarry.llm.storage import free_name, new_folder, stored
from quarry.operators.graph import connected_components
from quarry.tables import load

SHINGLE = 5
SIMILARITY = 0.8
TREES, DEPTH, RECALL = 32, 12, 0.999
#: A comparison task holds at most two blocks of about this many texts and bytes.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 16 << 20

_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES,
                  depth: int = DEPTH) -> int:
    """How much of a signature has to agree: the full depth, shortened until a pair at
    ``similarity`` meets in at least one tree with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length)**trees < recall:
        length -= 1
    return length


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the distinct shingles of every text, in no particular order.

    A text of one to four words has one shingle, all of its words; a text without words has none.
    """
    starts, ends, first = tb.words(data, offsets)
    hashes = tb.SpanHasher(data)(starts, ends)
    owner, count = tb.owners(first), np.diff(first)
    long = tb.window_hashes(hashes, SHINGLE)
    inside = np.flatnonzero(owner[:len(long)] == owner[SHINGLE - 1:])
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    whole = np.array([tb.mixed(tb.window_hashes(hashes[first[i]:first[i + 1]], count[i])
                               + np.uint64(count[i]))[0] for i in short], dtype=np.uint64)
    found = np.concatenate([long[inside], whole])
    text = np.concatenate([owner[inside], short])
    once = ~tb.repeats(found ^ tb.mixed(text.astype(np.uint64) + np.uint64(1)))[1]
    found, text = found[once], text[once]
    order = np.argsort(text, kind="stable")
    return found[order], np.searchsorted(text[order], np.arange(len(offsets)))


def _signatures(found: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """One key per text and tree: its MinHash values down to ``length``, as one number."""
    keys = np.zeros((len(bounds) - 1, TREES), dtype=np.uint64)
    has = np.flatnonzero(np.diff(bounds))
    if len(has):
        small = (found >> np.uint64(32)).astype(np.uint32)
        for tree in range(TREES):
            key = np.full(len(has), tree + 1, dtype=np.uint64)
            for k in range(tree * DEPTH, tree * DEPTH + length):
                least = np.minimum.reduceat(small * _FACTORS[k] + _SHIFTS[k], bounds[has])
                key = tb.mixed(key + least)
            keys[has, tree] = key
    return keys


def _sign(docs: DataFrame, length: int) -> DataFrame:
    """(id, set_key, n_bytes, nodes) per row of (id, text): the identity of its shingle set and
    its trie node in every tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.as_bytes(batch.column(1))
            for lo, hi in tb.slices(offsets):
                own = offsets[lo:hi + 1]
                found, bounds = shingles(data[own[0]:own[-1]], own - own[0])
                halves = []
                for salt in (np.uint64(0x51), np.uint64(0xA7)):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(tb.mixed(found + salt))])
                    halves.append(sums[bounds[1:]] - sums[bounds[:-1]])
                keys = np.ascontiguousarray(np.stack(halves, axis=1)).tobytes()
                nodes = _signatures(found, bounds, length)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[lo:hi],
                    pa.array([keys[16 * i:16 * i + 16] for i in range(hi - lo)], pa.binary()),
                    pa.array(np.diff(own)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, TREES * (hi - lo) + 1, TREES), pa.int32()),
                        pa.array(nodes.ravel().view(np.int64)))],
                    names=["id", "set_key", "n_bytes", "nodes"])

    return docs.mapInArrow(run, "id bigint, set_key binary, n_bytes bigint, nodes array<bigint>")


def _similar(sets: list[np.ndarray], split: int | None, similarity: float) -> np.ndarray:
    """Which of the sets reach the similarity, as a symmetric matrix. Unless ``split`` is None,
    only pairs of one of the first ``split`` sets and one of the others count."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    flat, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), sizes)
    shared = np.flatnonzero(np.bincount(inverse, minlength=len(flat))[inverse] > 1)
    row, column = row[shared], inverse[shared]
    order = np.argsort(column)
    row, column = row[order], column[order]
    both, width = np.zeros((n, n), np.float32), 4096
    for lo in range(0, len(flat), width):
        part = slice(*np.searchsorted(column, [lo, lo + width]))
        if part.start < part.stop:
            has = np.zeros((n, min(width, len(flat) - lo)), np.float32)
            has[row[part], column[part] - lo] = 1
            both += has @ has.T
    close = both >= similarity * (sizes[:, None] + sizes - both) - 1e-4
    np.fill_diagonal(close, False)
    if split is not None:
        close[:split, :split] = False
        close[split:, split:] = False
    return close


def _roots(close: np.ndarray) -> np.ndarray:
    """The smallest index that each index is joined to."""
    root = np.arange(len(close))
    while True:
        least = np.minimum(root, np.where(close, root, len(root)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare(tasks: DataFrame, similarity: float) -> DataFrame:
    """(id, links, root) for every (task, side, id, text); rows of a task are compared together.

    ``side`` is 0 throughout, or 1 and 2 if only pairs across these two sides count.
    """
    def finish(rows: list[tuple[int, int, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows.sort(key=lambda r: r[:2])
        ids = np.array([r[1] for r in rows])
        data, offsets = tb.as_bytes(pa.array([r[2] for r in rows], pa.large_string()))
        found, bounds = shingles(data, offsets)
        split = sum(r[0] == 1 for r in rows) if rows[0][0] else None
        close = _similar(np.split(found, bounds[1:-1]), split, similarity)
        root = _roots(close)
        least = ids.copy()
        np.minimum.at(least, root, ids)
        return ids, close.sum(axis=1), least[root]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            done = []
            for task, side, i, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if task != current and rows:
                    done.append(finish(rows))
                    rows = []
                current = task
                rows.append((side, i, text))
            if done:
                yield _as_batch(done)
        if rows:
            yield _as_batch([finish(rows)])

    def _as_batch(done: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*done, strict=True)],
            names=["id", "links", "root"])

    return (tasks.repartition("task").sortWithinPartitions("task")
            .select("task", "side", "id", "text")
            .mapInArrow(run, "id bigint, links bigint, root bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, recall: float = RECALL,
                    block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Per document: (id, class_id, group_id, n_links).

    ``class_id`` is the smallest id with the same shingle set, ``n_links`` the number of other
    classes whose Jaccard similarity is at least ``similarity``, and ``group_id`` the smallest id
    reached over such links. NULL, empty and blank texts form one class without links. Ids are
    whole numbers and expected to be unique; rows that repeat one are given the same answer.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = stored(_sign(texts, prefix_length(similarity, recall)), "minhash")
    classes = stored(signed.groupBy("set_key").agg(
        F.min("id").alias("class_id"), F.max("n_bytes").alias("n_bytes"),
        F.first("nodes").alias("nodes")), "minhash-classes")

    placed = classes.where(F.element_at("nodes", 1) != 0).select(
        "class_id", F.explode("nodes").alias("node"))
    least = (placed.groupBy("node").agg(F.min("class_id").alias("least"),
                                        F.count(F.lit(1)).alias("n")).where("n > 1"))
    edges = stored(placed.join(least, "node").where(F.col("class_id") != F.col("least"))
                   .select(F.col("class_id").alias("src"), F.col("least").alias("dst")).distinct(),
                   "minhash-candidates")
    ids = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    members = stored(connected_components(spark, edges, ids, new_folder(spark, "minhash-rounds")),
                     "minhash-components")

    sized = members.join(classes.select(F.col("class_id").alias("id"), "n_bytes"), "id")
    blocks = sized.groupBy("component_id").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / block_texts), F.ceil(F.sum("n_bytes") / BLOCK_BYTES),
        F.lit(1)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = stored(
        members.join(blocks, "component_id").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", F.struct("component_id", F.least("own", "other").alias("a"),
                               F.greatest("own", "other").alias("b")).alias("task"),
                F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1)
                .otherwise(2).alias("side")), "minhash-tasks")
    found = stored(_compare(dealt.join(texts, "id").select(
        F.to_json("task").alias("task"), "side", "id", "text"), similarity), "minhash-links")

    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    joined = found.where("id != root").select(F.col("id").alias("src"), F.col("root").alias("dst"))
    groups = connected_components(spark, joined, links.select("id"),
                                  new_folder(spark, "minhash-groups"))
    answer = (classes.select("set_key", "class_id")
              .join(links.withColumnRenamed("id", "class_id"), "class_id", "left")
              .join(groups.select(F.col("id").alias("class_id"),
                                  F.col("component_id").alias("group_id")), "class_id", "left"))
    return (signed.select("id", "set_key").join(answer, "set_key")
            .select(F.col("id").alias(id_col), "class_id",
                    F.coalesce("group_id", "class_id").alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")))


def id_or_text_hash(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A document's id or, where that is NULL, a number from 2**62 up that its text determines."""
    digest = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), 2)
    return F.coalesce(F.col(id_col).cast("bigint"), digest + F.lit(1 << 62))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of their group, with all their columns.

    Documents without an id are compared like all others and come after those with one. Rows that
    repeat both id and text share one answer.
    """
    row = free_name(docs, "_row")
    rows = docs.withColumn(row, id_or_text_hash(id_col, text_col))
    found = near_duplicates(rows, row, text_col)
    keep = stored(found.where(F.col(row) == F.col("group_id")).select(row), "minhash-kept")
    return rows.join(keep, row, "left_semi").select(*(F.col(c) for c in docs.columns))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the near-duplicate class, group and number of links of every document."""
    return near_duplicates(load(spark, data_dir, "documents"))
