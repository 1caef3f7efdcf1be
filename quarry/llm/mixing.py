"""Mixing sources to target weights with proportional-fair (Pfair) scheduling.

The documents of each source are cut into blocks, and the mixture is a row of slots that each take
one block. A source with weight w should have w * t of the first t slots. Its k-th block therefore
may not start before slot k / w (release) and must be in place by slot (k + 1) / w (deadline), and
of all released blocks the one with the earliest deadline goes first. This keeps every source less
than one block away from its target at every point of the mixture.

Weights are whole parts, so the schedule repeats after one frame of as many slots as there are
parts, and only distinct frames are worked out. Every document is placed exactly once: when a
source has no blocks left, also within a frame, the others close up and keep their own weights.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import free_name, stored
from quarry.tables import load

BLOCK_DOCS = 16
#: A frame has at least this many parts, and this many for each source.
FRAME_PARTS, SOURCE_PARTS = 200, 50
#: Documents are numbered within stretches of about this many of one source.
STRETCH_DOCS = 10_000
FRAMES = ("source string, item bigint, first_frame bigint, last_frame bigint, frame_slots bigint, "
          "start bigint, release bigint, deadline bigint, slot bigint")


def damped_parts(counts: Mapping[str, int], power: float = 0.5) -> dict[str, int]:
    """Whole parts that follow the sources' sizes raised to ``power``: large sources count for
    less than their size, small ones for more, and none for nothing.

    The number of parts grows with the number of sources, so that a source with a tenth of the
    average weight still has several and rounding hardly takes from the large ones.
    """
    total = sum(n**power for n in counts.values())
    parts = max(FRAME_PARTS, SOURCE_PARTS * len(counts))
    return {s: max(1, round(parts * n**power / total)) for s, n in counts.items()}


def schedule(parts: Mapping[str, int], blocks: Mapping[str, int] | None = None
             ) -> Iterator[tuple[str, int, int, int, int]]:
    """(source, item, release, deadline, slot) of one frame that holds ``parts`` of each source.

    If sources have only ``blocks`` left, the slots they would have taken later stay empty.
    """
    slots = sum(parts.values())
    waiting = sorted(((i * slots // n, -(-(i + 1) * slots // n), s, i) for s, n in parts.items()
                      for i in range(blocks[s] if blocks else n)), reverse=True)
    ready: list[tuple[int, str, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[-1][0])
        while waiting and waiting[-1][0] <= slot:
            release, deadline, source, item = waiting.pop()
            heapq.heappush(ready, (deadline, source, item, release))
        deadline, source, item, release = heapq.heappop(ready)
        yield source, item, release, deadline, slot
        slot += 1


def frame_runs(blocks: Mapping[str, int], parts: Mapping[str, int]) -> list[dict]:
    """Runs of equal frames: which frames they span, their first slot, and the parts and blocks of
    each source that is left."""
    turns = {0} | {k for s, n in blocks.items() for k in (n // parts[s], -(-n // parts[s]))}
    runs, start = [], 0
    for first, after in zip(sorted(turns), sorted(turns)[1:]):
        own = {s: min(parts[s], n - first * parts[s]) for s, n in blocks.items()
               if n > first * parts[s]}
        runs.append({"first_frame": first, "last_frame": after - 1, "start": start,
                     "sources": list(own), "parts": [parts[s] for s in own],
                     "blocks": list(own.values())})
        start += (after - first) * sum(own.values())
    return runs


def _work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in FRAMES.split(", ")]
    for run in (row for batch in batches for row in batch.to_pylist()):
        parts, blocks = (dict(zip(run["sources"], run[c], strict=True)) for c in ("parts", "blocks"))
        placed = list(schedule(parts, blocks))
        used = [p[-1] for p in placed]  # empty slots are closed up
        rows = [(s, i, run["first_frame"], run["last_frame"], len(used), run["start"],
                 bisect_left(used, release), bisect_left(used, deadline), slot)
                for slot, (s, i, release, deadline, _) in enumerate(placed)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few rows. Arrow hands it to Spark as it is; from a list, every executor would start
    further Python processes to read it, and keep them."""
    kinds = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
    kinds |= {f"array<{k}>": pa.list_(v) for k, v in kinds.items()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema=fields))


def mixture(docs: DataFrame, weights: Mapping[str, int] | None = None, id_col: str = "doc_id",
            source_col: str = "source", block_docs: int = BLOCK_DOCS) -> DataFrame:
    """The place of every document: (id, source, target_share, release, deadline, slot, place).

    ``weights`` gives whole parts per source; sources it leaves out get one part. Without it the
    parts follow ``damped_parts``. ``slot`` counts the blocks of the mixture from 0 and ``place``
    the documents within a block; ``target_share`` is the source's weight while no source has run
    out. A NULL source counts as the unnamed one. Which documents share a block is random but
    repeatable. Besides the weights, only one count per source reaches the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(source_col, F.lit("")).alias("source"))
    total = docs.count()
    stretches = F.pmod(F.xxhash64("id"), F.lit(total // STRETCH_DOCS + 1))
    rows = rows.withColumn("stretch", stretches)
    sizes = rows.groupBy("source", "stretch").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = stored(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))),
                   "mixture-sizes")
    counts = {r["source"]: r["n"] for r in
              sizes.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    blocks = {s: -(-n // block_docs) for s, n in counts.items()}
    if weights:
        parts = {s: int(weights.get(s, 1)) for s in counts}
    else:
        parts = damped_parts(counts)

    runs = _table(spark, frame_runs(blocks, parts), "first_frame bigint, last_frame bigint, start bigint, "
                  "sources array<string>, parts array<bigint>, blocks array<bigint>")
    frames = stored(runs.repartition(max(1, min(len(counts), 64))).mapInArrow(_work_out, FRAMES),
                    "mixture-frames")
    shares = _table(spark, [{"source": s, "parts": n, "target_share": n / sum(parts.values())}
                            for s, n in parts.items()], "source string, parts bigint, target_share double")

    within = Window.partitionBy("source", "stretch").orderBy(F.xxhash64("id", F.lit(1)), "id")
    numbered = (rows.withColumn("nth", F.row_number().over(within) - 1)
                .join(sizes.select("source", "stretch", "before"), ["source", "stretch"])
                .join(shares, "source")
                .withColumn("nth", F.col("nth") + F.col("before"))
                .withColumn("block", F.floor(F.col("nth") / block_docs))
                .withColumn("frame", F.floor(F.col("block") / F.col("parts")))
                .withColumn("item", F.col("block") % F.col("parts")))
    placed = numbered.join(frames, ["source", "item"]).where(
        F.col("frame").between(F.col("first_frame"), F.col("last_frame")))
    shift = F.col("start") + (F.col("frame") - F.col("first_frame")) * F.col("frame_slots")
    return placed.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "target_share",
        *((F.col(c) + shift).alias(c) for c in ("release", "deadline", "slot")),
        (F.col("nth") % block_docs).cast("int").alias("place"))


def _placed(docs: DataFrame, weights: Mapping[str, int] | None, id_col: str,
            source_col: str) -> tuple[DataFrame, str]:
    """The documents with a struct of slot and place, and its name. Rows that share an id share the
    first of their places."""
    key, at = free_name(docs, "_id"), free_name(docs, "_at")
    places = mixture(docs, weights, id_col, source_col).groupBy(F.col(id_col).alias(key)).agg(
        F.min(F.struct("slot", "place")).alias(at))
    return docs.join(places, F.col(id_col).eqNullSafe(F.col(key))), at


def in_mixed_order(docs: DataFrame, weights: Mapping[str, int] | None = None,
                   id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """All documents with all their columns, sorted into the order of the mixture.

    Spark may read written files in another order; ``with_places`` keeps what restores this one.
    """
    placed, at = _placed(docs, weights, id_col, source_col)
    return placed.orderBy(at, id_col).select(*docs.columns)


def with_places(docs: DataFrame, weights: Mapping[str, int] | None = None,
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """All documents with their ``slot`` and ``place`` in the mixture: sorted by these two, however they
    are stored and read, they are in its order. Earlier columns of these names are replaced."""
    placed, at = _placed(docs, weights, id_col, source_col)
    return placed.select(*(c for c in docs.columns if c.lower() not in ("slot", "place")),
                         F.col(at)["slot"].alias("slot"), F.col(at)["place"].alias("place"))


def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in a mixture in which small sources weigh more than their size."""
    return mixture(load(spark, data_dir, "documents"))
