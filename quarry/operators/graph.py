"""Graph operators over edge tables: degrees, breadth-first search and connected components.

Iterative jobs keep their progress in a state folder under the cluster's shared checkpoint
directory. Each level (or round) is appended as its own partition and then recorded in a small
progress table, so a job that is stopped resumes after the last recorded step. Steps are
deterministic, so a step that is written again only repeats identical rows, which readers
collapse. Reading a step back from storage also cuts the plan's lineage, so the plan of level
10 is as small as the plan of level 1.

Edges are read from their stored table at every level. Spark broadcasts a frontier that is small
at run time, so the edges stay where they are, and otherwise splits the edges of a hub vertex over
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.sources.sinks import append_buckets

DEFAULT_MAX_DEPTH = 10
#: Stored links are kept in buckets of about so many edges, and in no fewer than ``MIN_BUCKETS``.
BUCKET_EDGES = 500_000
MIN_BUCKETS = 8


def bucket_count(edges: DataFrame) -> int:
    return max(MIN_BUCKETS, edges.count() // BUCKET_EDGES)


def degrees(adjacency: DataFrame, id_col: str = "hero_id") -> DataFrame:
    """Listed neighbours per vertex, summed over every line the vertex starts."""
    return adjacency.groupBy(id_col).agg(
        F.sum(F.size("neighbors")).cast("bigint").alias("degree"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _record(spark: SparkSession, state_dir: str, step: int, size: int) -> None:
    """Append one progress row after a step's data is safely written. The row is made of literals: from
    a list, executors would start further Python processes to read it, and keep them."""
    (spark.range(0, 1, 1, 1).select(F.lit(step).cast("int").alias("step"), F.lit(size).cast("bigint").alias("size"))
     .write.mode("append").parquet(f"{state_dir}/progress"))


def _last_step(spark: SparkSession, state_dir: str) -> tuple[int, int] | None:
    progress = _read_or_none(spark, f"{state_dir}/progress")
    if progress is None:
        return None
    row = progress.orderBy(F.col("step").desc()).limit(1).collect()
    return (row[0]["step"], row[0]["size"]) if row else None


def _write_step(df: DataFrame, path: str, part_col: str) -> None:
    """Append one step to a state table. Nothing is overwritten: a step written again after a
    stop adds the same rows a second time, and every reader tolerates such repeats."""
    df.write.mode("append").partitionBy(part_col).parquet(path)


def _write_counted(df: DataFrame, path: str, part_col: str, counted,
                   drop: tuple[str, ...] = ()) -> int:
    """Write a step (without the ``drop`` columns) and return how many of its rows have a
    non-NULL ``counted``, gathered during the write itself rather than by a second pass. A
    retried task can only raise the figure, and callers only compare it with zero."""
    obs = Observation()
    _write_step(df.observe(obs, F.count(counted).alias("n")).drop(*drop), path, part_col)
    return int(obs.get["n"])


def clustering(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every vertex, direction ignored.

    Every edge points from its end with fewer neighbours to the other. A triangle is then found
    once, at the corner with the fewest neighbours, and even a hub has few edges pointing out, so
    the pairs to be checked stay near the number of edges times its square root.
    """
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .distinct())
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    degree = ends.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    sized = (pairs.join(degree.select(F.col("id").alias("a"), F.col("n").alias("na")), "a")
             .join(degree.select(F.col("id").alias("b"), F.col("n").alias("nb")), "b"))
    swap = F.struct("na", "a") > F.struct("nb", "b")
    out = sized.select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("u"),
                       F.when(swap, F.col("a")).otherwise(F.col("b")).alias("v"))
    wedges = out.select("u", "v").join(out.select("u", F.col("v").alias("w")), "u").where("v < w")
    closed = wedges.join(pairs.select(F.col("a").alias("v"), F.col("b").alias("w")), ["v", "w"])
    triangles = (closed.select(F.explode(F.array("u", "v", "w")).alias("id"))
                 .groupBy("id").agg(F.count(F.lit(1)).alias("t")))
    n, t = F.coalesce("n", F.lit(0)), F.coalesce("t", F.lit(0))
    return vertex_ids.join(degree, "id", "left").join(triangles, "id", "left").select(
        "id", n.alias("n_neighbors"), t.alias("n_triangles"),
        F.when(n > 1, 2 * t / (n * (n - 1))).alias("clustering"))


def _passed_on(links: DataFrame, scores: DataFrame, vertex_ids: DataFrame, damping: float,
               buckets: int) -> DataFrame:
    """The scores (id, score) after one step. ``links`` are (src, dst, out), in buckets by ``src``."""
    placed = scores.select(F.col("id").alias("src"), "score").repartition(buckets, "src")
    got = links.join(placed, "src").select(
        F.col("dst").alias("id"), (damping * F.col("score") / F.col("out")).alias("part"))
    return (got.unionByName(vertex_ids.select("id", F.lit(1.0).alias("part")))
            .groupBy("id").agg(F.sum("part").alias("score")))


def pagerank(spark: SparkSession, edges: DataFrame, vertex_ids: DataFrame, state_dir: str,
             damping: float = 0.85, tolerance: float = 2e-4, stride: int = 5) -> DataFrame:
    """(id, score): the stationary scores, which sum to 1.

    What vertices without outgoing edges hold goes to all vertices alike, which scales all scores
    by one factor; so the iteration leaves it out and the result is scaled to sum to 1. Scores are
    stored every ``stride`` steps, which keeps plans short, until none has moved by more than
    ``tolerance`` of itself since the last time. Links stay where they are stored: a step moves the
    scores to them and the parts that they pass on, added up per task.
    """
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    buckets = bucket_count(edges)
    links = append_buckets(edges.select("src", "dst").join(out, "src").repartition(buckets, "src"),
                           f"{state_dir}/links", "src", buckets)
    vertex_ids.select("id", F.lit(1 / (1 - damping)).alias("score")).write.parquet(
        f"{state_dir}/step=0")
    step, change = 0, 1.0
    while change > tolerance:
        old = spark.read.parquet(f"{state_dir}/step={step}")
        scores = old
        for _ in range(stride):
            scores = _passed_on(links, scores, old, damping, buckets)
        step += 1
        scores.write.parquet(f"{state_dir}/step={step}")
        moved = F.abs(F.col("score") - F.col("before")) / F.col("score")
        change = (spark.read.parquet(f"{state_dir}/step={step}")
                  .join(old.withColumnRenamed("score", "before"), "id")
                  .agg(F.max(moved)).first()[0]) or 0.0
    scores = spark.read.parquet(f"{state_dir}/step={step}")
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.select("id", (F.col("score") / total).alias("score"))


def bfs_distances(spark: SparkSession, edges: DataFrame, source: int, state_dir: str,
                  max_depth: int = DEFAULT_MAX_DEPTH, stop_after: int | None = None
                  ) -> DataFrame:
    """Least hop count from ``source`` to every vertex within ``max_depth``: (id, distance).

    Edges are (src, dst), followed as listed. Level L holds the vertices first reached after
    L hops; the search ends early when a level is empty. ``stop_after`` ends this call after
    that many new levels (for staged runs); a later call with the same ``state_dir`` resumes.
    """
    levels = f"{state_dir}/levels"
    last = _last_step(spark, state_dir)
    if last is None:
        seed = spark.createDataFrame([(source, 0)], "id bigint, distance int")
        _write_step(seed, levels, "distance")
        _record(spark, state_dir, 0, 1)
        last = (0, 1)
    level, size = last
    done_now = 0
    while size > 0 and level < max_depth and (stop_after is None or done_now < stop_after):
        level, size = _next_level(spark, edges, levels, level)
        _record(spark, state_dir, level, size)
        done_now += 1
    return (spark.read.parquet(levels).where(F.col("distance") <= level)
            .groupBy(F.col("id").cast("bigint").alias("id"))
            .agg(F.min("distance").cast("int").alias("distance")))


def _next_level(spark: SparkSession, edges: DataFrame, levels: str, level: int
                ) -> tuple[int, int]:
    """Store the vertices first reached from ``level``; the new level and its size."""
    stored = spark.read.parquet(levels).where(F.col("distance") <= level)
    frontier = stored.where(F.col("distance") == level).select("id").distinct()
    reached = (frontier.join(edges, frontier["id"] == edges["src"])
               .select(F.col("dst").alias("id")).distinct()
               .join(stored.select("id"), "id", "left_anti"))
    return level + 1, _write_counted(reached.withColumn("distance", F.lit(level + 1)), levels,
                                     "distance", F.lit(1))


def separation(spark: SparkSession, edges: DataFrame, source: int, target: int,
               state_dir: str, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """First search level with a listed edge into ``target``, and how many such listings.

    ``edges`` are (src, dst, n) with the number of times each edge is listed. hits(L) counts listings u -> target
    with u at distance L - 1 from ``source``. The search stops at the first level with a hit,
    or when the frontier is empty; one row (hops, hits), or none. With source = target the
    answer is the shortest cycle through it.
    """
    levels = f"{state_dir}/levels"
    last = _last_step(spark, state_dir)
    if last is None:
        seed = spark.createDataFrame([(source, 0)], "id bigint, distance int")
        _write_step(seed, levels, "distance")
        _record(spark, state_dir, 0, 1)
        last = (0, 1)
    level, size = last
    into_target = edges.where(F.col("dst") == target).select("src", "n")
    while size > 0 and level < max_depth:
        frontier = (spark.read.parquet(levels).where(F.col("distance") == level)
                    .select("id").distinct())
        hits = (frontier.join(into_target, frontier["id"] == into_target["src"])
                .agg(F.sum("n").alias("hits")).collect()[0]["hits"])
        if hits:
            return spark.createDataFrame([(level + 1, int(hits))], "hops int, hits bigint")
        level, size = _next_level(spark, edges, levels, level)
        _record(spark, state_dir, level, size)
    return spark.createDataFrame([], "hops int, hits bigint")


def _smallest_links(links: DataFrame) -> DataFrame:
    """One contraction round over (high, low) links, low < high, that keeps what is connected.

    First every vertex points its higher neighbours to the lowest vertex around it, then every
    vertex points its lower neighbours there. Both halves only ever take a minimum per vertex, so
    a vertex with very many links is combined in each task before anything is exchanged.
    """
    both = links.select(F.col("high").alias("v"), F.col("low").alias("w")).unionByName(
        links.select(F.col("low").alias("v"), F.col("high").alias("w")))
    around = both.groupBy("v").agg(F.min("w").alias("m")).select(
        "v", F.least("v", "m").alias("m"))
    higher = (both.where(F.col("w") > F.col("v")).join(around, "v")
              .select(F.col("w").alias("high"), F.col("m").alias("low")).distinct())
    lowest = higher.groupBy("high").agg(F.min("low").alias("m"))
    lower = (higher.join(lowest, "high").where(F.col("low") != F.col("m"))
             .select(F.col("low").alias("high"), F.col("m").alias("low")))
    return lower.unionByName(lowest.select("high", F.col("m").alias("low"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame, vertex_ids: DataFrame,
                         state_dir: str, stop_after: int | None = None) -> DataFrame:
    """(id, component_id): the least vertex id of each vertex's undirected component.

    Links are contracted round by round until every vertex points straight at the least vertex
    of its component; paths shrink by a factor each round, so even long ones take few rounds, and
    there is no limit on their number. Every round is stored and recorded; a stopped run resumes
    after the last recorded round. ``stop_after`` ends this call after that many new rounds.
    """
    last = _last_step(spark, state_dir)
    if last is None:
        start = (edges.where(F.col("src") != F.col("dst"))
                 .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
                 .distinct())
        last = (0, _write_links(start, f"{state_dir}/links/round=0"))
        _record(spark, state_dir, *last)
    rnd, mark = last
    done_now, settled = 0, False
    while not settled and (stop_after is None or done_now < stop_after):
        links = spark.read.parquet(f"{state_dir}/links/round={rnd}")
        rnd, before = rnd + 1, mark
        mark = _write_links(_smallest_links(links), f"{state_dir}/links/round={rnd}")
        _record(spark, state_dir, rnd, mark)
        done_now, settled = done_now + 1, mark == before
    root = spark.read.parquet(f"{state_dir}/links/round={rnd}").groupBy("high").agg(
        F.min("low").alias("low"))
    ids = vertex_ids.select(F.col("id").cast("bigint").alias("id")).distinct()
    return ids.join(root, ids["id"] == root["high"], "left").select(
        "id", F.coalesce("low", "id").cast("bigint").alias("component_id"))


def _write_links(links: DataFrame, path: str) -> int:
    """Store one round of distinct links and return a fingerprint of the set. What a stopped run
    has left of the round is the same links; the next round takes minima, so repeats are free."""
    seen = Observation()
    one = F.xxhash64("high", "low")
    links.observe(seen, F.bit_xor(one).alias("x")).write.mode("append").parquet(path)
    return int(seen.get["x"] or 0)
