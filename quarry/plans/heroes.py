"""Jobs over the co-appearance graph and its vertex names.

``graph_lines(line_no, line)`` holds adjacency lines: a vertex id followed by the ids it
appeared with. ``hero_names(line_no, line_bytes)`` holds raw ISO-8859-1 lines such as
``123 "NAME/ALIAS"``, some of them junk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry import tables
from quarry.functions import arrays
from quarry.functions.text import split_keeping_all
from quarry.operators import graph as g
from quarry.operators.counting import top_k, value_counts
from quarry.operators.neighborhoods import core_numbers, reach
from quarry.session import checkpoint_dir, output_dir, state_key
from quarry.sources.graph import (counted_edges, decode_name_lines, name_lookup,
                                  parse_adjacency, parse_quoted_names, vertices)
from quarry.sources.sinks import read_current, store_and_reload

TOP_RAW_SPLIT = 20
DEFAULT_SOURCE = 1
DEFAULT_TARGET = 2
MAX_DEPTH = g.DEFAULT_MAX_DEPTH


def _graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, tables.GRAPH_LINES)


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_names(tables.load(spark, data_dir, tables.HERO_NAMES))


def _state_dir(spark: SparkSession, job: str, data_dir: str, *params: object) -> str:
    """Progress folder of an iterative job, for this content of the table and these parameters."""
    content = tables.content_key(spark, data_dir, tables.GRAPH_LINES)
    return f"{checkpoint_dir(spark)}/{job}/{state_key(content, *params)}"


def stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct edges (src, dst, n) as a stored table, made again when the lines change.

    Rows are spread by both ends, so a hub vertex doesn't fill one file.
    """
    path = (f"{output_dir(spark)}/hero_edges/"
            f"{state_key(tables.content_key(spark, data_dir, tables.GRAPH_LINES))}")
    try:
        return read_current(spark, path)
    except AnalysisException:
        edges = counted_edges(parse_adjacency(_graph_lines(spark, data_dir)))
        return store_and_reload(spark, edges.repartition("src", "dst"), path)


def hero_names(raw: DataFrame) -> DataFrame:
    """(hero_id, name) for every name line that parses; ids may repeat."""
    return parse_quoted_names(decode_name_lines(raw))


def hero_degree(graph_lines: DataFrame) -> DataFrame:
    return g.degrees(parse_adjacency(graph_lines))


def top_heroes_raw_split(graph_lines: DataFrame, k: int = TOP_RAW_SPLIT) -> DataFrame:
    """Top ``k`` vertices by single-space field count, where every space separates a field."""
    pieces = split_keeping_all("line", " ")
    per_line = graph_lines.select(F.get(pieces, 0).cast("bigint").alias("hero_id"),
                                  (F.size(pieces) - 1).cast("bigint").alias("fields"))
    totals = per_line.groupBy("hero_id").agg(F.sum("fields").cast("bigint").alias("degree"))
    return top_k(totals, [F.col("degree").desc(), F.col("hero_id").asc()], k)


def most_popular_hero(graph_lines: DataFrame, names: DataFrame) -> DataFrame:
    """The vertex with the greatest degree (ties to the greater id), with its name."""
    best = top_k(hero_degree(graph_lines), [F.col("degree").desc(), F.col("hero_id").desc()], 1)
    return (best.join(name_lookup(names), "hero_id", "left")
            .select("hero_id", "name", "degree"))


def most_obscure_heroes(graph_lines: DataFrame, names: DataFrame) -> DataFrame:
    """Every named vertex at the lowest degree, the minimum taken over all vertices."""
    deg = hero_degree(graph_lines)
    lowest = deg.agg(F.min("degree").alias("degree"))
    at_min = deg.join(lowest, "degree", "left_semi")
    return (at_min.join(name_lookup(names), "hero_id")
            .select("hero_id", "name", "degree"))


def degree_distribution(graph_lines: DataFrame) -> DataFrame:
    """Vertices per degree value, ascending by degree."""
    return (value_counts(hero_degree(graph_lines).select("degree"), "degree", "n_vertices")
            .orderBy("degree"))


def array_transforms(graph_lines: DataFrame) -> DataFrame:
    """List operations on every adjacency line's neighbours."""
    adj = parse_adjacency(graph_lines)
    nb = F.col("neighbors")
    return adj.select(
        "line_no",
        arrays.head(nb).alias("head"),
        arrays.tail(nb).alias("tail"),
        F.size(nb).cast("int").alias("n"),
        arrays.sorted_distinct(nb).alias("sorted_distinct"),
        F.array_max(nb).alias("max_neighbor"),
        arrays.total(nb).alias("sum_neighbors"),
        arrays.multiples_of(nb, 3).alias("multiples_of_3"),
        arrays.contains(nb, F.col("hero_id")).alias("has_self"),
    )


def separation_histogram(distances: DataFrame, all_vertices: DataFrame) -> DataFrame:
    """Vertices per distance, plus one NULL-distance row for the unreached (when any)."""
    everyone = all_vertices.select("id").unionByName(distances.select("id")).distinct()
    placed = everyone.join(distances, "id", "left")
    return value_counts(placed.select("distance"), "distance", "n_vertices")


# ---------------------------------------------------------------- jobs over a data folder


def parse_adjacency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_adjacency(_graph_lines(spark, data_dir))


def hero_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges, stored as a table for the search jobs."""
    return stored_edges(spark, data_dir).select("src", "dst")


def hero_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_degree(_graph_lines(spark, data_dir))


def top_heroes_raw_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_heroes_raw_split(_graph_lines(spark, data_dir))


def most_popular_hero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_popular_hero(_graph_lines(spark, data_dir), _names(spark, data_dir))


def most_obscure_heroes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_obscure_heroes(_graph_lines(spark, data_dir), _names(spark, data_dir))


def degree_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_distribution(_graph_lines(spark, data_dir))


def array_transforms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return array_transforms(_graph_lines(spark, data_dir))


def parse_hero_names_quoted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _names(spark, data_dir)


def bfs_distances_job(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                      max_depth: int = MAX_DEPTH) -> DataFrame:
    edges = stored_edges(spark, data_dir)
    state = _state_dir(spark, "bfs_distances", data_dir, source, max_depth)
    dist = g.bfs_distances(spark, edges, source, state, max_depth)
    return dist.select(F.col("id").alias("hero_id"), "distance")


def degrees_of_separation_job(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                              target: int = DEFAULT_TARGET, max_depth: int = MAX_DEPTH
                              ) -> DataFrame:
    edges = stored_edges(spark, data_dir)
    state = _state_dir(spark, "degrees_of_separation", data_dir, source, target, max_depth)
    return g.separation(spark, edges, source, target, state, max_depth)


def separation_histogram_job(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                             max_depth: int = MAX_DEPTH) -> DataFrame:
    distances = bfs_distances_job(spark, data_dir, source, max_depth).withColumnRenamed(
        "hero_id", "id")
    everyone = vertices(parse_adjacency(_graph_lines(spark, data_dir)))
    return separation_histogram(distances, everyone)


def hero_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = vertices(parse_adjacency(_graph_lines(spark, data_dir)))
    return g.clustering(stored_edges(spark, data_dir), ids).withColumnRenamed("id", "hero_id")


def hero_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = vertices(parse_adjacency(_graph_lines(spark, data_dir)))
    folder = f"{checkpoint_dir(spark)}/hero_pagerank/{uuid.uuid4().hex}"
    return g.pagerank(spark, stored_edges(spark, data_dir), ids, folder).withColumnRenamed(
        "id", "hero_id")


def hero_core_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each character sits in the tightly connected core of the graph."""
    ids = vertices(parse_adjacency(_graph_lines(spark, data_dir)))
    folder = f"{checkpoint_dir(spark)}/hero_core_numbers/{uuid.uuid4().hex}"
    return core_numbers(spark, stored_edges(spark, data_dir), ids, folder).withColumnRenamed(
        "id", "hero_id")


def hero_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many characters each one reaches within one to ten hops, by estimate."""
    ids = vertices(parse_adjacency(_graph_lines(spark, data_dir)))
    folder = f"{checkpoint_dir(spark)}/hero_reach/{uuid.uuid4().hex}"
    return reach(spark, stored_edges(spark, data_dir), ids, folder).withColumnRenamed("id", "hero_id")


def hero_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    adj = parse_adjacency(_graph_lines(spark, data_dir))
    state = _state_dir(spark, "hero_components", data_dir)
    comps = g.connected_components(spark, stored_edges(spark, data_dir), vertices(adj), state)
    return comps.select(F.col("id").alias("hero_id"), "component_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ADJACENCY = """
WITH t AS (SELECT line_no,
                  REGEXP_SPLIT_TO_ARRAY(REGEXP_REPLACE(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS a
           FROM graph_lines)
SELECT line_no, CAST(a[1] AS BIGINT) AS hero_id,
       LIST_TRANSFORM(a[2:], lambda x: CAST(x AS BIGINT)) AS neighbors
FROM t
"""

PARSE_ADJACENCY_SQL = _ADJACENCY

HERO_EDGES_SQL = f"""
WITH adj AS ({_ADJACENCY})
SELECT DISTINCT hero_id AS src, UNNEST(neighbors) AS dst FROM adj
"""

HERO_DEGREE_SQL = f"""
WITH adj AS ({_ADJACENCY})
SELECT hero_id, CAST(SUM(LEN(neighbors)) AS BIGINT) AS degree FROM adj GROUP BY hero_id
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH d AS ({HERO_DEGREE_SQL}) SELECT degree, COUNT(*) AS n_vertices FROM d GROUP BY degree
"""

TOP_HEROES_RAW_SPLIT_SQL = """
WITH t AS (SELECT STRING_SPLIT(line, ' ') AS p FROM graph_lines),
     d AS (SELECT CAST(p[1] AS BIGINT) AS hero_id, CAST(SUM(LEN(p) - 1) AS BIGINT) AS degree
           FROM t GROUP BY 1)
SELECT hero_id, degree FROM d ORDER BY degree DESC, hero_id LIMIT 20
"""

ARRAY_TRANSFORMS_SQL = f"""
WITH adj AS ({_ADJACENCY})
SELECT line_no, neighbors[1] AS head, neighbors[2:] AS tail, CAST(LEN(neighbors) AS INTEGER) AS n,
       LIST_SORT(LIST_DISTINCT(neighbors)) AS sorted_distinct, LIST_MAX(neighbors) AS max_neighbor,
       CAST(COALESCE(LIST_SUM(neighbors), 0) AS BIGINT) AS sum_neighbors,
       LIST_FILTER(neighbors, lambda x: x % 3 = 0) AS multiples_of_3,
       LIST_CONTAINS(neighbors, hero_id) AS has_self
FROM adj
"""

_DISTANCES = f"""
WITH RECURSIVE e AS ({HERO_EDGES_SQL}),
b(id, d) AS (SELECT CAST({DEFAULT_SOURCE} AS BIGINT), 0
             UNION SELECT e.dst, b.d + 1 FROM b JOIN e ON e.src = b.id WHERE b.d < {MAX_DEPTH})
SELECT id AS hero_id, CAST(MIN(d) AS INTEGER) AS distance FROM b GROUP BY id
"""

BFS_DISTANCES_SQL = _DISTANCES

SEPARATION_HISTOGRAM_SQL = f"""
WITH dist AS ({_DISTANCES}),
     adj AS ({_ADJACENCY}),
     v AS (SELECT hero_id AS id FROM adj UNION SELECT UNNEST(neighbors) FROM adj
           UNION SELECT CAST({DEFAULT_SOURCE} AS BIGINT))
SELECT dist.distance, COUNT(*) AS n_vertices FROM v LEFT JOIN dist ON dist.hero_id = v.id
GROUP BY dist.distance
"""

DEGREES_OF_SEPARATION_SQL = f"""
WITH dist AS ({_DISTANCES}),
     adj AS ({_ADJACENCY}),
     listing AS (SELECT hero_id AS src, UNNEST(neighbors) AS dst FROM adj),
     hits AS (SELECT dist.distance + 1 AS hops, COUNT(*) AS hits
              FROM listing JOIN dist ON dist.hero_id = listing.src
              WHERE listing.dst = {DEFAULT_TARGET} AND dist.distance < {MAX_DEPTH}
              GROUP BY dist.distance)
SELECT CAST(hops AS INTEGER) AS hops, hits FROM hits ORDER BY hops LIMIT 1
"""

HERO_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({HERO_EDGES_SQL}),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
adj AS ({_ADJACENCY}),
v AS (SELECT hero_id AS id FROM adj UNION SELECT UNNEST(neighbors) FROM adj),
r(id, c) AS (SELECT id, id FROM v UNION SELECT u.dst, r.c FROM r JOIN u ON u.src = r.id)
SELECT id AS hero_id, MIN(c) AS component_id FROM r GROUP BY id
"""
