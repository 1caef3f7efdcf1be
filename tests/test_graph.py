"""Graph jobs on a hand-made adjacency list with ties, self-loops and unnamed vertices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import rows
from quarry.operators import graph as g
from quarry.plans import heroes as H
from quarry.sources.graph import counted_edges, distinct_edges, parse_adjacency, vertices
from quarry.sources.sinks import append_buckets

LINES = ["1 2 3 ", "1 4", "2 1 5", "3 1 5", "4 1", "5 2 3 6", "6 5", "7", "8"]
# Made-up name lines, stored as ISO-8859-1 bytes; the last two are junk.
NAMES = [b'1 "ONE"', b'2 "TWO"', b'3 "THREE"', b'4 "FOUR"', b'5 "FIVE"', b'5 "FIVE B"',
         b'6 "SIX"', b'7 "SEVEN \xc9"', b"junk", b'"']


def lines(spark):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(LINES)],
                                 "line_no bigint, line string")


def names(spark):
    raw = spark.createDataFrame([(i + 1, b) for i, b in enumerate(NAMES)],
                                "line_no bigint, line_bytes binary")
    return H.hero_names(raw)


def test_degrees(spark):
    got = dict(rows(H.hero_degree(lines(spark))))
    assert got == {1: 3, 2: 2, 3: 2, 4: 1, 5: 3, 6: 1, 7: 0, 8: 0}


def test_raw_split_counts_trailing_space(spark):
    got = dict(rows(H.top_heroes_raw_split(lines(spark))))
    assert got[1] == 4 and got[5] == 3


def test_most_popular_takes_greater_id_on_tie(spark):
    assert rows(H.most_popular_hero(lines(spark), names(spark))) == [(5, "FIVE B", 3)]


def test_most_obscure_keeps_named_only(spark):
    assert rows(H.most_obscure_heroes(lines(spark), names(spark))) == [(7, "SEVEN É", 0)]


def test_name_parsing_drops_junk(spark):
    got = sorted(rows(names(spark)))
    assert (7, "SEVEN É") in got and len(got) == 8


def test_bfs_distances(spark, scratch_dir):
    edges = distinct_edges(parse_adjacency(lines(spark)))
    got = dict(rows(g.bfs_distances(spark, edges, 1, scratch_dir)))
    assert got == {1: 0, 2: 1, 3: 1, 4: 1, 5: 2, 6: 3}


def test_bfs_resumes_after_stop(spark, scratch_dir):
    edges = distinct_edges(parse_adjacency(lines(spark)))
    partial = dict(rows(g.bfs_distances(spark, edges, 1, scratch_dir, stop_after=1)))
    assert partial == {1: 0, 2: 1, 3: 1, 4: 1}
    resumed = dict(rows(g.bfs_distances(spark, edges, 1, scratch_dir)))
    assert resumed == {1: 0, 2: 1, 3: 1, 4: 1, 5: 2, 6: 3}


def test_separation(spark, scratch_dir):
    edges = counted_edges(parse_adjacency(lines(spark)))
    cases = {5: [(2, 2)], 6: [(3, 1)], 1: [(2, 3)], 7: []}
    for target, want in cases.items():
        got = rows(g.separation(spark, edges, 1, target, f"{scratch_dir}/{target}"))
        assert got == want, target


def test_components_and_resume(spark, scratch_dir):
    adj = parse_adjacency(lines(spark))
    edges, verts = distinct_edges(adj), vertices(adj)
    g.connected_components(spark, edges, verts, scratch_dir, stop_after=1)
    got = dict(rows(g.connected_components(spark, edges, verts, scratch_dir)))
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 7, 8: 8}


def test_components_on_a_long_path_take_few_rounds(spark, scratch_dir):
    path = [*range(2, 501), 1]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src bigint, dst bigint")
    ids = spark.createDataFrame([(i,) for i in path], "id bigint")
    got = dict(rows(g.connected_components(spark, edges, ids, scratch_dir)))
    assert set(got.values()) == {1} and len(got) == 500
    assert spark.read.parquet(f"{scratch_dir}/progress").count() <= 12


def test_searches_follow_a_rewritten_table(spark, scratch_dir):
    """Progress made on the old lines isn't used for the new ones."""
    jobs = [H.bfs_distances_job, H.degrees_of_separation_job, H.separation_histogram_job,
            H.hero_components_job]
    answers = []
    for text in (["1 2", "2 3", "9 8"], ["1 " + " ".join(map(str, range(3, 400))), "399 2", "2 9"]):
        spark.createDataFrame(list(enumerate(text)), "line_no bigint, line string").write.mode(
            "overwrite").parquet(f"{scratch_dir}/graph_lines.parquet")
        answers.append([sorted(rows(job(spark, scratch_dir)), key=str) for job in jobs])
    assert answers[0][0] == [(1, 0), (2, 1), (3, 2)] and answers[0][1] == [(1, 1)]
    assert (2, 2) in answers[1][0] and answers[1][1] == [(2, 1)]
    assert {c for _, c in answers[1][3]} == {1}


def test_edges_of_a_hub_are_spread(spark, scratch_dir):
    line = "1 " + " ".join(map(str, range(2, 900)))
    spark.createDataFrame([(1, line)], "line_no bigint, line string").write.parquet(
        f"{scratch_dir}/graph_lines.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        edges = H.stored_edges(spark, scratch_dir)
        assert edges.select("_metadata.file_path").distinct().count() == 8
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_array_transforms(spark):
    df = spark.createDataFrame([(1, "5 2 3 6 3 5"), (2, "7")], "line_no bigint, line string")
    got = rows(H.array_transforms(df).orderBy("line_no"))
    assert got[0] == (1, 2, [3, 6, 3, 5], 5, [2, 3, 5, 6], 6, 19, [3, 6, 3], True)
    assert got[1] == (2, None, [], 0, [], None, 0, [], False)


def test_separation_histogram_counts_unreached(spark):
    dist = spark.createDataFrame([(1, 0), (2, 1)], "id bigint, distance int")
    verts = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id bigint")
    assert sorted(rows(H.separation_histogram(dist, verts)), key=str) == sorted(
        [(0, 1), (1, 1), (None, 2)], key=str)


def _random_edges(spark):
    rng = random.Random(5)
    edges = {(rng.randrange(40), int(40 * rng.random() ** 2)) for _ in range(220)}
    edges = {(a, b) for a, b in edges if a not in (7, 8)}  # two vertices that nothing leaves
    ids = sorted({v for e in edges for v in e} | {77})
    return (edges, ids, spark.createDataFrame(sorted(edges), "src bigint, dst bigint"),
            spark.createDataFrame([(i,) for i in ids], "id bigint"))


def test_clustering_matches_neighbour_sets(spark):
    edges, ids, df, vertex_ids = _random_edges(spark)
    near = {i: {b for a, b in edges if a == i} | {a for a, b in edges if b == i} for i in ids}
    near = {i: s - {i} for i, s in near.items()}
    for i, n, t, c in rows(g.clustering(df, vertex_ids)):
        linked = sum(b in near[a] for a in near[i] for b in near[i]) // 2
        assert (n, t) == (len(near[i]), linked)
        assert c == (None if n < 2 else pytest.approx(2 * linked / (n * (n - 1))))


def test_pagerank_solves_its_equation(spark, scratch_dir):
    edges, ids, df, vertex_ids = _random_edges(spark)
    score = dict(rows(g.pagerank(spark, df, vertex_ids, f"{scratch_dir}/rank")))
    out = {i: sum(a == i for a, _ in edges) for i in ids}
    dead = sum(score[i] for i in ids if not out[i])
    assert sum(score.values()) == pytest.approx(1)
    for i in ids:
        got = sum(score[a] / out[a] for a, b in edges if b == i)
        assert score[i] == pytest.approx(0.15 / len(ids) + 0.85 * (got + dead / len(ids)), rel=5e-4)


def test_links_stay_in_place_while_scores_pass(spark, scratch_dir):
    _, _, df, vertex_ids = _random_edges(spark)
    links = append_buckets(df.withColumn("out", F.lit(1)).repartition(3, "src"), f"{scratch_dir}/links", "src", 3)
    scores = vertex_ids.withColumn("score", F.lit(1.0))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = g._passed_on(links, scores, vertex_ids, 0.85, 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in text and text.count("Exchange hashpartitioning(src") == 1


def test_components_start_no_python_processes(spark, scratch_dir, monkeypatch):
    edges = spark.range(20).where("id % 5 != 4").selectExpr("id AS src", "id + 1 AS dst")
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *_, **__: pytest.fail("rows from Python"))
    got = g.connected_components(spark, edges, spark.range(20), f"{scratch_dir}/components")
    assert sorted(map(tuple, got.collect())) == [(i, i - i % 5) for i in range(20)]
