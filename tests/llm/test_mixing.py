"""Mixtures: every document once, and never a block away from the target."""

import random
from collections import Counter

from quarry.llm import mixing


def _documents(spark, sizes):
    rows = [(1000 * k + i, s, i) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, source string, slot int")


def test_frames_stay_within_one_block():
    rng = random.Random(4)
    for _ in range(200):
        blocks = {f"s{k}": rng.randint(1, 30) for k in range(rng.randint(1, 9))}
        total, seen = sum(blocks.values()), Counter()
        for slot, (source, item, release, deadline, at) in enumerate(mixing.schedule(blocks)):
            assert at == slot and item == seen[source] and release <= slot < deadline
            seen[source] += 1
            for s, n in blocks.items():
                assert abs(seen[s] - n * (slot + 1) / total) < 1
        assert seen == blocks


def test_every_document_has_one_place_and_weights_hold(spark):
    sizes = {"a": 301, "b": 97, "c": 3, None: 20}
    weights = {"a": 5, "b": 3, "c": 1}
    docs = _documents(spark, sizes)
    rows = mixing.mixture(docs, weights, block_docs=4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in docs.collect())
    assert len({(r["slot"], r["place"]) for r in rows}) == len(rows)
    slots = dict(sorted((r["slot"], r["source"]) for r in rows))
    assert list(slots) == list(range(sum(-(-n // 4) for n in sizes.values())))
    seen = Counter()
    for slot in range(10):  # one frame; after it source c has run out
        seen[slots[slot]] += 1
        for s, part in {**weights, "": 1}.items():
            assert abs(seen[s] - part * (slot + 1) / 10) < 1
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in rows)


def test_default_weights_hold_for_many_sources_and_small_inputs(spark):
    parts = mixing.damped_parts({"big": 50_000} | {f"s{i}": 100 for i in range(1000)})
    assert abs(parts["big"] / sum(parts.values()) - 500**0.5 / (1000 + 500**0.5)) < 0.001
    sizes = {"a": 640, "b": 80, "c": 10}
    rows = mixing.mixture(_documents(spark, sizes)).collect()
    total = sum(n**0.5 for n in sizes.values())
    shares = {r["source"]: r["target_share"] for r in rows}
    assert all(abs(shares[s] - n**0.5 / total) < 0.005 for s, n in sizes.items())
    slots = dict(sorted((r["slot"], r["source"]) for r in rows))
    assert list(slots) == list(range(46))
    assert abs(sum(slots[k] == "b" for k in range(12)) - 12 * shares["b"]) < 1


def test_order_keeps_all_rows_and_columns(spark):
    docs = _documents(spark, {"big": 200, "small": 20})
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns
    rows = [tuple(r) for r in mixed.collect()]
    assert sorted(rows) == sorted(tuple(r) for r in docs.collect())
    assert "small" in {r[1] for r in rows[:80]}


def test_starts_no_further_python_processes_for_small_tables(spark, monkeypatch):
    docs, made = _documents(spark, {"a": 40, "b": 9}), []
    make = type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame",
                        lambda self, *args, **more: made.append(make(self, *args, **more)) or made[-1])
    assert mixing.mixture(docs).count() == 49
    assert made and all("ExistingRDD" not in df._jdf.queryExecution().executedPlan().toString() for df in made)


def test_empty_table(spark):
    docs = _documents(spark, {})
    assert mixing.mixture(docs).count() == 0 and mixing.in_mixed_order(docs).count() == 0
