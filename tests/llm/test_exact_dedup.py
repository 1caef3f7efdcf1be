"""Exact de-duplication against plain Python grouping."""

import hashlib
from collections import defaultdict

from quarry.llm import exact_dedup


def _documents(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id bigint, text string")


def _expected(pairs):
    groups = defaultdict(list)
    for doc_id, text in pairs:
        groups[text or ""].append(doc_id)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def _result(df):
    return {r[0]: tuple(r[1:]) for r in df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()}


def test_groups_match_plain_python(spark):
    texts = [None, "", "a", "a ", "A", "é", "é", "line\n", "x" * 100_000, "x" * 100_000]
    pairs = [(i, texts[i % len(texts)]) for i in range(95)] + [(1000 + i, "hot") for i in range(60)]
    assert _result(exact_dedup.exact_duplicates(_documents(spark, pairs))) == _expected(pairs)


def test_small_buckets_split_and_change_nothing(spark):
    pairs = [(i, f"text {i // 2}") for i in range(600)]
    docs = _documents(spark, pairs)
    index = exact_dedup.build_index(docs, bucket_entries=20)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert len(sizes) > 10 and max(sizes) <= 20 and sum(sizes) == 300
    assert _result(exact_dedup.exact_duplicates(docs, bucket_entries=20)) == _expected(pairs)


def test_colliding_keys_are_chained(spark):
    entries = spark.createDataFrame([(5, 1), (5, 2), (-7, 3)], "key bigint, keep_id bigint")
    found = exact_dedup.directory(entries, bits=4, bucket_entries=1).collect()
    assert {r["leaf"]: r["depth"] for r in found} == {0: 4, 15: 1}


def test_drop_duplicates_keeps_columns_and_clashing_names(spark):
    docs = spark.createDataFrame(
        [(1, "a", "k1", 7), (2, "a", "k2", 8), (3, None, "k3", 9)],
        "doc_id bigint, text string, key string, bucket int")
    out = exact_dedup.drop_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted(tuple(r) for r in out.collect()) == [(2, "a", "k2", 8), (3, None, "k3", 9)]


def test_rows_loaded_twice_are_kept_once(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (None, "c"), (4, None)]
    docs = _documents(spark, rows + rows + [(4, "")])
    out = [(r["doc_id"], r["text"] or "") for r in exact_dedup.drop_duplicates(docs).collect()]
    assert sorted(out, key=lambda r: r[1]) == [(4, ""), (2, "a"), (3, "b"), (None, "c")]


def test_empty_table(spark):
    docs = _documents(spark, [])
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert exact_dedup.drop_duplicates(docs).count() == 0
