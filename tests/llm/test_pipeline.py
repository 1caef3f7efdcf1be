"""The corpus pipeline end to end on documents made up for the test."""

import corpus_pipeline


def test_stages_take_effect_and_clean_documents_stay(spark, scratch_dir):
    text = lambda seed: " ".join(f"w{seed * 1000 + i * i % 997}" for i in range(120))
    rows = [(i, text(i), "en", f"s{i % 3}", 0) for i in range(30)]
    rows += [(100, text(4), "en", "s1", 0), (101, text(5) + " more", "en", "s1", 0),
             (102, "too short", "en", "s0", 0), (103, "again and " * 90, "en", "s2", 0),
             (104, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, "
                                "n_chars bigint").write.parquet(f"{scratch_dir}/documents.parquet")
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(out) == [*(i for i in range(30) if i != 4), 100]
    assert all(r["restored"] and len(r["token_ids"]) > 120 for r in out.values())


def test_the_mixture_can_be_restored_from_the_result(spark, scratch_dir):
    text = lambda seed: " ".join(f"w{seed * 1000 + i * i % 997}" for i in range(120))
    rows = [(i if i % 10 else None, text(i), "en", "big" if i % 4 else "small", 0) for i in range(80)]
    spark.createDataFrame(rows + rows[:5], "doc_id bigint, text string, lang string, source string, "
                                           "n_chars bigint").write.parquet(f"{scratch_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch_dir).orderBy("slot", "place").collect()
    assert len(out) == len({(r["slot"], r["place"]) for r in out}) == 80
    assert sum(r["doc_id"] is None for r in out) == 8
    slots = dict(sorted((r["slot"], r["source"]) for r in out))
    assert list(slots) == list(range(6)) and "small" in [slots[k] for k in range(3)]


def test_clashing_columns_and_an_empty_table(spark, scratch_dir):
    names = ["doc_id", "text", "lang", "source", "n_chars", "slot", "place", "_row", "_id", "_text_sha256"]
    text = lambda seed: " ".join(f"w{seed * 1000 + i * i % 997}" for i in range(120))
    docs = spark.createDataFrame([(i, text(i), "en", "s", 0, -1, -1, f"r{i}", "x", "y") for i in range(20)], names)
    docs.write.parquet(f"{scratch_dir}/a/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch_dir}/b/documents.parquet")
    out = corpus_pipeline.run(spark, f"{scratch_dir}/a").collect()
    assert len(out) == 20 and {r["slot"] for r in out} == {0, 1}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert {r["doc_id"]: r["_row"] for r in kept.collect()} == {i: f"r{i}" for i in range(20)}
        assert set(kept.columns) == set(names)
    assert corpus_pipeline.run(spark, f"{scratch_dir}/b").count() == 0
