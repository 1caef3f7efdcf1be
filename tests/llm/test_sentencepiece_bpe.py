"""Encoding against the SentencePiece library, and exact round trips."""

import random

import pytest

from quarry.llm import sentencepiece_bpe as spb


@pytest.fixture(scope="module")
def model():
    return spb.read_model()


def _texts():
    rng = random.Random(5)
    parts = ["the", "ing", " ", "  ", "\n", "\t", "é", "日本", "🙂", "x", "0", "=", "<s>", "A",
             "</s>", "tion", " of", "\x00", " ", "ﬁ", "ß", "<0x41>", "\r\n"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    return [None, "", " ", "   ", " lead", "trail ", "a", "x" * 3000, "ab " * 4000, *made]


def test_ids_equal_the_library_and_texts_come_back(spark, model):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, token_ids int")
    tokens = spb.encode(docs, model)
    rows = tokens.collect()
    found = {r["doc_id"]: r["token_ids"] for r in rows}
    assert all(r["restored"] for r in rows)
    library = spb.vocabulary(model).processor
    assert found == {i: library.encode(t or "") for i, t in enumerate(texts)}
    back = {r["doc_id"]: r["decoded"] for r in spb.decode(tokens, model).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_a_longer_prefix_never_changes_what_a_word_becomes(model):
    vocab = spb.vocabulary(model)
    words = sorted({spb.MARK + w for w in ("a", "an", "and", "ands", "andy", "b", "bananas", "banana")})
    together = list(vocab.encode_sorted(words))
    assert together == [next(vocab.encode_sorted([w])) for w in words]
    assert [[vocab.pieces[i] for i in ids] for ids in together] == [vocab.merge(w) for w in words]


def test_empty_table_and_null_lists(spark, model):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert spb.encode(docs, model).count() == 0
    lists = spark.createDataFrame([(1, None), (2, [])], "doc_id bigint, token_ids array<int>")
    assert {r["decoded"] for r in spb.decode(lists, model).collect()} == {""}
