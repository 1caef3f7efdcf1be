"""Near duplicates against exact Jaccard similarities of all pairs."""

import random
import re

from quarry.llm import minhash_forest as forest

WORD = re.compile("[^\x20\x09-\x0d]+")


def _set(text):
    words = WORD.findall(text or "")
    if 0 < len(words) < 5:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def _expected(rows):
    """Class, group and links of every id, from all pairs of different shingle sets."""
    classes = {}
    for i, text in sorted(rows):
        classes.setdefault(_set(text), i)
    sets = {i: s for s, i in classes.items()}
    links = {i: {j for j in sets if i != j and sets[i] and sets[j]
                 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    group = {i: i for i in sets}
    for _ in sets:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in sets}
    return {i: (c := classes[_set(t)], group[c], len(links[c])) for i, t in rows}


def _rows(n=40, seed=2):
    """Texts made up for the test: each base text with edited, cut and identical copies."""
    rng, rows = random.Random(seed), []
    for base in range(n):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 8, 60, 200]))]
        for _ in range(rng.choice([1, 1, 4, 9])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(99)}"
            rows.append(rng.choice([" ", "  ", "\n"]).join(copy[:rng.choice([None, None, -3])]))
    rows += [None, "", "  ", "a b c d e", "a b c d e", "x " * 2000]
    rng.shuffle(rows)
    return list(enumerate(rows))


def _found(df):
    return {r["doc_id"]: (r["class_id"], r["group_id"], r["n_links"]) for r in df.collect()}


def test_groups_and_links_match_all_pairs(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert _found(forest.near_duplicates(docs)) == _expected(rows)


def test_components_cut_into_blocks_give_the_same_answer(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[:10 * (i % 30)], "new", *words[10 * (i % 30):]] + ["end"] * (i // 30)))
            for i in range(45)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = _found(forest.near_duplicates(docs, block_texts=7))
    assert found == _expected(rows) and max(v[2] for v in found.values()) > 20


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame(
        [(3, text, 1), (2, text + " x", 2), (7, "other words here", 3), (9, None, 4)],
        "doc_id bigint, text string, group_id int")
    kept = forest.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 7, 9}


def test_documents_without_an_id_are_compared_as_well(spark):
    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 100))
    docs = spark.createDataFrame(
        [(5, text(0)), (None, text(0) + " x"), (None, text(500)), (None, text(900)),
         (None, text(900) + " x")], "doc_id bigint, text string")
    kept = [(r["doc_id"], r["text"].split()[0]) for r in forest.keep_one_per_group(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(5, "w0"), (None, "w500"), (None, "w900")]


def test_prefix_is_shortened_until_the_recall_is_reached():
    length = forest.prefix_length()
    recall = lambda n: 1 - (1 - forest.SIMILARITY**n)**forest.TREES
    assert recall(length) >= forest.RECALL > recall(length + 1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert forest.near_duplicates(docs).count() == 0
