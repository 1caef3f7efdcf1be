"""People jobs on hand-made rows, including repeated ids and impossible ages."""

from __future__ import annotations

from helpers import rows
from quarry.plans import people as P
from quarry.sources.sinks import read_current

SCHEMA = "id bigint, name string, age int, num_friends int"
# Made-up people for the test.
PEOPLE = [(0, "Ana", 13, 3), (1, "Bo", 13, 4), (2, "Cy", 19, 10), (3, "Di", 20, 1),
          (4, "Ed", 21, 0), (5, "Flo", 12, 7)]


def people(spark, extra=()):
    return spark.createDataFrame(PEOPLE + list(extra), SCHEMA)


def test_two_means(spark):
    trunc = dict(rows(P.friends_by_age_truncated(people(spark))))
    exact = dict(rows(P.friends_by_age(people(spark))))
    assert trunc[13] == 3 and exact[13] == 3.5


def test_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, "a", 30, 1), (2, "b", 30, 1), (3, "c", 30, 2),
                                (4, "d", 40, 1), (5, "e", 40, 2), (6, "f", 50, None)], SCHEMA)
    got = dict(rows(P.friends_by_age(df)))
    assert got == {30: 1.33, 40: 1.5, 50: None}


def test_means_sorted_highest_first_nulls_last(spark):
    df = spark.createDataFrame(PEOPLE + [(9, "z", None, 2), (10, "y", 77, None)], SCHEMA)
    order = [r[0] for r in rows(P.friends_by_age(df))]
    assert order == [19, 12, 13, None, 20, 21, 77]


def test_teenagers_inclusive_bounds(spark):
    got = sorted(r[0] for r in rows(P.teenagers_sql(spark, people(spark))))
    assert got == [0, 1, 2]


def test_under_age_is_strict(spark):
    got = sorted(r[0] for r in rows(P.people_under_age(people(spark))))
    assert got == ["Ana", "Bo", "Cy", "Di", "Flo"]


def test_count_by_age_adds_up(spark):
    df = people(spark, [(6, None, None, None)])
    got = dict(rows(P.people_count_by_age(df)))
    assert sum(got.values()) == 7 and got[None] == 1 and got[13] == 2


def test_age_shift_keeps_null(spark):
    df = people(spark, [(6, "Gus", None, 1)])
    got = dict(rows(P.people_age_shift(df)))
    assert got["Ana"] == 23 and got["Gus"] is None


def test_string_transforms(spark):
    df = spark.createDataFrame([(3, "café x", None, 109), (123456, None, None, None)], SCHEMA)
    got = rows(P.string_transforms(df).orderBy("id"))
    assert got == [(3, "CAFÉ X", "x éfac", "00003", "109.00"),
                   (123456, None, None, "123456", None)]


def test_ingest_people_merges_copies_and_sets_aside_bad_ages(spark, scratch_dir):
    df = spark.createDataFrame([(1, "  Ana ", 30, 5), (1, "  Ana ", 30, 5), (2, "   ", 150, 1),
                                (3, "Bo", None, 2), (4, "ÉVA", 0, None)], SCHEMA)
    target = f"{scratch_dir}/people"
    got = sorted(rows(P.ingest_people(spark, df, target)))
    assert got == [(1, "Ana", 30, 5), (2, None, None, 1), (3, "Bo", None, 2), (4, "ÉVA", None, None)]
    rejects = sorted(r[0:3] for r in rows(read_current(spark, f"{target}_rejects")))
    assert rejects == [(2, "   ", 150), (4, "ÉVA", 0)]
    # A rerun stores a new version, which replaces the previous one for readers.
    assert P.ingest_people(spark, df, target).count() == 4
    assert read_current(spark, target).count() == 4
