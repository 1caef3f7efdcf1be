"""Readers and writers: round trips through files written by the test."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import rows
from quarry.sources.graph import parse_quoted_names
from quarry.sources.lines import read_lines
from quarry.sources.sinks import write_sorted_text

# Made-up name lines in ISO-8859-1, one of them junk.
LATIN1_LINES = [b'1 "CAF\xc9 KID"', b'2 "A, B"', b"junk", b"", b'0']


def write(path, lines, newline=b"\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(b"".join(line + newline for line in lines))


def test_read_lines_latin1_and_utf8(spark, scratch_dir):
    write(f"{scratch_dir}/in/a.txt", LATIN1_LINES + [b"\xc3\x96K"])
    latin = sorted(r[0] for r in rows(read_lines(spark, f"{scratch_dir}/in", "ISO-8859-1")))
    assert latin == sorted(b.decode("latin-1") for b in LATIN1_LINES + [b"\xc3\x96K"])
    utf8 = sorted(r[0] for r in rows(read_lines(spark, f"{scratch_dir}/in", "UTF-8")))
    assert "ÖK" in utf8 and '1 "CAF� KID"' in utf8 and "" in utf8


def test_quoted_name_parser(spark):
    lines = spark.createDataFrame([(b.decode("latin-1"),) for b in LATIN1_LINES] +
                                  [(' 9 "X"Y"',), ('10 "unterminated',), ('x "no id"',)],
                                  "line string")
    got = sorted(rows(parse_quoted_names(lines)))
    assert got == [(1, "CAFÉ KID"), (2, "A, B"), (9, "X"), (10, "unterminated")]


def test_sorted_text_output_is_in_key_order(spark, scratch_dir):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("a"), (F.col("id") * 7 % 101).alias("b"),
                                    (F.col("id") / 3.0).alias("score")).repartition(7)
    folder = write_sorted_text(df, f"{scratch_dir}/out", ["a", "b"])
    lines = []
    for f in sorted(glob.glob(f"{folder}/part-*")):
        lines += open(f, encoding="utf-8").read().splitlines()
    keys = [tuple(int(x) for x in line.split("\t")[:2]) for line in lines]
    assert len(lines) == 500 and keys == sorted(keys)
    assert all("E" not in line for line in lines)


def test_stored_tables_are_versioned_and_never_overwritten(spark, scratch_dir):
    from quarry.sources.sinks import read_current, store_and_reload

    target = f"{scratch_dir}/table"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    assert rows(store_and_reload(spark, first, target).orderBy("k")) == [(1, "a"), (2, "b")]
    assert rows(store_and_reload(spark, second, target)) == [(3, "c")]
    assert rows(read_current(spark, target)) == [(3, "c")]
    # The first version is still there, untouched.
    versions = sorted(os.listdir(target))
    assert len([v for v in versions if v.startswith("version=")]) == 2
