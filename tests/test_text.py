"""Tokenisers, decoders and pattern extraction against brute-force Python versions."""

from __future__ import annotations

import codecs
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.text import (latin1, last_number_after_space, normalized_words, raw_words,
                                   tokens, utf8_lenient)

codecs.register_error("one_per_byte", lambda e: ("�" * (e.end - e.start), e.end))


def java_split(text: str, pattern: str) -> list[str]:
    """java.lang.String.split: trailing empty tokens removed, leading ones kept."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def col_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, line string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


LINES = ['"Hi" there, hi.', "", "Don't stop café", "...", "  lead", "a  b  ", "tab\there",
         "ÀÉ x", "x_1 y2 ", "   ", "only"]


def test_normalized_words_follow_java_split(spark):
    got = col_values(spark, LINES, normalized_words("line"))
    want = [[w.lower() for w in java_split(s, r"[^A-Za-z0-9_]+")] for s in LINES]
    assert got == want


def test_normalized_words_examples(spark):
    got = col_values(spark, ['"Hi" there, hi.', "", "Don't stop café", "..."],
                     normalized_words("line"))
    assert got == [["", "hi", "there", "hi"], [""], ["don", "t", "stop", "caf"], []]


def test_raw_words_follow_java_split(spark):
    got = col_values(spark, LINES, raw_words("line"))
    assert got == [java_split(s, " ") for s in LINES]


def test_tokens_ignore_extra_white_space(spark):
    got = col_values(spark, ["1 2 3 ", "4  5", "7", " 8 9"], tokens("line"))
    assert got == [["1", "2", "3"], ["4", "5"], ["7"], ["8", "9"]]


def test_last_number_after_space(spark):
    lines = ["a 1 b 42.", "no digits", " 12b", "x\t7", "x 99999999999999999999", "7 at start",
             "end 3"]
    got = col_values(spark, lines, last_number_after_space("line"))
    assert got == [42, None, 12, None, None, None, 3]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_utf8_lenient_replaces_each_bad_byte(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    got = [r[0] for r in df.orderBy("i").select(utf8_lenient("b")).collect()]
    assert got == [b.decode("utf-8", "one_per_byte") for b in blobs]


def test_utf8_lenient_examples(spark):
    # Byte strings made up for the test; the first and third are deliberately malformed UTF-8.
    blobs = [b"\xd6A", b"\xc3\x96", b"\xe2\x82A", b"plain"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    got = [r[0] for r in df.orderBy("i").select(utf8_lenient("b")).collect()]
    assert got == ["�A", "Ö", "��A", "plain"]


def test_latin1_maps_bytes_to_code_points(spark):
    df = spark.createDataFrame([(bytes(range(256)),)], "b binary")
    assert df.select(latin1("b")).first()[0] == bytes(range(256)).decode("latin-1")
