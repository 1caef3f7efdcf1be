"""Reductions, folds, list operations, formatting and recoding on small hand-made columns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from helpers import rows
from quarry.functions import arrays
from quarry.functions.recode import MEASURE_LABELS, recode
from quarry.functions.strings import zero_padded
from quarry.functions.text import last_number_after_space


def test_list_operations(spark):
    df = spark.createDataFrame([(list(range(1, 21)),), ([],)], "a array<bigint>")
    got = rows(df.select(arrays.multiples_of("a", 3), arrays.head("a"), arrays.total("a"),
                         F.size(arrays.tail("a"))))
    assert got[0] == ([3, 6, 9, 12, 15, 18], 1, 210, 19)
    assert got[1] == ([], None, 0, 0)


def test_number_formats_and_extraction(spark):
    df = spark.createDataFrame([(1, "a 1 b 42.")], "n bigint, s string")
    assert rows(df.select(zero_padded("n", 5), last_number_after_space("s"))) == [("00001", 42)]


def test_recode_falls_back(spark):
    df = spark.createDataFrame([("TMAX",), ("XYZ",), (None,)], "m string")
    got = [r[0] for r in rows(df.select(recode("m", MEASURE_LABELS)))]
    assert got == ["maximum temperature", "Unknown", "Unknown"]
