"""Reading text files as one row per line, in a chosen encoding.

Spark's text reader ignores an ``encoding`` option and hands over each line's raw bytes, so
decoding is done afterwards with column expressions: ISO-8859-1 maps every byte to one
character, and lenient UTF-8 replaces every byte outside a well-formed sequence with U+FFFD
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import latin1, utf8_lenient

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"


def read_raw_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per newline-terminated line, as raw bytes in column ``line_bytes``."""
    paths = [path] if isinstance(path, str) else list(path)
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("value").cast("binary").alias("line_bytes")))


def decode_lines(raw: DataFrame, encoding: str = UTF8, column: str = "line_bytes") -> DataFrame:
    """Decode a byte column into ``line``: ISO-8859-1 exactly, or UTF-8 with replacement."""
    enc = encoding.upper().replace("_", "-")
    if enc in ("ISO-8859-1", "LATIN1", "LATIN-1"):
        text = latin1(column)
    elif enc in ("UTF-8", "UTF8"):
        text = utf8_lenient(column)
    else:
        raise ValueError(f"unsupported encoding {encoding!r}")
    return raw.select(text.alias("line"))


def read_lines(spark: SparkSession, path: str | list[str], encoding: str = UTF8) -> DataFrame:
    """Text files as one row per line (empty lines included), decoded from ``encoding``."""
    return decode_lines(read_raw_lines(spark, path), encoding)
