"""Stored tables and text outputs.

Outputs are write-once: every run of a job writes a new version folder
``<table>/version=<time>_<random>`` and never removes or overwrites earlier output. The current
table is the newest complete version, so a rerun replaces the table as far as readers are
concerned, and a run that fails half way leaves the previous version in place. Callers get the
version they just wrote back as a DataFrame, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COL = "version"


def new_version(path: str) -> str:
    """A fresh version folder under ``path``; names sort in time order."""
    return f"{path.rstrip('/')}/{VERSION_COL}={int(time.time() * 1000):013d}_{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write ``df`` to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def store_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as a new version of the table at ``path``; return that version."""
    target = new_version(path)
    write_table(df, target, partition_by)
    (spark.createDataFrame([(target.rpartition("/")[2],)], "name string").coalesce(1)
     .write.mode("append").parquet(f"{path.rstrip('/')}/_complete"))
    return spark.read.parquet(target).select(*df.columns)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``, also if it has no rows."""
    path = path.rstrip("/")
    newest = spark.read.parquet(f"{path}/_complete").agg(F.max("name")).first()[0]
    return spark.read.parquet(f"{path}/{newest}")


def append_buckets(df: DataFrame, path: str, by: str, buckets: int) -> DataFrame:
    """Add rows to the table at ``path``, kept in ``buckets`` buckets by the column ``by``; return it all.

    Joins and groupings on ``by`` read the buckets as they are, without a shuffle. ``df`` should be
    partitioned alike (``repartition(buckets, by)``), so that every task writes one file. The folder
    has to be new to the session; the session's catalog lists the table by a name made from the path.
    """
    name = f"buckets_{hashlib.sha1(path.encode('utf-8')).hexdigest()}"
    (df.write.mode("append").format("parquet").option("path", path).bucketBy(buckets, by).sortBy(by)
     .saveAsTable(name))
    return df.sparkSession.table(name)


def write_sorted_text(df: DataFrame, path: str, order_by: Sequence[str],
                      columns: Sequence[str] | None = None, sep: str = "\t") -> str:
    """Write one line per row, fields joined by ``sep``, sorted by ``order_by`` across files.

    A global sort range-partitions the rows, and each partition becomes one part file whose
    name carries its index, so reading the files in name order gives the lines in key order.
    The files go to a new version folder under ``path``, whose location is returned.
    """
    cols = list(columns or df.columns)
    types = dict(df.dtypes)
    text = F.concat_ws(sep, *[plain_text(c, types[c]) for c in cols])
    target = new_version(path)
    (df.orderBy(*order_by).select(text.alias("value"))
     .write.mode("errorifexists").text(target))
    return target


def plain_text(column: str, dtype: str = "string") -> Column:
    """A value as text, NULL as an empty field.

    Doubles of magnitude below 10^8 are written in plain decimal notation (no exponent) with
    the digits of their shortest round-trip form; larger ones keep Spark's own rendering.
    """
    c = F.col(column)
    if dtype in ("double", "float"):
        plain = F.regexp_replace(c.cast("decimal(38,30)").cast("string"), r"(\.[0-9]*?)0+$", "$1")
        plain = F.regexp_replace(plain, r"\.$", ".0")
        text = F.when(F.abs(c) < 1e8, plain).otherwise(c.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))
