"""Loading the stored input tables by name.

Every job reads Parquet tables from a folder given as an argument, so column pruning and
filters reach the scan. Nothing here names a particular data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS = "ratings"
MOVIES = "movies"
RATERS = "raters"
PEOPLE = "people"
READINGS = "readings"
PURCHASES = "purchases"
BOOK_LINES = "book_lines"
GRAPH_LINES = "graph_lines"
HERO_NAMES = "hero_names"
EVENTS = "events"
EMBEDDINGS = "embeddings"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def content_key(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes whenever a file of the table is added, removed or written again."""
    files = load(spark, data_dir, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{found[0]}-{found[1]}"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))
