"""Counting and ranking: value counts, popularity, top-k and top-k per group.

Counts are plain ``groupBy().count()`` aggregates, which Spark splits into a partial
aggregate before the shuffle and a final one after it, so a hot key costs one row per map
task rather than one per input row. Top-k uses ``orderBy().limit()``, which Spark runs as a
per-partition top-k followed by a merge, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def value_counts(df: DataFrame, key: str | Sequence[str], count_col: str = "n") -> DataFrame:
    """Rows per distinct key value; NULL is a group of its own."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; ``order`` must end in a unique key for a stable answer."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k in ``rank_col``.

    A ``row_number() <= k`` filter lets Spark insert a partial per-group limit before the
    shuffle, so each map task sends at most ``k`` rows per group: a group holding a third of
    the data is cut down where it lies instead of being gathered into one task first.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def popularity(ratings: DataFrame, item: str = "movie_id", count_col: str = "n",
               ascending: bool = False) -> DataFrame:
    """Rating rows per item, sorted by count (then item id ascending)."""
    counts = value_counts(ratings.select(item), item, count_col)
    first = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    return counts.orderBy(first, F.col(item).asc())


def with_names(df: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """Left-join a one-row-per-key lookup table, keeping every row of ``df``.

    Spark ships the lookup table to every task if it turns out small enough at run time.
    """
    return df.join(names, key, "left")
