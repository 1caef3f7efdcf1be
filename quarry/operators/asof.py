"""As-of join: for every row, the newest version of something that was valid at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of one key are matched in periods of this many seconds, about a month.
PERIOD = 30 * 86_400


def as_of(rows: DataFrame, versions: DataFrame, key: str, row_time: str, version_time: str,
          values: Sequence[str], period: int = PERIOD) -> DataFrame:
    """All ``rows`` with a struct ``version``: the ``values`` and time of the newest of the key's
    ``versions`` at or before the row's time, or NULL if there was none yet.

    Both sides are merged in time order, so no row is compared with versions that are not its own.
    Each period of a key starts from the version it inherits, which takes one row per key and period
    to find; the rows of a busy key are thereby matched in many tasks. Versions with the same key and
    time must be copies of each other.
    """
    span = lambda c: F.floor(F.col(c) / F.lit(period)).cast("bigint")
    stamped = versions.select(
        F.col(key).alias("k"), F.col(version_time).alias("at"),
        F.struct(*values, F.col(version_time).alias("since")).alias("version")).dropna(subset=["k", "at"])
    stamped = stamped.dropDuplicates(["k", "at"])
    opened = (rows.select(F.col(key).alias("k"), span(row_time).alias("period")).distinct()
              .withColumn("at", F.col("period") * period))
    past = lambda *keys: Window.partitionBy(*keys).orderBy("at", "turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inherited = (stamped.withColumn("turn", F.lit(0)).unionByName(
        opened.withColumn("turn", F.lit(1)), allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(past("k")))
        .where("turn = 1 AND version IS NOT NULL"))
    later = stamped.withColumns({"turn": F.lit(2), "period": span("at")})
    timed = rows.select(F.col(key).alias("k"), F.col(row_time).alias("at"), span(row_time).alias("period"),
                        F.lit(3).alias("turn"), F.struct(*rows.columns).alias("row"))
    merged = inherited.unionByName(later).unionByName(timed, allowMissingColumns=True)
    return (merged.withColumn("version", F.last("version", ignorenulls=True).over(past("k", "period")))
            .where("turn = 3").select("row.*", "version"))
