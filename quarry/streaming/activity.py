"""Stretches of activity per key, kept up to date while rows arrive in any order.

A stretch is a run of rows of one key in which no two neighbours lie further apart than a gap: a user's
visit, or the days on which a weather station reported. Stretches can be joined up from parts, so each
batch only appends the stretches of its own rows, and readers join them with those of other batches.
A late row thus lengthens a stretch, joins two or makes a new one, however late it is, and nothing that
is stored has to change.

Every appended row names its batch. A batch that runs again after a failure appends equal rows, which
readers count once. Now and then the joined stretches are stored as a new version, and readers start
from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from quarry.sources import sinks
from quarry.streaming.jobs import start

EVENTS_SCHEMA = "user_id bigint, ts timestamp_ntz"
SESSION_GAP = "30 minutes"
SILENCE_DAYS = 7
#: Batches after which the joined stretches are stored anew.
MERGE_EVERY = 50


def stretches(rows: DataFrame, key: str, time: str, gap: str) -> DataFrame:
    """(key, start, end, n) of the rows' stretches, cut at midnight.

    Cutting by day lets the rows of a busy key be worked on in many tasks; ``joined`` puts the parts
    together. Rows without a key or time are left out. ``time`` has no time zone.
    """
    timed = rows.select(F.col(key), F.col(time).alias("at")).dropna()
    return (timed.groupBy(key, F.to_date("at").alias("day"), F.session_window("at", gap))
            .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("n"))
            .select(key, "start", "end", "n"))


def joined(parts: DataFrame, key: str, gap: str) -> DataFrame:
    """Join stretches that overlap or lie at most a gap apart."""
    order = Window.partitionBy(key).orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > reach + F.expr(f"INTERVAL {gap}"), F.lit(True)).cast("int")
    return (parts.withColumn("new", new).withColumn("number", F.sum("new").over(order))
            .groupBy(key, "number")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"))
            .drop("number"))


def _stored(spark: SparkSession, result: str, key: str, kind: str) -> DataFrame:
    """Stretches of the newest stored version and of all later batches."""
    schema = f"{key} {kind}, start timestamp_ntz, end timestamp_ntz, n bigint, batch_id bigint"
    try:
        parts = spark.read.schema(schema).parquet(f"{result}/batches")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    try:
        base = sinks.read_current(spark, f"{result}/joined")
    except AnalysisException:
        return parts.distinct()
    upto = base.agg(F.max("batch_id")).first()[0]
    return base.select(*parts.columns).unionByName(parts.where(F.col("batch_id") > F.lit(upto)).distinct())


def current_stretches(spark: SparkSession, result: str, key: str, kind: str, gap: str) -> DataFrame:
    """(key, start, end, n) of everything that has arrived."""
    return joined(_stored(spark, result, key, kind), key, gap)


def keep_stretches(rows: DataFrame, key: str, time: str, gap: str, result: str, checkpoint: str,
                   trigger: str = "available_now", merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Add the stretches of each arriving batch to the stored ones."""
    kind = rows.schema[key].dataType.simpleString()

    def add(batch: DataFrame, batch_id: int) -> None:
        (stretches(batch, key, time, gap).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(f"{result}/batches"))
        if batch_id % merge_every == merge_every - 1:
            spark = batch.sparkSession
            whole = current_stretches(spark, result, key, kind, gap)
            sinks.store_and_reload(spark, whole.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                                   f"{result}/joined")

    return start(rows.writeStream.foreachBatch(add), checkpoint, trigger)


def track_sessions(events: DataFrame, result: str, checkpoint: str, gap: str = SESSION_GAP,
                   trigger: str = "available_now", merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep every user's visits: events with at most ``gap`` between neighbours."""
    return keep_stretches(events, "user_id", "ts", gap, result, checkpoint, trigger, merge_every)


def current_sessions(spark: SparkSession, result: str, gap: str = SESSION_GAP) -> DataFrame:
    """(user_id, session_start, session_end, n_events) of all events so far."""
    return current_stretches(spark, result, "user_id", "bigint", gap).toDF(
        "user_id", "session_start", "session_end", "n_events")


def sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """The same for a table that is complete."""
    return joined(stretches(events, "user_id", "ts", gap), "user_id", gap).toDF(
        "user_id", "session_start", "session_end", "n_events")


def reading_day() -> Column:
    """The date of a reading (YYYYMMDD) as a time without zone, so that every day has 24 hours."""
    return F.to_date(F.col("obs_date").cast("string"), "yyyyMMdd").cast("timestamp_ntz")


def track_reporting(readings: DataFrame, result: str, checkpoint: str, max_gap: int = SILENCE_DAYS,
                    trigger: str = "available_now", merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the stretches of days on which each weather station reported."""
    days = readings.select("station_id", reading_day().alias("day"))
    return keep_stretches(days, "station_id", "day", f"{max_gap} days", result, checkpoint, trigger,
                          merge_every)


def current_silences(spark: SparkSession, result: str, max_gap: int = SILENCE_DAYS) -> DataFrame:
    """(station_id, last_date, resumed_date, days): stations that reported nothing for more than
    ``max_gap`` days.

    A silence that has not ended has no ``resumed_date`` and lasts to the latest date of any station.
    """
    active = current_stretches(spark, result, "station_id", "string", f"{max_gap} days")
    today = _stored(spark, result, "station_id", "string").agg(F.max("end").cast("date")).first()[0]
    order = Window.partitionBy("station_id").orderBy("start")
    return (active.select("station_id", F.col("end").cast("date").alias("last_date"),
                          F.lead("start").over(order).cast("date").alias("resumed_date"))
            .withColumn("days", F.datediff(F.coalesce("resumed_date", F.lit(today).cast("date")),
                                           "last_date"))
            .where(F.col("days") > max_gap))
