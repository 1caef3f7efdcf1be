"""Jobs over daily weather observations.

``readings(station_id, obs_date, measure, obs_value, m_flag, q_flag, s_flag, obs_time,
loaded_at)``; temperatures are in tenths of a degree Celsius and -9999 marks a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry import tables
from quarry.functions.numeric import mean_rounded, tenths_celsius_to_fahrenheit
from quarry.functions.strings import fixed_decimals
from quarry.functions.recode import MEASURE_LABELS, recode
from quarry.operators.counting import value_counts
from quarry.operators.summaries import extreme_by
from quarry.session import output_dir
from quarry.sources.sinks import store_and_reload

MISSING = -9999
TMIN, TMAX = "TMIN", "TMAX"
QUANTILE_ACCURACY = 10_000


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, tables.READINGS)


def has_value() -> Column:
    return F.col("obs_value").isNotNull() & (F.col("obs_value") != MISSING)


def station_extreme(readings: DataFrame, kind: str = "min") -> DataFrame:
    """Lowest TMIN (``kind="min"``) or highest TMAX reading per station, in °F, with a label.

    The measure must match exactly. The extreme is found in tenths first and converted once
    per station.
    """
    measure = TMIN if kind == "min" else TMAX
    valid = readings.where((F.col("measure") == measure) & has_value())
    per_station = extreme_by(valid, "station_id", "obs_value", kind, "tenths")
    temp = tenths_celsius_to_fahrenheit("tenths")
    return (per_station.select("station_id", temp.alias("temp_f"))
            .select("station_id", "temp_f", fixed_decimals("temp_f", 2, " F").alias("label"))
            .orderBy("station_id"))


def station_temperature_range(readings: DataFrame) -> DataFrame:
    """Lowest TMIN and highest TMAX per station in °F, and their spread, in one pass."""
    valid = readings.where(F.col("measure").isin(TMIN, TMAX) & has_value())
    per_station = valid.groupBy("station_id").agg(
        F.min(F.when(F.col("measure") == TMIN, F.col("obs_value"))).alias("lo"),
        F.max(F.when(F.col("measure") == TMAX, F.col("obs_value"))).alias("hi"))
    both = per_station.select(
        "station_id",
        tenths_celsius_to_fahrenheit("lo").alias("tmin_f"),
        tenths_celsius_to_fahrenheit("hi").alias("tmax_f"))
    return both.withColumn("range_f", F.col("tmax_f") - F.col("tmin_f"))


def station_climate_indices(readings: DataFrame) -> DataFrame:
    """Per station and year: summer, icing and frost days, tropical nights, and the longest
    summer and frost spells on consecutive dates.

    Days on which a condition holds are numbered per station and year; within a spell the date
    minus that number stays the same, so spells are groups and no row looks at another.
    """
    day = F.to_date(F.col("obs_date").cast("string"), "yyyyMMdd")
    days = (readings.where(F.col("measure").isin(TMIN, TMAX) & has_value())
            .groupBy("station_id", day.alias("day"))
            .agg(F.max(F.when(F.col("measure") == TMIN, F.col("obs_value"))).alias("lo"),
                 F.max(F.when(F.col("measure") == TMAX, F.col("obs_value"))).alias("hi"))
            .withColumn("year", F.year("day")))
    keys = ["station_id", "year"]

    def number(measure: str, condition: Column) -> Column:
        return F.when(F.count(measure) > 0, F.count_if(condition))

    summer, frost = F.col("hi") > 250, F.col("lo") < 0
    counts = days.groupBy(*keys).agg(
        number("hi", summer).alias("summer_days"), number("hi", F.col("hi") < 0).alias("icing_days"),
        number("lo", frost).alias("frost_days"),
        number("lo", F.col("lo") > 200).alias("tropical_nights"))
    marked = days.select(*keys, "day", F.explode(F.array_compact(F.array(
        F.when(summer, "summer"), F.when(frost, "frost")))).alias("kind"))
    nth = F.row_number().over(Window.partitionBy(*keys, "kind").orderBy("day"))
    spells = (marked.withColumn("spell", F.date_sub("day", nth)).groupBy(*keys, "kind", "spell")
              .agg(F.count(F.lit(1)).alias("n")).groupBy(*keys)
              .agg(F.max(F.when(F.col("kind") == "summer", F.col("n"))).alias("s"),
                   F.max(F.when(F.col("kind") == "frost", F.col("n"))).alias("f")))
    longest = lambda spell, of: F.when(F.col(of).isNotNull(), F.coalesce(spell, F.lit(0)))
    return counts.join(spells, keys, "left").select(
        *keys, "summer_days", "icing_days", "frost_days", "tropical_nights",
        longest("s", "summer_days").alias("longest_summer_spell"),
        longest("f", "frost_days").alias("longest_frost_spell"))


def recode_with_default(readings: DataFrame) -> DataFrame:
    """Rows per stored measure code with a readable label (``Unknown`` for other codes).

    Codes are counted first, so the label lookup runs once per distinct code.
    """
    counts = value_counts(readings.select("measure"), "measure")
    return counts.select("measure", recode("measure", MEASURE_LABELS).alias("label"), "n")


def normalized_measure() -> Column:
    return F.upper(F.regexp_replace("measure", r"(?U)^\s+|\s+$", ""))


def clean_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejects): one reading per station, date and normalised measure.

    Rows without a value (NULL or -9999) are rejected. Among repeats the row loaded last, then
    the greatest value, wins; the choice is a ``max`` over a struct, a partial aggregate.
    """
    norm = readings.withColumn("measure", normalized_measure())
    rejects = norm.where(~has_value() | F.col("obs_value").isNull()).withColumn(
        "reason", F.when(F.col("obs_value").isNull(), "missing value").otherwise("missing marker"))
    best = F.max(F.struct("loaded_at", "obs_value", "q_flag")).alias("b")
    clean = (norm.where(has_value())
             .groupBy("station_id", "obs_date", "measure").agg(best)
             .select("station_id",
                     F.to_date(F.col("obs_date").cast("string"), "yyyyMMdd").alias("obs_date"),
                     "measure",
                     F.col("b.obs_value").alias("obs_value"),
                     F.col("b.q_flag").alias("q_flag"),
                     F.col("b.loaded_at").alias("loaded_at")))
    return clean, rejects


def ingest_readings(spark: SparkSession, readings: DataFrame, target: str) -> DataFrame:
    """Store clean readings partitioned by year of ``obs_date``, and the rejects; rerun replaces."""
    clean, rejects = clean_readings(readings)
    store_and_reload(spark, rejects, f"{target}_rejects")
    with_year = clean.withColumn("year", F.year("obs_date"))
    stored = store_and_reload(spark, with_year, target, partition_by=["year"])
    return stored.select(*clean.columns)


def approx_temperature_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY
                                 ) -> DataFrame:
    """Per station, the exact count and approximate median and 90th percentile of valid TMAX.

    ``percentile_approx`` keeps a mergeable quantile summary per station whose rank error is
    at most n / accuracy, and always returns a member of the data.
    """
    valid = readings.where((F.col("measure") == TMAX) & has_value())
    q = F.percentile_approx("obs_value", [0.5, 0.9], accuracy)
    return (valid.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("station_id", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def station_monthly_means(readings: DataFrame) -> DataFrame:
    """Per station and calendar month, the mean valid TMIN and TMAX in °F (2 places) and counts.

    Means are taken over exact integer sums of tenths, then converted once per group:
    mean °F = (18 * sum + 3200 * n) / (100 * n), rounded half away from zero in integers.
    """
    valid = readings.where(F.col("measure").isin(TMIN, TMAX) & has_value())
    month = (F.col("obs_date") / 100).cast("int")

    def mean_f(kind: str) -> Column:
        v = F.when(F.col("measure") == kind, F.col("obs_value").cast("bigint"))
        n = F.count(v)
        # The mean in hundredths of a degree F is (18 * sum + 3200 * n) / n, rounded exactly.
        hundredths = mean_rounded(F.sum(v) * 18 + n * 3200, n, 0)
        return hundredths / 100.0

    return (valid.groupBy("station_id", month.alias("month"))
            .agg(mean_f(TMIN).alias("tmin_mean_f"), mean_f(TMAX).alias("tmax_mean_f"),
                 F.count(F.when(F.col("measure") == TMIN, 1)).alias("n_tmin"),
                 F.count(F.when(F.col("measure") == TMAX, 1)).alias("n_tmax")))


# ---------------------------------------------------------------- jobs over a data folder


def station_min_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_extreme(_readings(spark, data_dir), "min")


def station_max_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_extreme(_readings(spark, data_dir), "max")


def station_temperature_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temperature_range(_readings(spark, data_dir))


def station_climate_indices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_climate_indices(_readings(spark, data_dir))


def recode_with_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recode_with_default(_readings(spark, data_dir))


def ingest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_readings(spark, _readings(spark, data_dir),
                           f"{output_dir(spark)}/readings_clean")


def station_monthly_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_monthly_means(_readings(spark, data_dir))


def approx_temperature_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_temperature_quantiles(_readings(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID = "obs_value IS NOT NULL AND obs_value <> -9999"

STATION_MIN_TEMPERATURE_SQL = f"""
WITH s AS (SELECT station_id, (MIN(obs_value) * 18 + 3200) / 100.0 AS temp_f FROM readings
           WHERE measure = 'TMIN' AND {_VALID} GROUP BY station_id)
SELECT station_id, temp_f, PRINTF('%.2f F', temp_f) AS label FROM s
"""

STATION_MAX_TEMPERATURE_SQL = f"""
WITH s AS (SELECT station_id, (MAX(obs_value) * 18 + 3200) / 100.0 AS temp_f FROM readings
           WHERE measure = 'TMAX' AND {_VALID} GROUP BY station_id)
SELECT station_id, temp_f, PRINTF('%.2f F', temp_f) AS label FROM s
"""

STATION_TEMPERATURE_RANGE_SQL = f"""
WITH s AS (SELECT station_id,
                  MIN(CASE WHEN measure = 'TMIN' THEN obs_value END) AS lo,
                  MAX(CASE WHEN measure = 'TMAX' THEN obs_value END) AS hi
           FROM readings WHERE measure IN ('TMIN', 'TMAX') AND {_VALID} GROUP BY station_id)
SELECT station_id, (lo * 18 + 3200) / 100.0 AS tmin_f, (hi * 18 + 3200) / 100.0 AS tmax_f,
       (hi * 18 + 3200) / 100.0 - (lo * 18 + 3200) / 100.0 AS range_f
FROM s
"""

RECODE_WITH_DEFAULT_SQL = """
SELECT measure,
       CASE measure WHEN 'TMAX' THEN 'maximum temperature' WHEN 'TMIN' THEN 'minimum temperature'
                    WHEN 'PRCP' THEN 'precipitation' WHEN 'SNOW' THEN 'snowfall'
                    WHEN 'SNWD' THEN 'snow depth' ELSE 'Unknown' END AS label,
       COUNT(*) AS n
FROM readings GROUP BY measure
"""

INGEST_READINGS_SQL = f"""
WITH n AS (SELECT station_id, obs_date, UPPER(TRIM(measure)) AS measure, obs_value, q_flag,
                  loaded_at FROM readings WHERE {_VALID})
SELECT station_id, STRPTIME(CAST(obs_date AS VARCHAR), '%Y%m%d')::DATE AS obs_date, measure,
       ARG_MAX(obs_value, (loaded_at, obs_value)) AS obs_value,
       ARG_MAX(q_flag, (loaded_at, obs_value)) AS q_flag, MAX(loaded_at) AS loaded_at
FROM n GROUP BY station_id, obs_date, measure
"""

STREAM_STATION_DAILY_EXTREMES_SQL = f"""
SELECT station_id, STRPTIME(CAST(obs_date AS VARCHAR), '%Y%m%d')::DATE AS obs_date,
       MIN(CASE WHEN measure = 'TMIN' THEN obs_value END) AS tmin,
       MAX(CASE WHEN measure = 'TMAX' THEN obs_value END) AS tmax
FROM readings WHERE measure IN ('TMIN', 'TMAX') AND {_VALID}
GROUP BY station_id, obs_date
"""

PARSE_READING_FIELDS_SQL = "SELECT station_id, obs_date, measure, obs_value FROM readings"

READ_READINGS_CSV_SQL = PARSE_READING_FIELDS_SQL

STATION_MONTHLY_MEANS_SQL = f"""
WITH g AS (SELECT station_id, CAST(obs_date // 100 AS INTEGER) AS month,
                  SUM(CASE WHEN measure = 'TMIN' THEN obs_value END) AS s_min,
                  COUNT(CASE WHEN measure = 'TMIN' THEN 1 END) AS n_tmin,
                  SUM(CASE WHEN measure = 'TMAX' THEN obs_value END) AS s_max,
                  COUNT(CASE WHEN measure = 'TMAX' THEN 1 END) AS n_tmax
           FROM readings WHERE measure IN ('TMIN', 'TMAX') AND {_VALID}
           GROUP BY station_id, month),
     h AS (SELECT *, 18 * s_min + 3200 * n_tmin AS h_min, 18 * s_max + 3200 * n_tmax AS h_max
           FROM g)
SELECT station_id, month,
       CASE WHEN n_tmin > 0 THEN SIGN(h_min) * ((2 * ABS(h_min) + n_tmin) // (2 * n_tmin)) / 100.0
       END AS tmin_mean_f,
       CASE WHEN n_tmax > 0 THEN SIGN(h_max) * ((2 * ABS(h_max) + n_tmax) // (2 * n_tmax)) / 100.0
       END AS tmax_mean_f,
       n_tmin, n_tmax
FROM h
"""
