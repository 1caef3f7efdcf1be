"""Jobs over the people export: ``people(id, name, age, num_friends)``.

Rows with the same id are identical copies; names can carry stray spaces, ages can be NULL or
impossible (0, -1, 150, 999), and friend counts can be NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.functions.numeric import mean_rounded
from quarry.functions.recode import age_band
from quarry.functions.strings import fixed_decimals, reversed_text, upper, zero_padded
from quarry.operators.counting import value_counts
from quarry.operators.summaries import mean_by
from quarry.session import output_dir
from quarry.sources.sinks import store_and_reload

TEEN_LOW, TEEN_HIGH = 13, 19
UNDER_AGE_LIMIT = 21
AGE_SHIFT_YEARS = 10
PLAUSIBLE_AGE = (1, 120)

# Bounds are bound as named parameters, so the statement text never changes.
TEENAGERS_STATEMENT = (
    "SELECT id, name, age, num_friends FROM people WHERE age >= :low AND age <= :high"
)


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, tables.PEOPLE)


def friends_by_age_truncated(people: DataFrame) -> DataFrame:
    """floor(mean friends) per age, highest first."""
    return mean_by(people, "age", "num_friends", truncate=True)


def friends_by_age(people: DataFrame) -> DataFrame:
    """Mean friends per age rounded half away from zero to 2 places, highest first."""
    return mean_by(people, "age", "num_friends", digits=2)


def people_age_bands(people: DataFrame) -> DataFrame:
    """People and their mean number of friends per ten-year age band; copies count once."""
    return (people.dropDuplicates(["id"]).groupBy(age_band(F.col("age")).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("n_people"), F.sum("num_friends").alias("friends"),
                 F.count("num_friends").alias("known"))
            .select("age_band", "n_people", mean_rounded("friends", "known").alias("mean_friends")))


def teenagers_sql(spark: SparkSession, people: DataFrame, low: int = TEEN_LOW,
                  high: int = TEEN_HIGH) -> DataFrame:
    """People aged ``low``..``high`` inclusive, answered by SQL over a registered view."""
    people.createOrReplaceTempView("people")
    return spark.sql(TEENAGERS_STATEMENT, args={"low": low, "high": high})


def people_names(people: DataFrame) -> DataFrame:
    return people.select("name")


def people_under_age(people: DataFrame, limit: int = UNDER_AGE_LIMIT) -> DataFrame:
    """People strictly younger than ``limit``; NULL ages are left out."""
    return people.where(F.col("age") < limit).select("name", "age")


def people_count_by_age(people: DataFrame) -> DataFrame:
    return value_counts(people.select("age"), "age")


def people_age_shift(people: DataFrame, years: int = AGE_SHIFT_YEARS) -> DataFrame:
    return people.select("name", (F.col("age") + years).cast("int").alias("shifted_age"))


def string_transforms(people: DataFrame) -> DataFrame:
    """Upper-cased and reversed names, zero-padded ids and two-decimal friend counts."""
    return people.select(
        "id",
        upper("name").alias("name_upper"),
        reversed_text("name").alias("name_reversed"),
        zero_padded("id", 5).alias("id_padded"),
        fixed_decimals("num_friends", 2).alias("friends_fixed"),
    )


def clean_people(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejects): one row per id with a trimmed name and plausible age.

    Copies of an id are merged by an aggregate, which Spark combines map-side, so an id
    repeated a million times costs one row per task. Rejects hold the rows whose age was
    outside 1..120, with the original value.
    """
    low, high = PLAUSIBLE_AGE
    one = people.groupBy("id").agg(F.first("name").alias("name"), F.first("age").alias("age"),
                                   F.first("num_friends").alias("num_friends"))
    trimmed = F.regexp_replace("name", r"(?U)^\s+|\s+$", "")
    ok_age = F.col("age").between(low, high)
    clean = one.select(
        "id",
        F.when(trimmed != "", trimmed).alias("name"),
        F.when(ok_age, F.col("age")).alias("age"),
        "num_friends",
    )
    rejects = one.where(F.col("age").isNotNull() & ~ok_age).select(
        "id", "name", "age", "num_friends", F.lit("age outside 1..120").alias("reason"))
    return clean, rejects


def ingest_people(spark: SparkSession, people: DataFrame, target: str) -> DataFrame:
    """Store the cleaned people at ``target`` and their rejects beside it; rerun replaces."""
    clean, rejects = clean_people(people)
    store_and_reload(spark, rejects, f"{target}_rejects")
    return store_and_reload(spark, clean, target)


# ---------------------------------------------------------------- jobs over a data folder


def friends_by_age_truncated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends_by_age_truncated(_people(spark, data_dir))


def friends_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends_by_age(_people(spark, data_dir))


def people_age_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_age_bands(_people(spark, data_dir))


def teenagers_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return teenagers_sql(spark, _people(spark, data_dir))


def people_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_names(_people(spark, data_dir))


def people_under_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_under_age(_people(spark, data_dir))


def people_count_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_count_by_age(_people(spark, data_dir))


def people_age_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_age_shift(_people(spark, data_dir))


def string_transforms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return string_transforms(_people(spark, data_dir))


def ingest_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_people(spark, _people(spark, data_dir), f"{output_dir(spark)}/people_clean")


# ---------------------------------------------------------------- reference SQL (DuckDB)

FRIENDS_BY_AGE_TRUNCATED_SQL = """
SELECT age, CASE WHEN COUNT(num_friends) > 0
                 THEN CAST(SUM(num_friends) // COUNT(num_friends) AS BIGINT) END AS mean
FROM people GROUP BY age
"""

FRIENDS_BY_AGE_SQL = """
SELECT age, CASE WHEN COUNT(num_friends) > 0
                 THEN SIGN(SUM(num_friends)) * ((200 * ABS(SUM(num_friends)) + COUNT(num_friends))
                      // (2 * COUNT(num_friends))) / 100.0 END AS mean
FROM people GROUP BY age
"""

TEENAGERS_SQL_SQL = "SELECT id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19"

PEOPLE_NAMES_SQL = "SELECT name FROM people"

PEOPLE_UNDER_AGE_SQL = "SELECT name, age FROM people WHERE age < 21"

PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, COUNT(*) AS n FROM people GROUP BY age"

PEOPLE_AGE_SHIFT_SQL = "SELECT name, age + 10 AS shifted_age FROM people"

STRING_TRANSFORMS_SQL = """
SELECT id, UPPER(name) AS name_upper, REVERSE(name) AS name_reversed,
       PRINTF('%05d', id) AS id_padded,
       CASE WHEN num_friends IS NOT NULL THEN PRINTF('%.2f', CAST(num_friends AS DOUBLE)) END
           AS friends_fixed
FROM people
"""

INGEST_PEOPLE_SQL = """
WITH one AS (SELECT DISTINCT id, name, age, num_friends FROM people)
SELECT id, NULLIF(REGEXP_REPLACE(name, '^\\s+|\\s+$', '', 'g'), '') AS name,
       CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age, num_friends
FROM one
"""

READ_PEOPLE_CSV_SQL = "SELECT id, name, age, num_friends FROM people"

READ_PEOPLE_CSV_HEADER_SQL = """
SELECT CAST(id AS INTEGER) AS "ID", name, age, num_friends AS "numFriends" FROM people
"""
