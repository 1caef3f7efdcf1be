"""Jobs over movie ratings and the movie catalog.

``ratings(user_id, movie_id, rating, ts)`` holds one row per rating event: repeated rows,
re-ratings, unknown movie ids, NULL and out-of-range ratings are all present, and each job
states which of them it counts. ``movies(movie_id, title, release_date, genres)`` is the
catalog, where an id may appear twice with a corrected title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.functions.dates import utc_date
from quarry.operators import similarity as sim
from quarry.operators.counting import (popularity, top_k, value_counts, with_names)
from quarry.operators.summaries import first_minus_rest, reductions
from quarry.session import output_dir
from quarry.sources.delimited import read_delimited
from quarry.sources.sinks import store_and_reload, write_sorted_text

# Thresholds and sizes of the similarity reports.
COSINE_MIN_SCORE = 0.97
PEARSON_MIN_SCORE = 0.0
MIN_SUPPORT = 50
TOP_SIMILAR = 10
TOP_MOVIES = 20
TOP_RATED_MIN_COUNT = 100
DEFAULT_TARGET_MOVIE = 97
SORTED_PAIRS_SCHEMA = "movie1 bigint, movie2 bigint, score double, support bigint"


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, tables.RATINGS)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, tables.MOVIES)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is on the 1-5 scale."""
    return ratings.where(F.col("rating").between(1, 5))


# ---------------------------------------------------------------- counting and catalog


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per stored rating value (NULL its own group), ascending, NULL first."""
    return value_counts(ratings.select("rating"), "rating").orderBy(F.col("rating").asc_nulls_first())


def movie_popularity(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie id, least rated first, then by id."""
    return popularity(ratings, "movie_id", ascending=True)


def top_movies(ratings: DataFrame, k: int = TOP_MOVIES) -> DataFrame:
    """The ``k`` most rated movie ids, ties by id."""
    counts = value_counts(ratings.select("movie_id"), "movie_id")
    return top_k(counts, [F.col("n").desc(), F.col("movie_id").asc()], k)


def movie_dictionary(movies: DataFrame) -> DataFrame:
    """One title per movie id: the greatest in code-point order when an id has several."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def movie_popularity_named(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating count of every rated movie with its title (NULL when unknown), most rated first.

    Ratings are counted first; the titles are then looked up from the catalog, shipped to
    every task, so the rating rows are never shuffled for the lookup.
    """
    counts = value_counts(ratings.select("movie_id"), "movie_id")
    named = with_names(counts, movie_dictionary(movies), "movie_id")
    return named.select("movie_id", "title", "n").orderBy(F.col("n").desc(), F.col("movie_id"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, first and last rating time.

    Counted in two partial-aggregated steps, per (user, movie) and then per user, instead of a
    distinct aggregate that would copy every row once per distinct expression.
    """
    per_movie = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return per_movie.groupBy("user_id").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_movies"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))


def distinct_raters(ratings: DataFrame) -> DataFrame:
    """Per movie: rating rows and distinct users, via per-(movie, user) counts."""
    per_user = ratings.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_user.groupBy("movie_id").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_count: int = TOP_RATED_MIN_COUNT,
                     k: int = TOP_MOVIES) -> DataFrame:
    """Best mean-rated movies with at least ``min_count`` valid ratings, with titles."""
    stats = (valid_ratings(ratings).groupBy("movie_id")
             .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_count))
    best = top_k(stats, [F.col("mean_rating").desc(), F.col("n").desc(), F.col("movie_id")], k)
    named = with_names(best, movie_dictionary(movies), "movie_id")
    return (named.select("movie_id", "title", "mean_rating", "n")
            .orderBy(F.col("mean_rating").desc(), F.col("n").desc(), F.col("movie_id")))


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and rated movies per genre; a movie's genres are the union over its catalog rows.

    Ratings are first reduced to one count per movie, so the genre fan-out multiplies catalog
    rows, not rating rows.
    """
    genres = movies.select("movie_id", F.explode("genres").alias("genre")).distinct()
    counts = value_counts(ratings.select("movie_id"), "movie_id")
    joined = counts.join(genres, "movie_id")
    return (joined.groupBy("genre")
            .agg(F.sum("n").cast("bigint").alias("n_ratings"),
                 F.count(F.lit(1)).cast("bigint").alias("n_movies"))
            .orderBy(F.col("n_ratings").desc(), F.col("genre")))


def column_reductions(ratings: DataFrame) -> DataFrame:
    """Minimum, maximum, sum and product of each movie's valid ratings."""
    r = reductions(valid_ratings(ratings), "rating", by=["movie_id"])
    return r.select("movie_id", F.col("min_rating").cast("int"), F.col("max_rating").cast("int"),
                    "sum_rating", "product_rating")


def ordered_fold(ratings: DataFrame) -> DataFrame:
    """Per user, first valid rating minus every later one in (ts, movie_id, rating) order."""
    return first_minus_rest(valid_ratings(ratings), "user_id", ["ts", "movie_id", "rating"],
                            "rating").select("user_id", "fold_value", "n")


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Per UTC year of ``ts``: all rating rows, valid (1-5) rows, their mean, and active users
    and movies, oldest year first."""
    year = F.year(utc_date("ts")).alias("year")
    valid = F.when(F.col("rating").between(1, 5), F.col("rating"))
    per_user = ratings.groupBy(year, "user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(valid).alias("valid"),
        F.sum(valid).alias("total"))
    users = per_user.groupBy("year", "user_id").agg(F.sum("rows").alias("rows"),
                                                     F.sum("valid").alias("valid"),
                                                     F.sum("total").alias("total"))
    movies_ = per_user.groupBy("year", "movie_id").agg(F.lit(1).alias("one"))
    by_year = users.groupBy("year").agg(
        F.sum("rows").cast("bigint").alias("n_rows"), F.sum("valid").cast("bigint").alias("n_valid"),
        F.sum("total").cast("bigint").alias("total"), F.count(F.lit(1)).alias("n_users"))
    n_movies = movies_.groupBy("year").agg(F.count(F.lit(1)).alias("n_movies"))
    return (by_year.join(n_movies, "year")
            .select("year", "n_rows", "n_valid",
                    F.when(F.col("n_valid") > 0, F.col("total") / F.col("n_valid"))
                    .alias("mean_rating"), "n_users", "n_movies")
            .orderBy("year"))


def approx_distinct_raters(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per movie from a mergeable HyperLogLog sketch per movie.

    Each movie keeps a sketch of 2^lg_config_k registers however many ratings it has; sketches
    of disjoint parts of the data merge with ``hll_union_agg``.
    """
    return (ratings.groupBy("movie_id")
            .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
            .select("movie_id", F.hll_sketch_estimate("sketch").cast("bigint").alias("n_users_est")))


def clean_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejects): distinct valid rating rows, and invalid rows with a reason.

    A row is valid when its rating is 1 to 5 and user, movie and time are present. Exact
    repeats collapse through an aggregate, which Spark combines map-side, so a row copied many
    times costs one row per task; re-ratings at other times are different rows and stay.
    """
    cols = ["user_id", "movie_id", "rating", "ts"]
    present = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("ts").isNotNull()
    in_range = F.col("rating").between(1, 5)
    valid = present & F.coalesce(in_range, F.lit(False))
    clean = ratings.where(valid).select(*cols).distinct()
    reason = (F.when(~present, "missing key or time")
              .when(F.col("rating").isNull(), "missing rating")
              .otherwise("rating outside 1..5"))
    rejects = ratings.where(~valid).select(*cols, reason.alias("reason"))
    return clean, rejects


def ingest_ratings(spark: SparkSession, ratings: DataFrame, target: str) -> DataFrame:
    """Store clean ratings partitioned by the UTC year of ``ts``, and the rejects; rerun replaces."""
    clean, rejects = clean_ratings(ratings)
    store_and_reload(spark, rejects, f"{target}_rejects")
    with_year = clean.withColumn("year", F.year(utc_date("ts")))
    return store_and_reload(spark, with_year, target, partition_by=["year"]).select(*clean.columns)


# ---------------------------------------------------------------- similarity


def movie_cosine_pairs(ratings: DataFrame) -> DataFrame:
    """Cosine similarity and support for every co-rated movie pair (NULL ratings left out)."""
    return sim.cosine_pairs(ratings, nullable=False)


def movie_cosine_nullable(ratings: DataFrame) -> DataFrame:
    """Cosine similarity where an undefined score is NULL and support counts complete co-ratings."""
    return sim.cosine_pairs(ratings, nullable=True)


def movie_pearson_pairs(ratings: DataFrame) -> DataFrame:
    """Absolute Pearson similarity using only ratings above 3 on the lower-id side."""
    return sim.pearson_pairs(ratings, left_above=3)


def rating_similarity(ratings: DataFrame) -> DataFrame:
    """Cosine and Pearson similarity of every co-rated movie pair side by side.

    Ratings may be fractional, such as half stars: sums of them are exact.
    """
    return sim.cosine_and_pearson_pairs(ratings)


def similar_movies_cosine(ratings: DataFrame, movies: DataFrame, target: int,
                          min_score: float = COSINE_MIN_SCORE, min_support: int = MIN_SUPPORT,
                          k: int = TOP_SIMILAR) -> DataFrame:
    """The ``k`` movies most similar to ``target`` by cosine, above strict thresholds, titled.

    Only the co-ratings of pairs containing the target are built.
    """
    weighted = sim.collapse_copies(ratings.where(F.col("rating").isNotNull()))
    pairs = sim.cosine(sim.co_ratings_with(weighted, target))
    return sim.similar_to(pairs, target, min_score, min_support, k, movie_dictionary(movies))


def similar_movies_pearson(ratings: DataFrame, movies: DataFrame, target: int,
                           min_score: float = PEARSON_MIN_SCORE, min_support: int = MIN_SUPPORT,
                           k: int = TOP_SIMILAR) -> DataFrame:
    """The ``k`` movies most similar to ``target`` by absolute Pearson score, titled."""
    weighted = sim.collapse_copies(ratings.where(F.col("rating").isNotNull()))
    pairs = sim.abs_pearson(sim.co_ratings_with(weighted, target, left_filter_rating=3))
    return sim.similar_to(pairs, target, min_score, min_support, k, movie_dictionary(movies))


def similar_movies_all(ratings: DataFrame, min_score: float = COSINE_MIN_SCORE,
                       min_support: int = MIN_SUPPORT, k: int = TOP_SIMILAR) -> DataFrame:
    """For every movie, its ``k`` best cosine partners above the thresholds."""
    return sim.similar_for_all(
        sim.cosine_pairs(ratings, min_score=min_score, min_support=min_support),
        min_score, min_support, k)


def user_recommendations(ratings: DataFrame, min_score: float = COSINE_MIN_SCORE,
                         min_support: int = MIN_SUPPORT, k: int = TOP_SIMILAR) -> DataFrame:
    """Per user, the ``k`` unrated movies best supported by similar movies they rated."""
    return sim.recommend(
        ratings, sim.cosine_pairs(ratings, min_score=min_score, min_support=min_support),
        min_score, min_support, k)


def approx_movie_cosine_sampled(ratings: DataFrame, per_user: int = 64) -> DataFrame:
    """Approximate cosine scores from a bounded per-user sample of ratings."""
    return sim.sampled_cosine(ratings, per_user=per_user)


# ---------------------------------------------------------------- jobs over a data folder


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(_ratings(spark, data_dir))


def movie_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_popularity(_ratings(spark, data_dir))


def top_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_movies(_ratings(spark, data_dir))


def movie_popularity_named_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_popularity_named(_ratings(spark, data_dir), _movies(spark, data_dir))


def movie_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_dictionary(_movies(spark, data_dir))


def user_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity(_ratings(spark, data_dir))


def distinct_raters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_raters(_ratings(spark, data_dir))


def top_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies(_ratings(spark, data_dir), _movies(spark, data_dir))


def genre_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_popularity(_ratings(spark, data_dir), _movies(spark, data_dir))


def column_reductions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_reductions(_ratings(spark, data_dir))


def ordered_fold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered_fold(_ratings(spark, data_dir))


def ratings_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_by_year(_ratings(spark, data_dir))


def approx_distinct_raters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters(_ratings(spark, data_dir))


def ingest_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_ratings(spark, _ratings(spark, data_dir), f"{output_dir(spark)}/ratings_clean")


def movie_cosine_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_cosine_pairs(_ratings(spark, data_dir))


def movie_cosine_nullable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_cosine_nullable(_ratings(spark, data_dir))


def movie_pearson_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_pearson_pairs(_ratings(spark, data_dir))


def similar_movies_cosine_job(spark: SparkSession, data_dir: str,
                              target: int = DEFAULT_TARGET_MOVIE) -> DataFrame:
    return similar_movies_cosine(_ratings(spark, data_dir), _movies(spark, data_dir), target)


def similar_movies_pearson_job(spark: SparkSession, data_dir: str,
                               target: int = DEFAULT_TARGET_MOVIE) -> DataFrame:
    return similar_movies_pearson(_ratings(spark, data_dir), _movies(spark, data_dir), target)


def similar_movies_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores every movie's best partners as a table clustered by movie_id for lookups."""
    result = similar_movies_all(_ratings(spark, data_dir))
    path = f"{output_dir(spark)}/similar_movies_all"
    return store_and_reload(spark, result.repartitionByRange("movie_id").sortWithinPartitions(
        "movie_id", "rank_no"), path)


def user_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_recommendations(_ratings(spark, data_dir))


def approx_movie_cosine_sampled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_movie_cosine_sampled(_ratings(spark, data_dir))


def write_sorted_similarities_job(spark: SparkSession, data_dir: str,
                                  out: str | None = None) -> DataFrame:
    """Writes every cosine pair as a tab-separated line, sorted by (movie1, movie2) across
    part files, and returns the lines read back from the written folder.

    The range sort samples the pair scores from the finished aggregation's shuffle output, so
    the pairs are computed once; every written double has its shortest round-trip digits, so
    reading the text back gives the same values."""
    pairs = movie_cosine_pairs(_ratings(spark, data_dir))
    folder = write_sorted_text(pairs, out or f"{output_dir(spark)}/sorted_similarities",
                               ["movie1", "movie2"], ["movie1", "movie2", "score", "support"])
    return read_delimited(spark, folder, SORTED_PAIRS_SCHEMA, sep="\t")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states a job's result over the stored tables, registered as views under
# their own names; the tests compare the job with it.

RATING_HISTOGRAM_SQL = "SELECT rating, COUNT(*) AS n FROM ratings GROUP BY rating"

MOVIE_POPULARITY_SQL = "SELECT movie_id, COUNT(*) AS n FROM ratings GROUP BY movie_id"

TOP_MOVIES_SQL = """
SELECT movie_id, COUNT(*) AS n FROM ratings GROUP BY movie_id
ORDER BY n DESC, movie_id LIMIT 20
"""

MOVIE_DICTIONARY_SQL = "SELECT movie_id, MAX(title) AS title FROM movies GROUP BY movie_id"

MOVIE_POPULARITY_NAMED_SQL = """
WITH d AS (SELECT movie_id, MAX(title) AS title FROM movies GROUP BY movie_id),
     c AS (SELECT movie_id, COUNT(*) AS n FROM ratings GROUP BY movie_id)
SELECT c.movie_id, d.title, c.n FROM c LEFT JOIN d USING (movie_id)
"""

USER_ACTIVITY_SQL = """
SELECT user_id, COUNT(*) AS n_rows, COUNT(DISTINCT movie_id) AS n_movies,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM ratings GROUP BY user_id
"""

DISTINCT_RATERS_SQL = """
SELECT movie_id, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users
FROM ratings GROUP BY movie_id
"""

TOP_RATED_MOVIES_SQL = """
WITH s AS (SELECT movie_id, AVG(rating) AS mean_rating, COUNT(*) AS n FROM ratings
           WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id HAVING COUNT(*) >= 100),
     d AS (SELECT movie_id, MAX(title) AS title FROM movies GROUP BY movie_id),
     t AS (SELECT * FROM s ORDER BY mean_rating DESC, n DESC, movie_id LIMIT 20)
SELECT t.movie_id, d.title, t.mean_rating, t.n FROM t LEFT JOIN d USING (movie_id)
"""

GENRE_POPULARITY_SQL = """
WITH g AS (SELECT DISTINCT movie_id, UNNEST(genres) AS genre FROM movies)
SELECT genre, COUNT(*) AS n_ratings, COUNT(DISTINCT r.movie_id) AS n_movies
FROM ratings r JOIN g USING (movie_id) GROUP BY genre
"""

INGEST_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
WHERE rating BETWEEN 1 AND 5 AND user_id IS NOT NULL AND movie_id IS NOT NULL
  AND ts IS NOT NULL
"""

COLUMN_REDUCTIONS_SQL = """
SELECT movie_id, MIN(rating) AS min_rating, MAX(rating) AS max_rating,
       CAST(SUM(rating) AS BIGINT) AS sum_rating, PRODUCT(rating) AS product_rating
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id
"""

ORDERED_FOLD_SQL = """
SELECT user_id,
       CAST(2 * ARG_MIN(rating, (ts, movie_id, rating)) - SUM(rating) AS BIGINT) AS fold_value,
       COUNT(*) AS n
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id
"""

_CO_RATINGS = """
SELECT a.movie_id AS movie1, b.movie_id AS movie2,
       CAST(a.rating AS BIGINT) AS x, CAST(b.rating AS BIGINT) AS y
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
"""

MOVIE_COSINE_PAIRS_SQL = f"""
WITH p AS ({_CO_RATINGS} WHERE a.rating IS NOT NULL AND b.rating IS NOT NULL),
     s AS (SELECT movie1, movie2, CAST(SUM(x * y) AS DOUBLE) AS sxy,
                  SQRT(CAST(SUM(x * x) AS DOUBLE)) * SQRT(CAST(SUM(y * y) AS DOUBLE)) AS den,
                  COUNT(*) AS support
           FROM p GROUP BY movie1, movie2)
SELECT movie1, movie2, CASE WHEN den = 0 THEN 0.0 ELSE sxy / den END AS score, support FROM s
"""

MOVIE_COSINE_NULLABLE_SQL = f"""
WITH p AS ({_CO_RATINGS}),
     s AS (SELECT movie1, movie2,
                  CAST(SUM(CASE WHEN y IS NOT NULL THEN x * y END) AS DOUBLE) AS sxy,
                  SQRT(CAST(SUM(CASE WHEN y IS NOT NULL THEN x * x END) AS DOUBLE))
                  * SQRT(CAST(SUM(CASE WHEN x IS NOT NULL THEN y * y END) AS DOUBLE)) AS den,
                  COUNT(x * y) AS support
           FROM p GROUP BY movie1, movie2)
SELECT movie1, movie2, CASE WHEN den = 0 OR support = 0 THEN NULL ELSE sxy / den END AS score,
       support FROM s
"""

MOVIE_PEARSON_PAIRS_SQL = f"""
WITH p AS ({_CO_RATINGS} WHERE a.rating IS NOT NULL AND b.rating IS NOT NULL AND a.rating > 3),
     s AS (SELECT movie1, movie2, CAST(COUNT(*) AS HUGEINT) AS n, CAST(SUM(x) AS HUGEINT) AS sx,
                  CAST(SUM(y) AS HUGEINT) AS sy, CAST(SUM(x * y) AS HUGEINT) AS sxy,
                  CAST(SUM(x * x) AS HUGEINT) AS sxx, CAST(SUM(y * y) AS HUGEINT) AS syy
           FROM p GROUP BY movie1, movie2),
     v AS (SELECT movie1, movie2, n, CAST(ABS(n * sxy - sx * sy) AS DOUBLE) AS num,
                  SQRT(CAST(n * sxx - sx * sx AS DOUBLE)) * SQRT(CAST(n * syy - sy * sy AS DOUBLE)) AS den
           FROM s)
SELECT movie1, movie2, CASE WHEN den = 0 THEN NULL ELSE num / den END AS score,
       CAST(n AS BIGINT) AS support FROM v
"""

WRITE_SORTED_SIMILARITIES_SQL = MOVIE_COSINE_PAIRS_SQL

_PARTNERS = """
SELECT movie1 AS movie_id, movie2 AS partner_id, score, support FROM pairs
UNION ALL SELECT movie2, movie1, score, support FROM pairs
"""

SIMILAR_MOVIES_COSINE_SQL = f"""
WITH pairs AS ({MOVIE_COSINE_PAIRS_SQL}),
     q AS (SELECT * FROM ({_PARTNERS}) WHERE movie_id = {DEFAULT_TARGET_MOVIE}
           AND score > 0.97 AND support > 50
           ORDER BY score DESC, support DESC, partner_id LIMIT 10),
     d AS (SELECT movie_id, MAX(title) AS title FROM movies GROUP BY movie_id)
SELECT q.partner_id AS movie_id, d.title, q.score, q.support
FROM q LEFT JOIN d ON d.movie_id = q.partner_id
"""

SIMILAR_MOVIES_PEARSON_SQL = f"""
WITH pairs AS ({MOVIE_PEARSON_PAIRS_SQL}),
     q AS (SELECT * FROM ({_PARTNERS}) WHERE movie_id = {DEFAULT_TARGET_MOVIE}
           AND score > 0.0 AND support > 50
           ORDER BY score DESC, support DESC, partner_id LIMIT 10),
     d AS (SELECT movie_id, MAX(title) AS title FROM movies GROUP BY movie_id)
SELECT q.partner_id AS movie_id, d.title, q.score, q.support
FROM q LEFT JOIN d ON d.movie_id = q.partner_id
"""

SIMILAR_MOVIES_ALL_SQL = f"""
WITH pairs AS ({MOVIE_COSINE_PAIRS_SQL}),
     q AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id
                                        ORDER BY score DESC, support DESC, partner_id) AS rank_no
           FROM ({_PARTNERS}) WHERE score > 0.97 AND support > 50)
SELECT movie_id, CAST(rank_no AS INTEGER) AS rank_no, partner_id, score, support
FROM q WHERE rank_no <= 10
"""

USER_RECOMMENDATIONS_SQL = f"""
WITH pairs AS ({MOVIE_COSINE_PAIRS_SQL}),
     sims AS (SELECT movie_id AS rated, partner_id AS candidate, score AS sim
              FROM ({_PARTNERS}) WHERE score > 0.97 AND support > 50),
     cur AS (SELECT user_id, movie_id, ARG_MAX(rating, (ts, rating)) AS rating FROM ratings
             WHERE rating BETWEEN 1 AND 5 GROUP BY user_id, movie_id),
     seen AS (SELECT DISTINCT user_id, movie_id FROM ratings),
     agg AS (SELECT c.user_id, s.candidate AS movie_id, SUM(s.sim * c.rating) AS num,
                    SUM(s.sim) AS weight
             FROM cur c JOIN sims s ON s.rated = c.movie_id GROUP BY c.user_id, s.candidate),
     fresh AS (SELECT a.* FROM agg a ANTI JOIN seen USING (user_id, movie_id)),
     ranked AS (SELECT user_id, movie_id, num / weight AS pred, weight,
                       ROW_NUMBER() OVER (PARTITION BY user_id
                                          ORDER BY ROUND(num / weight, 9) DESC, ROUND(weight, 9) DESC,
                                                   movie_id) AS rank_no
                FROM fresh)
SELECT user_id, CAST(rank_no AS INTEGER) AS rank_no, movie_id, pred, weight
FROM ranked WHERE rank_no <= 10
"""

RATINGS_LATEST_MERGE_SQL = """
SELECT user_id, movie_id, ARG_MAX(rating, (ts, rating)) AS rating, MAX(ts) AS ts
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id, movie_id
"""

STREAM_RATING_HISTOGRAM_SQL = RATING_HISTOGRAM_SQL

STREAM_MOVIE_POPULARITY_DAILY_SQL = """
SELECT CAST(EPOCH_MS(ts * 1000) AS DATE) AS rating_day, movie_id, COUNT(*) AS n
FROM ratings GROUP BY rating_day, movie_id
"""

STREAM_RATINGS_DEDUP_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings"

READ_RATINGS_TSV_SQL = "SELECT user_id, movie_id, rating, ts FROM ratings"

READ_MOVIES_PIPE_LATIN1_SQL = "SELECT movie_id, title FROM movies"

RATINGS_BY_YEAR_SQL = """
SELECT YEAR(EPOCH_MS(ts * 1000)) AS year, COUNT(*) AS n_rows,
       COUNT(CASE WHEN rating BETWEEN 1 AND 5 THEN 1 END) AS n_valid,
       AVG(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating,
       COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT movie_id) AS n_movies
FROM ratings GROUP BY year
"""
