"""Rating prediction and latent-factor similarity with MLlib.

The rating model is a baseline of biases: the global mean plus a damped bias per movie and
per user, each one grouped aggregate, with predictions clipped to the rating scale.
Optionally ALS factors are fitted to what the baseline leaves over; ALS trains on blocks of
users and items spread over the cluster, so the rating matrix is never gathered in one place.
On held-out later ratings the biases alone predict best, so factors are off by default.

Similar movies from factors avoid the all-pairs explosion with random-projection LSH: only
movies whose unit factor vectors fall into a common hash bucket are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.counting import top_k_per_group
from quarry.sources.sinks import new_version


@dataclass(frozen=True)
class RatingModelParams:
    rank: int = 12
    max_iter: int = 10
    reg: float = 0.08
    bias_damping: float = 5.0
    seed: int = 7
    residual_factors: bool = False
    low: float = 1.0
    high: float = 5.0


def fit_biases(train: DataFrame, damping: float) -> tuple[float, DataFrame, DataFrame]:
    """Global mean, per-movie and per-user biases, each shrunk toward 0 by ``damping``."""
    mu = train.agg(F.avg("rating")).collect()[0][0]
    movie_bias = (train.groupBy("movie_id")
                  .agg((F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + damping)).alias("b_movie")))
    user_bias = (train.join(movie_bias, "movie_id")
                 .groupBy("user_id")
                 .agg((F.sum(F.col("rating") - mu - F.col("b_movie"))
                       / (F.count(F.lit(1)) + damping)).alias("b_user")))
    return mu, movie_bias, user_bias


def _baseline(df: DataFrame, mu: float, movie_bias: DataFrame, user_bias: DataFrame) -> DataFrame:
    return (df.join(movie_bias, "movie_id", "left").join(user_bias, "user_id", "left")
            .withColumn("base", F.lit(mu) + F.coalesce("b_movie", F.lit(0.0))
                        + F.coalesce("b_user", F.lit(0.0))))


def _als(params: RatingModelParams, rating_col: str) -> ALS:
    return ALS(rank=params.rank, maxIter=params.max_iter, regParam=params.reg,
               userCol="user_id", itemCol="movie_id", ratingCol=rating_col,
               coldStartStrategy="drop", seed=params.seed)


def train_rating_model(spark: SparkSession, train: DataFrame, model_root: str,
                       params: RatingModelParams = RatingModelParams()) -> str:
    """Fit biases (and optional residual factors) on ``train`` and store them as a new model
    version under ``model_root``; returns the version's folder, which ``predict_ratings``
    loads."""
    model_dir = new_version(model_root)
    mu, movie_bias, user_bias = fit_biases(train, params.bias_damping)
    movie_bias.write.parquet(f"{model_dir}/movie_bias")
    user_bias.write.parquet(f"{model_dir}/user_bias")
    spark.createDataFrame([(float(mu),)], "mu double").write.parquet(f"{model_dir}/global_mean")
    movie_bias = spark.read.parquet(f"{model_dir}/movie_bias")
    user_bias = spark.read.parquet(f"{model_dir}/user_bias")
    spark.createDataFrame([(params.low, params.high, params.residual_factors)],
                          "low double, high double, factors boolean").write.parquet(
        f"{model_dir}/settings")
    if params.residual_factors:
        residual = _baseline(train, mu, movie_bias, user_bias).withColumn(
            "residual", F.col("rating") - F.col("base"))
        model = _als(params, "residual").fit(residual.select("user_id", "movie_id", "residual"))
        model.write().save(f"{model_dir}/factors")
    return model_dir


def predict_ratings(spark: SparkSession, model_dir: str, pairs: DataFrame) -> DataFrame:
    """Predicted ratings for (user_id, movie_id) pairs from a stored model: adds ``pred``."""
    mu = spark.read.parquet(f"{model_dir}/global_mean").collect()[0]["mu"]
    settings = spark.read.parquet(f"{model_dir}/settings").collect()[0]
    movie_bias = spark.read.parquet(f"{model_dir}/movie_bias")
    user_bias = spark.read.parquet(f"{model_dir}/user_bias")
    if settings["factors"]:
        scored = ALSModel.load(f"{model_dir}/factors").setColdStartStrategy("nan").transform(pairs)
        correction = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
    else:
        scored, correction = pairs, F.lit(0.0)
    with_base = _baseline(scored, mu, movie_bias, user_bias)
    raw = F.col("base") + correction
    pred = F.least(F.greatest(raw, F.lit(settings["low"])), F.lit(settings["high"]))
    return with_base.withColumn("pred", pred.cast("double")).drop(
        "prediction", "b_movie", "b_user", "base")


#: Movies of a bucket that are compared with all of the bucket at a time.
BUCKET_ROWS = 256


def numbered(values: DataFrame, column: str, parts: int = 64) -> DataFrame:
    """(column, number): every distinct value with a number from 0 up, without gaps.

    Values are counted in ``parts`` groups by hash and numbered within each, so no task sees all.
    """
    part = F.pmod(F.xxhash64(column), F.lit(parts))
    distinct = values.select(column).distinct().withColumn("part", part)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = distinct.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    return distinct.withColumn("within", within).join(starts, "part").select(
        column, (F.col("start") + F.col("within")).cast("int").alias("number"))


def item_factors(ratings: DataFrame, params: RatingModelParams = RatingModelParams()) -> DataFrame:
    """(movie_id, unit-length factor array) from ALS on the given ratings.

    ALS takes 32-bit ids, so users and movies of any id are numbered first.
    """
    users, movies = numbered(ratings, "user_id"), numbered(ratings, "movie_id")
    rows = (ratings.join(users.withColumnRenamed("number", "user_no"), "user_id")
            .join(movies.withColumnRenamed("number", "movie_no"), "movie_id")
            .select(F.col("user_no").alias("user_id"), F.col("movie_no").alias("movie_id"),
                    "rating"))
    factors = _als(params, "rating").fit(rows).itemFactors
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.transform("features", lambda x: x / norm)
    return factors.join(movies, factors["id"] == movies["number"]).select(
        "movie_id", unit.alias("vec"))


def _sides(bits: int, tables: int, rank: int, seed: int) -> Callable[[Column | str], Column]:
    """For each table, the side of ``bits`` random planes that a vector lies on, as a number."""
    planes = np.random.default_rng(seed).standard_normal((rank, tables * bits))

    @F.pandas_udf("array<bigint>")
    def sides(vectors: pd.Series) -> pd.Series:
        above = np.stack(vectors.to_numpy()) @ planes > 0
        numbers = above.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits))
        return pd.Series(list(numbers + (np.arange(tables) << bits)))

    return sides


def lsh_bits(n_items: int, per_bucket: int = 64) -> int:
    """Planes per table: one more whenever the catalog doubles, so buckets keep their size."""
    return max(1, (max(n_items, 1) // per_bucket).bit_length())


def _closest(ids: np.ndarray, vectors: np.ndarray, begin: int, k: int, min_cosine: float
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(movie, partner, cosine) of the ``k`` closest vectors to each from ``begin`` on; equal ones by
    id, which ``ids`` are sorted by."""
    mine = vectors[begin:begin + BUCKET_ROWS]
    cosines = np.zeros((len(mine), len(ids)))
    for x, y in zip(mine.T, vectors.T, strict=True):
        cosines += x[:, None] * y
    cosines[np.arange(len(mine)), begin + np.arange(len(mine))] = -np.inf
    order = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    score = np.take_along_axis(cosines, order, axis=1)
    row, place = np.nonzero(score >= min_cosine)
    return ids[begin + row], ids[order[row, place]], score[row, place]


def similar_by_factors(factors: DataFrame, k: int = 10, min_cosine: float = 0.5,
                       tables: int = 24, seed: int = 11) -> DataFrame:
    """Per movie, up to ``k`` partners with the highest factor cosine above ``min_cosine``.

    Movies are compared if they lie on the same side of all random planes of some table.
    """
    n, first = factors.count(), factors.first()
    if first is None:
        return factors.sparkSession.createDataFrame(
            [], "movie_id bigint, rank_no int, partner_id bigint, score double")
    sides = _sides(lsh_bits(n), tables, len(first["vec"]), seed)

    def best(table: pa.Table) -> pa.Table:
        table = table.sort_by("movie_id")
        ids = table["movie_id"].to_numpy()
        vectors = pc.list_flatten(table["vec"]).to_numpy().reshape(len(ids), -1)
        found = [_closest(ids, vectors, begin, k, min_cosine)
                 for begin in range(0, len(ids), BUCKET_ROWS)]
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)],
                        names=["movie_id", "partner_id", "score"])

    # The best of a bucket's own best are the best of all, so no other pairs leave it.
    close = (factors.select("movie_id", "vec", F.explode(sides("vec")).alias("bucket"))
             .groupBy("bucket").applyInArrow(best, "movie_id bigint, partner_id bigint, score double")
             .groupBy("movie_id", "partner_id").agg(F.max("score").alias("score")))
    ranked = top_k_per_group(close, ["movie_id"], [F.col("score").desc(), F.col("partner_id").asc()], k)
    return ranked.select("movie_id", F.col("rank_no").cast("int"), "partner_id", "score")
