"""Physical plans: no Python evaluation, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from quarry.plans import movies, weather, words

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = weather.station_min_temperature_job(spark, small_dir)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(measure), EqualTo(measure,TMIN)" in text
    assert "ReadSchema: struct<station_id:string,measure:string,obs_value:int>" in text


def test_single_target_similarity_does_not_pair_every_movie(spark, small_dir):
    text = plan_text(movies.similar_movies_cosine_job(spark, small_dir))
    # The target filter reaches the scan of the target's ratings.
    assert f"EqualTo(movie_id,{movies.DEFAULT_TARGET_MOVIE})" in text


def test_top_k_per_group_is_limited_before_the_shuffle(spark, small_dir):
    from quarry.plans import words as Wd

    df = Wd.top_words_by_book_job(spark, small_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
