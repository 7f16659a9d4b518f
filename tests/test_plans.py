"""Physical plan shapes that the jobs rely on to scale."""

from __future__ import annotations

from reelstats import jobs
from reelstats.plans import movies as movie_plans
from reelstats.session import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_top_three_limits_groups_before_the_shuffle(spark, sf_dir):
    top = movie_plans.top_ratings_per_user(load(spark, sf_dir, "ratings"), 3)
    plan = _plan(top)
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_top_k_avoids_a_full_sort(spark, sf_dir):
    plan = _plan(jobs.most_favoured_titles(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan


def test_statistics_scan_reads_two_rating_columns_and_aggregates_partially(spark, sf_dir):
    stats = movie_plans.movie_statistics(load(spark, sf_dir, "movies"), load(spark, sf_dir, "ratings"))
    plan = _plan(stats)
    formatted = spark._jvm.PythonSQLUtils.explainString(stats._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<MovieID:bigint,Rating:int>" in formatted
    assert "partial_count" in plan or "partial_sum" in plan
    assert "IsNotNull(MovieID)" in plan


def test_batch_jobs_stay_on_the_jvm(spark, sf_dir):
    for job in (
        jobs.movie_statistics,
        jobs.user_top_movies,
        jobs.describe_ratings,
        jobs.validate_ratings,
        jobs.user_genre_preferences,
        jobs.feed_latency_report,
    ):
        plan = _plan(job(spark, sf_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_no_join_is_hinted_to_broadcast_a_growing_table(spark, sf_dir):
    for job in (jobs.movie_statistics, jobs.user_top_movies, jobs.movie_popularity, jobs.validate_ratings):
        assert "broadcast" not in _optimized(job(spark, sf_dir)).lower().replace("broadcastexchange", ""), job.__name__


def test_no_query_plans_a_cartesian_product(spark, sf_dir):
    for job in (
        jobs.movie_statistics,
        jobs.user_top_movies,
        jobs.user_activity_summary,
        jobs.movie_popularity,
        jobs.genre_top_movies,
        jobs.user_genre_preferences,
        jobs.validate_ratings,
        jobs.rating_outliers,
        jobs.movie_recommendations,
        jobs.duplicate_rating_report,
    ):
        plan = _plan(job(spark, sf_dir))
        assert "CartesianProduct" not in plan, job.__name__


def test_per_user_numbering_splits_a_user_over_partitions(spark, sf_dir):
    plan = _optimized(jobs.rank_user_ratings(spark, sf_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # A window covers a user's rows in one range partition, or one row per user and partition.
    assert windows and all("_range_part" in line for line in windows)
    assert "MapInPandas" not in plan


def test_candidates_and_ratings_per_pair_keep_their_number_of_tasks(spark, sf_dir):
    # Without a given number, adaptive execution puts small rows together, however many come of them later.
    for job in (jobs.movie_recommendations, jobs.user_genre_preferences):
        assert "REPARTITION_BY_NUM" in _plan(job(spark, sf_dir)), job.__name__
