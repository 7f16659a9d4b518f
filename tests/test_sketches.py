"""Sketch-based queries against exact answers, within their stated error."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelstats import jobs
from reelstats.operators.sketches import frequent_items
from reelstats.plans.profile import approx_distinct_raters_per_movie
from reelstats.session import load


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_raters_within_five_percent(spark, data_root, folder):
    tables = str(data_root / folder)
    raters = defaultdict(set)
    for r in load(spark, tables, "ratings").select("MovieID", "UserID").collect():
        if r.MovieID is not None:
            raters[r.MovieID]
            if r.UserID is not None:
                raters[r.MovieID].add(r.UserID)
    result = {r.MovieID: r.approx_users for r in jobs.approx_distinct_raters_per_movie(spark, tables).collect()}
    assert set(result) == set(raters)
    for movie, users in raters.items():
        assert abs(result[movie] - len(users)) <= max(2, 0.05 * len(users))


def test_many_movies_are_spread_over_more_tasks(spark):
    ratings = spark.range(800).selectExpr("id % 400 AS MovieID", "id AS UserID")
    result = approx_distinct_raters_per_movie(ratings, sketches_per_task=10).withColumn("task", F.spark_partition_id()).collect()
    assert {r.MovieID: r.approx_users for r in result} == {movie: 2 for movie in range(400)}
    assert max(Counter(r.task for r in result).values()) <= 30


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_quantiles_within_rank_error(spark, data_root, folder):
    tables = str(data_root / folder)
    values = defaultdict(list)
    for r in load(spark, tables, "ratings").select("MovieID", "Rating").collect():
        if r.MovieID is not None and r.Rating is not None:
            values[r.MovieID].append(r.Rating)
    result = {r.MovieID: r for r in jobs.approx_rating_quantiles_per_movie(spark, tables).collect()}
    assert set(result) == set(values)
    for movie, vs in values.items():
        row = result[movie]
        n = len(vs)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in vs
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def test_approx_describe_quartiles(spark, data_root):
    tables = str(data_root / "sf0.01")
    exact = {r.column_name: r for r in jobs.describe_ratings(spark, tables).collect()}
    approx = {r.column_name: r for r in jobs.approx_describe_ratings(spark, tables).collect()}
    ratings = load(spark, tables, "ratings").collect()
    for column, row in approx.items():
        vs = [r[column] for r in ratings if r[column] is not None]
        assert (row.n, row.min, row.max) == (exact[column].n, exact[column].min, exact[column].max)
        assert row.mean == pytest.approx(exact[column].mean)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert sum(x < v for x in vs) <= (q + 0.01) * len(vs)
            assert sum(x <= v for x in vs) >= (q - 0.01) * len(vs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_most_rated_movies_within_bounds(spark, data_root, folder):
    tables = str(data_root / folder)
    counts = Counter(r.MovieID for r in load(spark, tables, "ratings").select("MovieID").collect() if r.MovieID is not None)
    total = sum(counts.values())
    result = jobs.approx_most_rated_movies(spark, tables).collect()
    assert len(result) <= 10 and len({r.MovieID for r in result}) == len(result)
    assert [r.n_est for r in result] == sorted((r.n_est for r in result), reverse=True)
    for r in result:
        assert abs(r.n_est - counts[r.MovieID]) <= 0.001 * total
    tenth = sorted(counts.values(), reverse=True)[9]
    reported = {r.MovieID for r in result}
    for movie, c in counts.items():
        if c > tenth + 0.002 * total:
            assert movie in reported


def test_frequent_items_on_skewed_partitions(spark):
    # One key holds a third of the rows; the rest is a long tail.
    rows = [(1,)] * 3000 + [(k,) for k in range(2, 6002)]
    df = spark.createDataFrame(rows, "k long").repartition(7)
    est = {r.k: r.n_est for r in frequent_items(df, "k", k=3, tracked=200).collect()}
    assert len(est) <= 3 and 3000 <= est[1] <= 3000 + len(rows) / 100
