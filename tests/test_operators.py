"""Operators on small hand-built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from reelstats.functions import epoch_to_date, epoch_to_timestamp, extract_year
from reelstats.operators.aggregates import group_mean, rating_summary, row_counts, value_counts
from reelstats.operators.profiling import describe_numeric, histogram, null_counts, outliers, with_zscores
from reelstats.operators.ranking import top_k, top_n_per_group
from reelstats.plans.movies import movie_statistics, rating_by_release_year, user_top_movies
from reelstats.plans.reports import _valid_rating


def test_rating_summary_of_half_stars_ties_and_missing_scores(spark):
    rows = [(7, 0.5), (7, 0.5), (7, None), (8, None), (9, 1.5), (9, 4.0), (9, 4.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "MovieID long, Rating double")
    got = {tuple(r) for r in rating_summary(df).collect()}
    assert {r for r in got if r[0] in (7, 9)} == {(7, 0.5, 0.5, 0.5), (9, 4.0, 1.5, 3.17)}


def test_top_rows_of_short_and_tied_groups(spark):
    rows = [(5, 31, 2.0), (5, 30, 2.0), (5, 32, None), (5, 33, 1.0), (6, 40, None), (None, 50, 3.5)]
    df = spark.createDataFrame(rows, "UserID long, MovieID long, Rating double")
    top = top_n_per_group(df, ["UserID"], [F.col("Rating").desc_nulls_last(), F.col("MovieID")], 2)
    assert {(r.UserID, r.MovieID) for r in top.collect()} == {(5, 30), (5, 31), (6, 40), (None, 50)}


def test_rounding_is_half_away_from_zero(spark):
    rows = [(1, 1)] * 39 + [(1, 2)] + [(2, 3)] * 7 + [(2, 4)] + [(3, -1), (3, -2), (3, -2), (3, -2), (3, -1), (3, -2), (3, -2), (3, -1)]
    df = spark.createDataFrame(rows, "MovieID int, Rating int")
    means = {r.MovieID: r.avg_rating for r in rating_summary(df).collect()}
    # 41/40 = 1.025, 25/8 = 3.125, -13/8 = -1.625
    assert means == {1: 1.03, 2: 3.13, 3: -1.63}


def test_summary_keeps_null_groups_and_all_null_ratings(spark):
    df = spark.createDataFrame([(None, 3), (None, 5), (7, None)], "MovieID int, Rating int")
    rows = {r.MovieID: tuple(r)[1:] for r in rating_summary(df).collect()}
    assert rows == {None: (5, 3, 4.0), 7: (None, None, None)}


def test_ties_are_broken_by_movie_id_under_any_partitioning(spark):
    movies = spark.createDataFrame([(m, f"M{m}", "g") for m in range(1, 5)], "MovieId int, Title string, Genres string")
    ratings = spark.createDataFrame([(9, m, 5) for m in (4, 3, 2, 1)], "UserID int, MovieID int, Rating int")
    for parts in (1, 3, 4):
        top = user_top_movies(movies, ratings.repartition(parts))
        assert sorted(r.Title for r in top.collect()) == ["M1", "M2", "M3"]


def test_top_n_keeps_an_input_rank_column(spark):
    df = spark.createDataFrame([(1, 10, 5, 99), (1, 11, None, 98)], "UserID int, MovieID int, Rating int, rank int")
    top = top_n_per_group(df, ["UserID"], [F.col("Rating").desc_nulls_last()], 3)
    assert sorted(tuple(r) for r in top.collect()) == [(1, 10, 5, 99), (1, 11, None, 98)]


def test_epoch_conversions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(972797400,), (972801000,), (-1,), (0,), (86399,), (86400,)], "e long")
        rows = df.select(F.unix_seconds(epoch_to_timestamp("e")).alias("s"), epoch_to_date("e").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.s for r in rows] == [972797400, 972801000, -1, 0, 86399, 86400]
    assert [r.d for r in rows][2:] == [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2)]


def test_extract_year(spark):
    titles = ["A (1995)", "B", "C (1995) ", "D (1984) (1956)", "E (95)", None, "F (2001)\r"]
    df = spark.createDataFrame([(t,) for t in titles], "Title string")
    assert [r.y for r in df.select(extract_year("Title").alias("y")).collect()] == [1995, None, None, 1956, None, None, None]


def test_mean_of_means_counts_each_movie_once(spark):
    movies = spark.createDataFrame([(1, "X (2000)", "g"), (2, "Y (2000)", "g")], "MovieId int, Title string, Genres string")
    ratings = spark.createDataFrame([(1, 1, 5), (1, 2, 1), (2, 2, 1), (3, 2, 1)], "UserID int, MovieID int, Rating int")
    stats = movie_statistics(movies, ratings)
    assert [tuple(r) for r in rating_by_release_year(stats).collect()] == [(2000, 3.0)]


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "x int")
    row = describe_numeric(df, ["x"]).collect()[0]
    assert (row.n, row.mean, row.min, row.p25, row.p50, row.p75, row.max) == (4, 3.0, 1.0, 1.75, 3.0, 4.25, 5.0)
    assert row.std == pytest.approx(1.825742, abs=1e-6)
    approx = describe_numeric(df, ["x"], exact=False).collect()[0]
    assert approx.n == 4 and approx.p50 in (2.0, 4.0)


def test_describe_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 7.0), (None, 7.0)], "a double, b double")
    rows = {r.column_name: r for r in describe_numeric(df).collect()}
    assert rows["a"].n == 0 and rows["a"].mean is None and rows["a"].p50 is None
    assert rows["b"].n == 2 and rows["b"].std == 0.0 and rows["b"].p25 == 7.0


def test_exact_quantiles_on_many_distinct_values(spark):
    import numpy as np

    values = [(float(v),) for v in np.random.default_rng(7).integers(-5000, 5000, 20000)]
    df = spark.createDataFrame(values, "x double")
    row = describe_numeric(df, ["x"]).collect()[0]
    expected = np.quantile(np.array([v for (v,) in values]), [0.25, 0.5, 0.75])
    assert [row.p25, row.p50, row.p75] == pytest.approx(list(expected))


def test_zscores_and_outliers(spark):
    df = spark.createDataFrame([(0.0,)] * 20 + [(100.0,)], "x double")
    assert outliers(df, ["x"]).count() == 1
    low = spark.createDataFrame([(0.0,)] * 20 + [(-100.0,)], "x double")
    assert outliers(low, ["x"]).count() == 0
    assert outliers(low, ["x"], two_sided=True).count() == 1
    constant = spark.createDataFrame([(3.0,)] * 5, "x double")
    assert outliers(constant, ["x"]).count() == 0
    nan = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "x double")
    z = [r.x_z for r in with_zscores(nan, ["x"]).collect()]
    assert z[:2] == [-1.0, 1.0] and z[2] is None and z[3] is None


def test_null_counts_count_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (3.0, None), (float("nan"), "b"), (None, None)], "x double, s string")
    rows = {(r.table_name, r.column_name): r.n_missing for r in null_counts({"t": df}).collect()}
    assert rows == {("t", "x"): 2, ("t", "s"): 2}


@pytest.mark.parametrize(
    "values, counts",
    [
        ([1, 2, 3, 4, 5], [1, 0, 1, 0, 0, 1, 0, 1, 0, 1]),
        ([i / 10 for i in range(11)], [1, 1, 2, 0, 1, 2, 1, 0, 1, 2]),
    ],
)
def test_histogram_edges(spark, values, counts):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    rows = histogram(df, "x").orderBy("bin").collect()
    assert [r.n for r in rows] == counts
    assert rows[-1].hi == max(values)


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(df, "x").orderBy("bin").collect()
    assert rows[0].lo == 2.5 and rows[-1].hi == 3.5 and rows[5].n == 2 and sum(r.n for r in rows) == 2
    empty = spark.createDataFrame([(None,)], "x double")
    assert histogram(empty, "x").count() == 0


def test_value_counts_skip_null_titles(spark):
    df = spark.createDataFrame([(t,) for t in ["b", "a", None, None, None, "a", "b"]], "Title string")
    counts = top_k(value_counts(df, "Title"), [F.col("n").desc(), F.col("Title").asc()], 10)
    assert [tuple(r) for r in counts.collect()] == [("a", 2), ("b", 2)]


def test_group_mean_keeps_all_missing_groups(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 4.0), (None, 5.0)], "k int, v double")
    assert {tuple(r) for r in group_mean(df, "k", "v").collect()} == {(1, None), (2, 4.0)}


def test_row_counts_include_empty_tables(spark):
    empty = spark.createDataFrame([], "a int")
    nulls = spark.createDataFrame([(None,), (None,)], "a int")
    assert {tuple(r) for r in row_counts({"e": empty, "n": nulls}).collect()} == {("e", 0), ("n", 2)}


def test_case_sensitive_resolution_keeps_key_name(spark):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        movies = spark.createDataFrame([(1, "A", "g")], "MovieId int, Title string, Genres string")
        ratings = spark.createDataFrame([(5, 1, 4)], "UserID int, MovieID int, Rating int")
        stats = movie_statistics(movies, ratings)
        assert stats.columns[0] == "MovieId" and stats.collect()[0].avg_rating == 4.0
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_valid_rating_scale(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (6,), (None,)], "Rating int")
    assert [r.Rating for r in df.filter(_valid_rating()).collect()] == [1, 5]


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_row_numbers_split_a_hot_group(spark, parts):
    import random

    from pyspark.sql import Window

    from reelstats.operators.numbering import row_number_within

    rng = random.Random(1)
    # One key holds most rows; NULL keys and NULL order values included.
    rows = [(1, rng.randint(0, 5), i) for i in range(6000)]
    rows += [(rng.choice([None, 2, 3]), rng.choice([None, 1, 2]), i) for i in range(1500)]
    df = spark.createDataFrame(rows, "g long, r int, k long").repartition(5)
    order = [F.col("r").desc_nulls_last(), F.col("k").asc()]
    got = row_number_within(df, ["g"], order, "n", partitions=parts)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_quantiles_equal_numpy(spark):
    import numpy as np

    from reelstats.operators.quantiles import distinct_value_counts, quantiles_from_counts

    rng = np.random.default_rng(3)
    values = [("a", float(v)) for v in rng.integers(0, 50, 3000)] + [("b", float(v)) for v in rng.normal(0, 1, 999)]
    long_df = spark.createDataFrame(values + [("c", None)], "column_name string, value double")
    counts = distinct_value_counts(long_df)
    rows = {r.column_name: r for r in quantiles_from_counts(counts, [0.25, 0.5, 0.9]).collect()}
    assert set(rows) == {"a", "b"}
    for name in ("a", "b"):
        xs = np.array([v for g, v in values if g == name])
        assert [rows[name].q0, rows[name].q1, rows[name].q2] == pytest.approx(list(np.quantile(xs, [0.25, 0.5, 0.9])))


def test_sessions_split_on_gaps_longer_than_the_limit(spark):
    from reelstats.plans.sessions import user_rating_sessions

    g = 1800
    rows = [
        (1, 10, 5, 0), (1, 11, 3, g), (1, 12, None, 2 * g), (1, 13, 4, 3 * g + 1),  # gap of exactly g stays
        (1, 14, 4, 3 * g + 1), (1, 15, 2, 10 * g),  # a tie, then a long pause
        (2, 10, 1, 5), (None, 10, 1, 5), (3, 10, 1, None),  # made-up odd rows
    ]
    df = spark.createDataFrame(rows, "UserID long, MovieID long, Rating int, Timestamp long")
    got = {(r.UserID, r.session): (r.n_ratings, r.avg_rating, r.duration_minutes) for r in user_rating_sessions(df).collect()}
    assert got == {
        (1, 1): (3, 4.0, 60.0),
        (1, 2): (2, 4.0, 0.0),
        (1, 3): (1, 2.0, 0.0),
        (2, 1): (1, 1.0, 0.0),
    }


def test_numbers_keep_large_ids_and_survive_coalesce(spark):
    from reelstats.operators.numbering import number_rows, row_number_within, running_total

    big = 2**53 + 1
    df = spark.createDataFrame([(i % 3 or None, big + i) for i in range(500)] + [(1, None)], "g long, id long").repartition(9)
    order = [F.col("id").asc_nulls_last()]
    got = row_number_within(df, ["g"], order, "n", partitions=8).coalesce(1).collect()
    for group in (None, 1, 2):
        own = sorted((r.n, r.id) for r in got if r.g == group)
        ids = [i for _, i in own]
        assert [n for n, _ in own] == list(range(1, len(own) + 1))
        assert ids[: len(ids) - (group == 1)] == [big + i for i in range(500) if (i % 3 or None) == group]
    assert sorted((r.n, r.id) for r in number_rows(df.na.drop("any", subset=["id"]), order, "n", 7).collect()) == [(i, big + i) for i in range(500)]
    sums = running_total(df.select("id", F.lit(2).alias("v")), order, "v", "t", 6).collect()
    assert sorted(r.t for r in sums) == [2 * i for i in range(1, 502)]


def test_extreme_epochs_give_a_time_or_null(spark):
    from reelstats.functions.columns import epoch_to_hour_start, epoch_to_year

    epochs = [-(2**63), 2**63 - 1, 1_046_304_000_000_000, 0, None]
    df = spark.createDataFrame([(e,) for e in epochs], "e long")
    converted = df.select(*[F.isnull(f("e")) for f in (epoch_to_timestamp, epoch_to_date, epoch_to_year, epoch_to_hour_start)])
    assert [tuple(r) for r in converted.collect()] == [(True,) * 4, (True,) * 4, (True,) * 4, (False,) * 4, (True,) * 4]


def test_half_stars_count_in_every_mean(spark):
    from reelstats.plans.genres import genre_rating_statistics, user_genre_preferences
    from reelstats.plans.reports import ratings_per_utc_day, top_movies_min_votes

    movies = spark.createDataFrame([(1, "A (1999)", "X|Y"), (2, "B (1999)", None)], "MovieId long, Title string, Genres string")
    rows = [(u, 1, r, 1_000_000_000) for u, r in enumerate((4.5, 3.5, 2.5))]
    ratings = spark.createDataFrame([*rows, (0, 2, 1.0, 0)], "UserID long, MovieID long, Rating double, Timestamp long")
    assert {r.avg_rating for r in genre_rating_statistics(movies, ratings).collect()} == {3.5}
    assert [r.avg_rating for r in ratings_per_utc_day(ratings).orderBy("day").collect()] == [1.0, 3.5]
    assert [r.avg_rating for r in top_movies_min_votes(ratings, movies, 3).collect()] == [3.5]
    mine = {(r.genre, r.n_ratings, r.avg_rating, r.share) for r in user_genre_preferences(ratings, movies).collect() if r.UserID == 0}
    assert mine == {("X", 1, 4.5, 0.5), ("Y", 1, 4.5, 0.5)}
