"""Summaries of any period against the ratings themselves."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from reelstats.plans.periods import movie_summary, store_daily_summaries
from reelstats.session import load


def by_movie(rows, first, last):
    found = defaultdict(list)
    for r in rows:
        if None not in (r["MovieID"], r["Rating"], r["Timestamp"]) and first <= datetime.fromtimestamp(r["Timestamp"], timezone.utc).date() <= last:
            found[r["MovieID"]].append((r["Rating"], r["UserID"]))
    return found


def check(spark, path, rows, first, last):
    expected = by_movie(rows, first, last)
    found = {r["MovieID"]: r for r in movie_summary(spark, path, first, last).collect()}
    assert found.keys() == expected.keys()
    for movie, given in expected.items():
        row, scores, users = found[movie], sorted(s for s, _ in given), {u for _, u in given if u is not None}
        assert (row["n_ratings"], row["median_rating"]) == (len(given), scores[(len(scores) - 1) // 2])
        assert abs(row["approx_users"] - len(users)) <= max(2, 0.05 * len(users))


def test_any_period_is_answered_from_stored_days(spark, sf_dir, scratch):
    ratings, path = load(spark, sf_dir, "ratings"), f"{scratch}/daily"
    late = F.col("Timestamp") >= 1041379200  # 2003 and later, added in a second step
    store_daily_summaries(ratings.filter(~late), path)
    store_daily_summaries(ratings.filter(late), path)
    store_daily_summaries(ratings.filter(late), path)
    rows = ratings.collect()
    for first, last in ((date(2001, 1, 1), date(2001, 12, 31)), (date(2002, 5, 5), date(2002, 5, 5)), (date(1900, 1, 1), date(2200, 1, 1))):
        check(spark, path, rows, first, last)


@pytest.mark.parametrize("users", [(None, None, 1), (None, None, None)])
def test_missing_users_count_as_ratings_only(spark, scratch, users):
    rows = spark.createDataFrame([(u, 1, s, 0) for u, s in zip(users, (2, 4, 9))], "UserID long, MovieID long, Rating int, Timestamp long")
    store_daily_summaries(rows, f"{scratch}/daily")
    check(spark, f"{scratch}/daily", rows.collect(), date(1970, 1, 1), date(1970, 1, 1))
