"""Versions of catalogue entries over time."""

from __future__ import annotations

from datetime import datetime

from reelstats.plans.catalogue import movie_catalogue_history
from reelstats.schemas import MOVIE_LINES_SCHEMA


def test_versions_follow_deliveries(spark):
    movies = spark.createDataFrame(
        [(1, "B", "x"), (1, "A", None), (1, "A", "y"), (2, None, None), (None, "No id", "x")], "MovieId long, Title string, Genres string"
    )
    days = [datetime(2003, 3, d) for d in range(1, 7)]
    lines = [  # made up: file, arrival, line number, line
        ("f1", days[0], 1, b"1::A::y"),  # changes nothing
        ("f2", days[1], 1, b"1::C::y"),  # overtaken by the next line
        ("f2", days[1], 2, b"1::D::y"),
        ("f3", days[2], 1, b"1::D::y"),
        ("f4", days[3], 1, b"1::A::y"),  # an earlier title returns
        ("f4", days[3], 2, b"2::::"),  # NULL fields as before
        ("f5", days[4], 1, b"3::New::z"),
        ("f5", days[4], 2, b"x::Bad id::z"),
    ]
    history = movie_catalogue_history(movies, spark.createDataFrame(lines, MOVIE_LINES_SCHEMA))
    assert sorted(map(tuple, history.filter("MovieId is not null").collect()), key=lambda r: r[:2]) == [
        (1, 1, "A", "y", None, days[1]),
        (1, 2, "D", "y", days[1], days[3]),
        (1, 3, "A", "y", days[3], None),
        (2, 1, None, None, None, None),
        (3, 1, "New", "z", days[4], None),
    ]
