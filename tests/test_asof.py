"""As-of join against looking up each event on its own."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelstats import jobs
from reelstats.operators.asof import as_of_join


@pytest.mark.parametrize("partitions", [None, 1, 13])
def test_each_event_gets_the_state_of_its_time(spark, partitions):
    rng = random.Random(8)
    states = {(k, t): f"{k}@{t}" for k in range(8) for t in rng.sample(range(40), 5)} | {(3, None): "always", (9, 5): None}
    # A third of all events has one key, some of them all columns.
    events = [(rng.choice([0, 3, 3, 3, 5, 9, 11, None]), rng.choice([*range(45), None]), rng.randrange(5)) for _ in range(300)] + [(3, 20, 1)] * 200

    def current(key, time):
        fit = [(t is not None, t or 0, v) for (k, t), v in states.items() if k == key and time is not None and (t is None or t <= time)]
        return max(fit, key=lambda s: s[:2])[2] if fit else None

    result = as_of_join(
        spark.createDataFrame(events, "k int, at int, n int").repartition(6),
        spark.createDataFrame([(k, t, v) for (k, t), v in states.items()], "k int, since int, state string"),
        "k", "at", "since", partitions,
    )
    assert result.columns == ["k", "at", "n", "state"]
    assert Counter(map(tuple, result.collect())) == Counter((*e, current(e[0], e[1])) for e in events)


def test_ratings_have_the_title_of_their_time(spark, sf_dir):
    epoch = "unix_micros(Timestamp) AS at"  # some instants are beyond Python's dates
    history = {}
    for r in jobs.movie_catalogue_history(spark, sf_dir).selectExpr("*", "unix_micros(valid_from) AS since").collect():
        history.setdefault(r["MovieId"], []).append((r["since"] if r["since"] is not None else -(2**63), r["version"], r["Title"], r["Genres"]))
    expected = Counter()
    for r in jobs.clean_ratings(spark, sf_dir).selectExpr("UserID", "MovieID", "Rating", epoch).collect():
        fit = [v for v in history.get(r["MovieID"], ()) if r["at"] is not None and v[0] <= r["at"]]
        expected[(*r, *(max(fit)[1:] if fit else (None,) * 3))] += 1
    found = jobs.rating_titles_at_time(spark, sf_dir).selectExpr("UserID", "MovieID", "Rating", epoch, "version", "Title", "Genres")
    assert Counter(map(tuple, found.collect())) == expected
    assert len({e[4] for e in expected}) > 2
