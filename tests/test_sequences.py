"""Sequences of liked movies against trying every order of every set of movies."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from reelstats.plans.sequences import liked_movie_sequences

START = 978307200
SCHEMA = "UserID long, MovieID long, Rating int, Timestamp long"


@pytest.mark.parametrize(("seed", "min_share"), [(0, 0.1), (1, 0.2)])
def test_sequences_equal_trying_all_orders(spark, seed, min_share):
    rng = random.Random(seed)
    rows = [(u, m, rng.choice([3, 4, 5]), START + min(9, max(0, m + rng.randrange(-2, 3)))) for u in range(20) for m in range(6) for _ in range(rng.randrange(3))]
    since: dict[int, dict[int, int]] = {}
    for user, movie, score, time in rows:
        if score >= 4:
            own = since.setdefault(user, {})
            own[movie] = min(time, own.get(movie, time))
    expected = {}
    for length in range(2, 7):
        for order in permutations(range(6), length):
            n = sum(all(m in own for m in order) and all(own[a] < own[b] for a, b in zip(order, order[1:])) for own in since.values())
            if n / len(since) >= min_share:
                expected[order] = (n, n / len(since))
    left_out = [(None, 1, 5, START), (90, 1, 6, START), (91, 1, 5, 0), (92, None, 5, START), (93, 1, 5, None)]
    found = liked_movie_sequences(spark.createDataFrame(rows + left_out, SCHEMA), min_share).collect()
    assert len(found) == len(expected) > 0
    assert {tuple(r["movies"]): (r["n_users"], r["share"]) for r in found} == expected


def test_share_has_bounds(spark):
    with pytest.raises(ValueError):
        liked_movie_sequences(spark.createDataFrame([], SCHEMA), 0)
