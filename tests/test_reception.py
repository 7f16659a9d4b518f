"""Phases of reception against trying every way to cut."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from reelstats.plans.reception import best_cuts, movie_reception_changes


def all_cuts(days: list[list[int]], penalty: int) -> list[int]:
    def cost(starts):
        total = Fraction(0)
        for a, b in zip(starts, [*starts[1:], len(days)]):
            scores = [s for day in days[a:b] for s in day]
            mean = Fraction(sum(scores), len(scores))
            total += penalty + sum((s - mean) ** 2 for s in scores)
        return total

    options = [[0, *cut] for k in range(len(days)) for cut in combinations(range(1, len(days)), k)]
    return min(options, key=lambda starts: (cost(starts), len(starts), starts))


@pytest.mark.parametrize("penalty", [0, 1, 2, 20])
def test_cuts_are_the_best_of_all(penalty):
    rng = random.Random(penalty)
    for _ in range(60):
        scores = rng.choice([(1, 5), (3, 4), (1, 2, 3, 4, 5), (4,)])
        days = [[rng.choice(scores) for _ in range(rng.randint(1, 12))] for _ in range(rng.randint(1, 8))]
        counts, totals = np.array([len(d) for d in days]), np.array([sum(d) - 3 * len(d) for d in days])
        assert best_cuts(counts, totals, penalty) == all_cuts(days, penalty)


def test_phases_of_a_campaign(spark):
    start = 978307200  # 2001-01-01
    rows = [(u, 7, 1 if 10 <= d < 20 else 5, start + 86400 * d + u) for d in range(30) for u in range(4)]
    rows += [(1, 8, 3, start), (1, 8, 3, start), (1, 8, 9, start), (None, 8, 3, start), (1, 8, 3, 0), (2, 8, 4, start + 5)]
    found = movie_reception_changes(spark.createDataFrame(rows, "UserID long, MovieID long, Rating int, Timestamp long")).collect()
    day = defaultdict(lambda: None, {n: date(2001, 1, 1) + timedelta(n) for n in range(31)})
    assert sorted(map(tuple, found)) == [
        (7, 1, day[0], day[9], 40, 5.0), (7, 2, day[10], day[19], 40, 1.0), (7, 3, day[20], day[29], 40, 5.0), (8, 1, day[0], day[0], 2, 3.5),
    ]
