"""Phases of steady reception in a movie's history, and where one ends.

Ratings are first added up per movie and day, so a popular movie is a few
hundred rows however many ratings it has. The best cuts between days then
follow from the best cuts of what remains after the first phase.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import epoch_to_date
from reelstats.plans.models import valid_ratings
from reelstats.plans.quality import DEFAULT_TIME_FROM, DEFAULT_TIME_UNTIL

PENALTY = 20


def best_cuts(counts: np.ndarray, totals: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """The day on which each phase starts, for daily counts and sums of whole-number ratings.

    The cuts have the least squared deviation from the phases' means plus
    ``penalty`` per phase; of equal ones those with fewer phases, then those
    that start the first phase in which they differ earlier. Ties are settled
    in exact arithmetic.
    """
    days = len(counts)
    n, total = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, totals))
    following, cost, phases = np.full(days + 1, days), np.zeros(days + 1), np.zeros(days + 1, int)

    def exact(i: int, j: int) -> Fraction:
        """Cost of a first phase from ``i`` to ``j`` and the best ones after it."""
        found = Fraction(0)
        while i < days:
            found += Fraction(penalty) - Fraction(int(total[j] - total[i]) ** 2, int(n[j] - n[i]))
            i, j = j, int(following[j])
        return found

    for i in range(days - 1, -1, -1):
        # The sum of squares is the same for all cuts, so only the squared sums count.
        rest = cost[i + 1 :] + penalty - (total[i + 1 :] - total[i]) ** 2 / (n[i + 1 :] - n[i])
        least = rest.min()
        close = np.flatnonzero(rest <= least + 1e-6 * (1 + abs(least))) + i + 1
        following[i] = close[0] if len(close) == 1 else min(close, key=lambda j: (exact(i, int(j)), phases[j], j))
        cost[i], phases[i] = rest[following[i] - i - 1], phases[following[i]] + 1
    starts, day = [], 0
    while day < days:
        starts.append(day)
        day = int(following[day])
    return starts


def movie_reception_changes(
    ratings: DataFrame, penalty: float = PENALTY, time_from: int = DEFAULT_TIME_FROM, time_until: int = DEFAULT_TIME_UNTIL
) -> DataFrame:
    """Per movie its phases of steady reception: first and last day with a rating, ratings and mean.

    Identical rows count once; rows with a NULL, a score outside of 1 to 5 or a
    time outside of the period are left out. Scores are whole stars.
    """
    inside = valid_ratings(ratings).filter((F.col("Timestamp") >= time_from) & (F.col("Timestamp") < time_until))
    # Scores are taken from the middle of the scale, which keeps sums small.
    daily = inside.groupBy("MovieID", epoch_to_date("Timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("Rating").cast("long") - 3).alias("total"))
    # The days are few but take time to cut, so a fixed number of tasks shares the movies. One entry per day at most.
    tasks = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_movie = daily.repartition(tasks, "MovieID").groupBy("MovieID").agg(F.array_sort(F.collect_list(F.struct("day", "n", "total"))).alias("days"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for movie, days in zip(batch["MovieID"].to_pylist(), batch["days"].to_pylist()):
                n, total = (np.array([d[c] for d in days], np.int64) for c in ("n", "total"))
                starts = best_cuts(n, total, penalty)
                for phase, (a, b) in enumerate(zip(starts, [*starts[1:], len(days)]), 1):
                    count = int(n[a:b].sum())
                    out.append((movie, phase, days[a]["day"], days[b - 1]["day"], count, (int(total[a:b].sum()) + 3 * count) / count))
            types = (pa.int64(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.float64())
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, types)]
            yield pa.RecordBatch.from_arrays(columns, names=["MovieID", "phase", "first_day", "last_day", "n_ratings", "avg_rating"])

    return by_movie.mapInArrow(cut, "MovieID long, phase int, first_day date, last_day date, n_ratings long, avg_rating double")
