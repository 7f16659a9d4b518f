"""Orders in which many users come to like the same movies.

Sequences grow by one movie at a time. For each sequence and each user who
follows it, only what the user liked later is kept, and of that only movies
that may still lengthen it; counting these gives the next longer sequences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.plans.quality import DEFAULT_TIME_FROM, DEFAULT_TIME_UNTIL
from reelstats.session import stored

MIN_RATING = 4


def liked_movie_sequences(
    ratings: DataFrame,
    min_share: float = 0.1,
    min_rating: float = MIN_RATING,
    time_from: int = DEFAULT_TIME_FROM,
    time_until: int = DEFAULT_TIME_UNTIL,
) -> DataFrame:
    """``movies``, ``n_users`` and ``share`` of every sequence that enough users follow.

    A user likes a movie from their first rating of it from ``min_rating`` to 5,
    and follows a sequence of two or more movies if they came to like each one
    later than the one before, whatever lies between. ``share`` is taken of all
    users who like any movie and is at least ``min_share``. Rows with a NULL or
    a time outside of the period are left out.

    No user's row grows with their ratings: it holds movies liked by at least
    ``min_share`` of the users, of which there are no more than the mean number
    of likes divided by ``min_share``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    rows = ratings.select("UserID", "MovieID", "Rating", "Timestamp").dropna().filter(F.col("Rating").between(min_rating, 5))
    inside = rows.filter((F.col("Timestamp") >= time_from) & (F.col("Timestamp") < time_until))
    likes = stored(inside.groupBy("UserID", F.col("MovieID").cast("long").alias("movie")).agg(F.min("Timestamp").alias("since")), "likes")
    n_all = likes.select("UserID").distinct().count()
    share = F.col("n_users") / F.lit(max(n_all, 1))

    popular = likes.groupBy("movie").agg(F.count(F.lit(1)).alias("n_users")).filter(share >= min_share).select("movie")
    histories = likes.join(popular, "movie").groupBy("UserID").agg(F.collect_list(F.struct("movie", "since")).alias("later"))
    # One row per user and sequence they follow, from the empty one on.
    followed = histories.select(F.expr("CAST(array() AS array<bigint>)").alias("movies"), "later")
    extensions = popular.groupBy().agg(F.collect_set("movie").alias("next")).select(F.expr("CAST(array() AS array<bigint>)").alias("movies"), "next")
    found = []
    while True:
        possible = followed.join(extensions, "movies").withColumn("later", F.filter("later", lambda x: F.array_contains("next", x["movie"])))
        steps = possible.select("movies", "later", F.explode("later").alias("step"))
        rest = F.filter("later", lambda x: x["since"] > F.col("step.since"))
        longer = steps.select(F.concat("movies", F.array("step.movie")).alias("movies"), rest.alias("later"))
        followed = stored(longer.filter(F.size("later") > 0), "followed")
        counted = followed.select("movies", F.explode("later.movie").alias("movie")).groupBy("movies", "movie").agg(F.count(F.lit(1)).alias("n_users"))
        lengthened = stored(counted.filter(share >= min_share), "sequences")
        found.append(lengthened.select(F.concat("movies", F.array("movie")).alias("movies"), "n_users", share.alias("share")))
        if lengthened.isEmpty():
            return reduce(DataFrame.unionAll, found)
        extensions = lengthened.groupBy("movies").agg(F.collect_set("movie").alias("next"))
