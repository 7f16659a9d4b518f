"""Rating sessions: bursts of one user's ratings with no pause longer than a
gap (30 minutes by default), to tell bulk imports from organic rating.

A rating opens a new session when the user's previous rating is more than
``gap`` seconds earlier. Ratings are first reduced to one row per user and
time bucket of width ``gap``: within a bucket every rating is less than
``gap`` after the bucket's first one, so only a bucket's first rating can
open a session, and it does exactly when the previous occupied bucket ended
more than ``gap`` earlier. The per-user window then runs over occupied
buckets, never over raw ratings, so a bulk account with a huge share of all
rows still meets at most (time span / gap) rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import epoch_to_timestamp, exact_mean, exact_sum


def user_rating_sessions(ratings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per user session: ``UserID, session, started_at, ended_at,
    n_ratings, avg_rating, duration_minutes``.

    Ratings without a user or a time are left out; a NULL score counts as a
    rating but not in the mean. Sessions are numbered from 1 per user.
    """
    gap = gap_minutes * 60
    timed = ratings.filter(F.col("UserID").isNotNull() & F.col("Timestamp").isNotNull())
    ts = F.col("Timestamp")
    buckets = timed.groupBy("UserID", ((ts - F.pmod(ts, F.lit(gap))) / F.lit(gap)).cast("long").alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"),
        exact_sum("Rating").alias("_total"),
        F.count("Rating").alias("_rated"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
    )
    in_time = Window.partitionBy("UserID").orderBy("_bucket")
    previous_end = F.lag("_last").over(in_time)
    opens = F.when(previous_end.isNull() | (F.col("_first") - previous_end > F.lit(gap)), 1).otherwise(0)
    flagged = buckets.withColumn("_opens", opens)
    numbered = flagged.withColumn(
        "session", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    sessions = numbered.groupBy("UserID", "session").agg(
        F.min("_first").alias("_start"),
        F.max("_last").alias("_end"),
        F.sum("_n").alias("n_ratings"),
        F.sum("_total").alias("_total"),
        F.sum("_rated").alias("_rated"),
    )
    return sessions.select(
        "UserID",
        "session",
        epoch_to_timestamp("_start").alias("started_at"),
        epoch_to_timestamp("_end").alias("ended_at"),
        F.col("n_ratings").cast("long").alias("n_ratings"),
        exact_mean(F.col("_total"), F.col("_rated")).alias("avg_rating"),
        ((F.col("_end") - F.col("_start")).cast("double") / F.lit(60.0)).alias("duration_minutes"),
    )


# The same result stated in SQL over a table named ratings, from raw gaps.
USER_RATING_SESSIONS_SQL = """
WITH e AS (SELECT UserID, Timestamp, Rating FROM ratings WHERE UserID IS NOT NULL AND Timestamp IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(Timestamp) OVER w IS NULL OR Timestamp - lag(Timestamp) OVER w > 1800
                          THEN 1 ELSE 0 END AS opens
           FROM e WINDOW w AS (PARTITION BY UserID ORDER BY Timestamp)),
     s AS (SELECT *, CAST(sum(opens) OVER (PARTITION BY UserID ORDER BY Timestamp, opens DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session FROM g)
SELECT UserID, session, make_timestamp(min(Timestamp) * 1000000) AS started_at,
       make_timestamp(max(Timestamp) * 1000000) AS ended_at, count(*) AS n_ratings,
       avg(Rating) AS avg_rating, (max(Timestamp) - min(Timestamp)) / 60.0 AS duration_minutes
FROM s GROUP BY UserID, session
"""
