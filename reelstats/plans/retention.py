"""How long users keep rating after the month in which they began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions.columns import epoch_to_month
from reelstats.plans.quality import DEFAULT_TIME_FROM, DEFAULT_TIME_UNTIL


def user_cohort_retention(
    ratings: DataFrame, time_from: int = DEFAULT_TIME_FROM, time_until: int = DEFAULT_TIME_UNTIL
) -> DataFrame:
    """Per cohort of users and month since they began, how many still rate.

    A cohort is the UTC month of a user's earliest rating. Every month up to
    the latest one with a rating has a row, also those in which nobody of the
    cohort rated. Rows without a user or outside the period are left out, as a
    damaged epoch would move a user to another cohort.
    """
    inside = (F.col("Timestamp") >= time_from) & (F.col("Timestamp") < time_until)
    months = ratings.filter(F.col("UserID").isNotNull() & inside).select("UserID", epoch_to_month("Timestamp").alias("month"))
    # From here on a user has one row per month at most, however much they rate.
    active = months.distinct().withColumn("cohort", F.min("month").over(Window.partitionBy("UserID")))
    counts = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_active"))
    # One row per cohort: its months up to the latest of all.
    by_cohort = counts.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("month", "n_active"))).alias("active"))
    latest = counts.agg(F.max("month").alias("latest"))
    rows = by_cohort.crossJoin(latest).select(
        "cohort", "active", F.posexplode(F.expr("sequence(cohort, latest, interval 1 month)")).alias("months_since", "month")
    )
    n_active = F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0)).alias("n_active")
    n_users = F.try_element_at("active", F.col("cohort")).alias("n_users")
    return rows.select("cohort", "months_since", n_users, n_active).withColumn("retention", F.col("n_active") / F.col("n_users"))


# The same result stated in SQL over a table named ratings.
USER_COHORT_RETENTION_SQL = """
WITH months AS (
    SELECT DISTINCT UserID, CAST(date_trunc('month', make_timestamp("Timestamp" * 1000000)) AS DATE) AS month
    FROM ratings WHERE UserID IS NOT NULL AND "Timestamp" >= 946684800 AND "Timestamp" < 1062374400
), users AS (SELECT UserID, min(month) AS cohort FROM months GROUP BY UserID),
sizes AS (SELECT cohort, count(*) AS n_users FROM users GROUP BY cohort),
grid AS (
    SELECT cohort, n_users, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM months), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes
), counts AS (SELECT cohort, month, count(*) AS n FROM months JOIN users USING (UserID) GROUP BY cohort, month)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, n_users,
       coalesce(n, 0) AS n_active, coalesce(n, 0) / n_users AS retention
FROM grid LEFT JOIN counts USING (cohort, month)
"""
