"""Movie summaries for any range of days, from stored summaries of single days.

A day's summary holds what can be added up later: how often each score was
given, and a sketch of the users. A question about a period reads the summaries
of its days, never the ratings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions.columns import epoch_to_date

#: Sketches of 2**14 registers estimate distinct users to within 1 % or so.
SKETCH_SIZE = 14


def store_daily_summaries(ratings: DataFrame, path: str) -> None:
    """Write one summary per movie and UTC day of ``ratings`` to the table at ``path``.

    Days that ``ratings`` has are replaced, others stay as they are, so a new
    day is added with its ratings alone, and adding it again changes nothing.
    Rows without a movie, score or time are left out; a user may be missing.
    """
    rows = ratings.dropna(subset=["MovieID", "Rating", "Timestamp"]).select("UserID", "MovieID", "Rating", epoch_to_date("Timestamp").alias("day"))
    users = F.hll_sketch_agg("UserID", F.lit(SKETCH_SIZE))
    by_score = rows.filter("day is not null").groupBy("day", "MovieID", "Rating").agg(F.count(F.lit(1)).alias("n"), users.alias("users"))
    scores = F.map_from_entries(F.collect_list(F.struct("Rating", "n"))).alias("scores")
    daily = by_score.groupBy("day", "MovieID").agg(scores, F.hll_union_agg("users").alias("users"))
    by_day = daily.repartition("day").sortWithinPartitions("day", "MovieID")
    by_day.write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def movie_summary(spark: SparkSession, path: str, first_day: date, last_day: date, score_type: str = "int") -> DataFrame:
    """Per movie rated from ``first_day`` to ``last_day``: ratings, median score and estimated distinct users.

    Of two middle scores the median is the lower one. ``score_type`` is the
    type of the stored ratings' scores.
    """
    schema = f"MovieID long, scores map<{score_type}, long>, users binary, day date"  # a table without a day has no files
    daily = spark.read.schema(schema).parquet(path).filter(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    scores = daily.select("MovieID", F.explode("scores").alias("Rating", "n")).groupBy("MovieID", "Rating").agg(F.sum("n").alias("n"))
    movie = Window.partitionBy("MovieID")
    so_far = F.sum("n").over(movie.orderBy("Rating"))
    placed = scores.select("MovieID", "Rating", so_far.alias("so_far"), F.sum("n").over(movie).alias("n_ratings"))
    middle = placed.filter("2 * so_far >= n_ratings").groupBy("MovieID", "n_ratings").agg(F.min("Rating").alias("median_rating"))
    users = daily.groupBy("MovieID").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    return middle.join(users, "MovieID").select("MovieID", "n_ratings", "median_rating", "approx_users")
