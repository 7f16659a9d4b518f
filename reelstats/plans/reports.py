"""Reports over the ratings history: calendar trends, per-movie and per-user
activity, vote-thresholded rankings and release-year views.

Every report aggregates ratings per key before joining anything, so joins
see one row per movie (or per movie and year) instead of one per rating.
Calendar keys are computed from epoch seconds with integer arithmetic and
never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import (
    epoch_to_date,
    epoch_to_hour_of_day,
    epoch_to_month,
    epoch_to_timestamp,
    epoch_to_year,
    exact_mean,
    exact_rounded_mean,
    exact_sum,
    extract_year,
)
from reelstats.operators.ranking import top_k

def _valid_rating():
    """Scores on the one-to-five star scale."""
    return F.col("Rating").between(1, 5)


def _mean(value: str = "Rating"):
    return exact_mean(exact_sum(value), F.count(value))


def ratings_per_utc_day(ratings: DataFrame) -> DataFrame:
    """Per UTC day of the rating time: ``day, n_ratings, avg_rating``.

    A NULL time is one NULL day; NULL scores count as rows but not in the mean.
    """
    return ratings.groupBy(epoch_to_date("Timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), _mean().alias("avg_rating")
    )


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: ratings, distinct raters and mean valid score."""
    valid = F.when(_valid_rating(), F.col("Rating"))
    return (
        ratings.filter(F.col("Timestamp").isNotNull())
        .groupBy(epoch_to_month("Timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("UserID").alias("n_users"),
            exact_mean(exact_sum(valid), F.count(valid)).alias("avg_rating"),
        )
    )


def ratings_by_hour_of_day(ratings: DataFrame) -> DataFrame:
    """All 24 UTC hours of the day with their rating count and mean score."""
    spark = ratings.sparkSession
    per_hour = (
        ratings.filter(F.col("Timestamp").isNotNull())
        .groupBy(epoch_to_hour_of_day("Timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), _mean().alias("avg_rating"))
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    joined = hours.join(F.broadcast(per_hour), "hour", "left")
    return joined.select("hour", F.coalesce("n", F.lit(0)).alias("n_ratings"), "avg_rating")


def movie_rating_timeline(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC year of rating: count, mean and running total."""
    yearly = (
        ratings.filter(F.col("MovieID").isNotNull() & F.col("Timestamp").isNotNull())
        .groupBy("MovieID", epoch_to_year("Timestamp").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), _mean().alias("avg_rating"))
    )
    running = Window.partitionBy("MovieID").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return yearly.withColumn("cumulative_ratings", F.sum("n_ratings").over(running))


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per user: volume, distinct movies, mean score, bias and active period."""
    overall = ratings.agg(_mean().alias("_overall"))
    per_user = (
        ratings.filter(F.col("UserID").isNotNull())
        .groupBy("UserID")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("MovieID").alias("n_movies"),
            _mean().alias("avg_rating"),
            F.min("Timestamp").alias("_first"),
            F.max("Timestamp").alias("_last"),
        )
    )
    # One-row statistics: broadcasting them is bounded by construction.
    joined = per_user.crossJoin(F.broadcast(overall))
    return joined.select(
        "UserID",
        "n_ratings",
        "n_movies",
        "avg_rating",
        (F.col("avg_rating") - F.col("_overall")).alias("bias"),
        epoch_to_timestamp("_first").alias("first_rated"),
        epoch_to_timestamp("_last").alias("last_rated"),
    )


def movie_star_distribution(ratings: DataFrame) -> DataFrame:
    """Per movie id: counts of 1..5 stars, other scores and missing scores."""
    r = F.col("Rating")
    stars = [F.count_if(r == k).alias(f"n_{k}") for k in range(1, 6)]
    return (
        ratings.filter(F.col("MovieID").isNotNull())
        .groupBy("MovieID")
        .agg(
            *stars,
            F.count_if(r.isNotNull() & ~_valid_rating()).alias("n_other"),
            F.count_if(r.isNull()).alias("n_missing"),
        )
    )


def _catalogue_ids(movies: DataFrame, name: str = "_listed_id") -> DataFrame:
    return movies.select(F.col("MovieId").alias(name)).distinct()


def dense_rank_desc(df: DataFrame, column: str, name: str) -> DataFrame:
    """Dense rank of ``column`` descending over the whole frame.

    Ranks the distinct values, not the rows: a count takes at most about
    sqrt(2 * total) distinct values, so the ordered window runs over a small
    frame and the ranks are joined back on the value.
    """
    values = df.select(column).distinct()
    ranked = values.withColumn(name, F.row_number().over(Window.orderBy(F.col(column).desc())))
    return df.join(ranked, column, "left")


def movie_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie id: ratings, distinct raters, popularity rank and
    whether the catalogue lists it."""
    per_movie = (
        ratings.filter(F.col("MovieID").isNotNull())
        .groupBy("MovieID")
        .agg(F.count("Rating").alias("n_ratings"), F.count_distinct("UserID").alias("n_users"))
    )
    ranked = dense_rank_desc(per_movie, "n_users", "popularity_rank")
    listed = _catalogue_ids(movies)
    joined = ranked.join(listed, ranked["MovieID"] == listed["_listed_id"], "left")
    return joined.select(
        "MovieID",
        "n_ratings",
        "n_users",
        F.col("popularity_rank").cast("int").alias("popularity_rank"),
        F.col("_listed_id").isNotNull().alias("in_catalogue"),
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids the catalogue lacks, with their rating activity.

    Ratings are aggregated per id first; only the per-id rows meet the
    catalogue in the anti-join.
    """
    per_movie = (
        ratings.filter(F.col("MovieID").isNotNull())
        .groupBy("MovieID")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("UserID").alias("n_users"),
            F.min("Timestamp").alias("first_ts"),
            F.max("Timestamp").alias("last_ts"),
        )
    )
    listed = _catalogue_ids(movies)
    return per_movie.join(listed, per_movie["MovieID"] == listed["_listed_id"], "left_anti")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows whose id has no rating with a non-NULL score."""
    rated = ratings.filter(F.col("Rating").isNotNull()).select(F.col("MovieID").alias("_rated_id")).distinct()
    return movies.join(rated, movies["MovieId"] == rated["_rated_id"], "left_anti")


def valid_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per non-NULL movie id: ``n`` valid (1..5) ratings, their exact sum
    ``total`` and sum of squares ``total_sq``."""
    valid = ratings.filter(F.col("MovieID").isNotNull() & _valid_rating())
    r = F.col("Rating").cast("double")  # exact for whole and half stars
    return valid.groupBy("MovieID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(r).alias("total"),
        F.sum(r * r).alias("total_sq"),
    )


def _one_title_per_id(movies: DataFrame) -> DataFrame:
    return movies.groupBy(F.col("MovieId").alias("_listed_id")).agg(F.min("Title").alias("title"))


def top_movies_min_votes(ratings: DataFrame, movies: DataFrame, min_votes: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` best mean valid ratings among ids with at least ``min_votes``.

    Ties go to more votes, then the smaller id. The title lookup joins only
    the ``k`` chosen rows.
    """
    totals = valid_rating_totals(ratings).filter(F.col("n") >= min_votes)
    scored = totals.select("MovieID", "n", exact_mean(F.col("total"), F.col("n")).alias("avg_rating"))
    best = top_k(scored, [F.col("avg_rating").desc(), F.col("n").desc(), F.col("MovieID").asc()], k)
    order = Window.orderBy(F.col("avg_rating").desc(), F.col("n").desc(), F.col("MovieID").asc())
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int"))
    titles = _one_title_per_id(movies)
    joined = ranked.join(titles, ranked["MovieID"] == titles["_listed_id"], "left")
    return joined.select("rank", "MovieID", "title", "n", "avg_rating")


def sample_std(n, total, total_sq):
    """Sample standard deviation from exact moments of whole or half stars, NULL if n < 2."""
    # Half stars are counted as whole ones, so that the difference is exact.
    halves, squares = (2 * total).cast("decimal(19,0)"), (4 * total_sq).cast("decimal(19,0)")
    num = (n.cast("decimal(19,0)") * squares - halves * halves) / 4
    den = n.cast("double") * (n - 1).cast("double")
    return F.when(n >= 2, F.sqrt(num.cast("double") / den))


def most_polarising_movies(ratings: DataFrame, min_votes: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` largest sample deviations of valid ratings among ids with
    at least ``min_votes``; ties go to more votes, then the smaller id."""
    totals = valid_rating_totals(ratings).filter(F.col("n") >= min_votes)
    scored = totals.select("MovieID", "n", sample_std(F.col("n"), F.col("total"), F.col("total_sq")).alias("std_rating"))
    best = top_k(scored, [F.col("std_rating").desc_nulls_last(), F.col("n").desc(), F.col("MovieID").asc()], k)
    order = Window.orderBy(F.col("std_rating").desc_nulls_last(), F.col("n").desc(), F.col("MovieID").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "MovieID", "n", "std_rating")


def movie_years(movies: DataFrame) -> DataFrame:
    """``MovieId, Year`` for ids whose listings give exactly one release year."""
    years = movies.select("MovieId", extract_year("Title").alias("Year")).filter(F.col("Year").isNotNull())
    per_id = years.groupBy("MovieId").agg(F.min("Year").alias("Year"), F.max("Year").alias("_other"))
    return per_id.filter(F.col("Year") == F.col("_other")).drop("_other")


def release_year_rating_weighted(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release year: movies, ratings and the mean of all their ratings,
    each rating weighing the same."""
    per_movie = (
        ratings.filter(F.col("Rating").isNotNull() & F.col("MovieID").isNotNull())
        .groupBy("MovieID")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("Rating").alias("total"))
    )
    years = movie_years(movies)
    joined = years.join(per_movie, years["MovieId"] == per_movie["MovieID"], "left")
    n_ratings = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    return joined.groupBy("Year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        n_ratings.alias("n_ratings"),
        exact_mean(F.sum("total"), n_ratings).alias("avg_rating"),
    )


def best_movie_per_release_year(movies: DataFrame, ratings: DataFrame, min_votes: int = 20) -> DataFrame:
    """Per release year the listing with the best rounded mean rating among
    listings with at least ``min_votes`` ratings.

    The per-year pick is a rank-one window filter, planned with a partial
    group limit before the shuffle on the year.
    """
    per_movie = (
        ratings.filter(F.col("Rating").isNotNull() & F.col("MovieID").isNotNull())
        .groupBy(F.col("MovieID").alias("_rated_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("Rating").cast("double")).alias("_total"))
    )
    listed = movies.select("MovieId", "Title", extract_year("Title").alias("Year")).filter(F.col("Year").isNotNull())
    joined = listed.join(per_movie, listed["MovieId"] == per_movie["_rated_id"], "inner")
    scored = joined.filter(F.col("n") >= min_votes).select(
        "Year", "MovieId", "Title", "n", exact_rounded_mean(F.col("_total"), F.col("n")).alias("avg_rating")
    )
    order = Window.partitionBy("Year").orderBy(
        F.col("avg_rating").desc(), F.col("n").desc(), F.col("MovieId").asc(), F.col("Title").asc_nulls_last()
    )
    best = scored.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= 1)
    return best.select("Year", "MovieId", "Title", "n", "avg_rating")


# The same results stated in SQL over tables named movies and ratings.
_DAY_SQL = "CAST(DATE '1970-01-01' + CAST(floor(Timestamp / 86400.0) AS INTEGER) AS DATE)"

RATINGS_PER_UTC_DAY_SQL = f"""
SELECT CASE WHEN Timestamp IS NULL THEN NULL ELSE {_DAY_SQL} END AS day,
       count(*) AS n_ratings, avg(Rating) AS avg_rating
FROM ratings GROUP BY 1
"""

MONTHLY_RATING_TREND_SQL = f"""
SELECT CAST(date_trunc('month', {_DAY_SQL}) AS DATE) AS month, count(*) AS n_ratings,
       count(DISTINCT UserID) AS n_users,
       avg(CASE WHEN Rating BETWEEN 1 AND 5 THEN Rating END) AS avg_rating
FROM ratings WHERE Timestamp IS NOT NULL GROUP BY 1
"""

RATINGS_BY_HOUR_OF_DAY_SQL = """
WITH h AS (SELECT CAST(((Timestamp % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour,
                  count(*) AS n, avg(Rating) AS a
           FROM ratings WHERE Timestamp IS NOT NULL GROUP BY 1)
SELECT CAST(r.range AS INTEGER) AS hour, coalesce(h.n, 0) AS n_ratings, h.a AS avg_rating
FROM range(24) r LEFT JOIN h ON h.hour = r.range
"""

MOVIE_RATING_TIMELINE_SQL = f"""
WITH y AS (SELECT MovieID, CAST(year({_DAY_SQL}) AS INTEGER) AS year, count(*) AS n_ratings,
                  avg(Rating) AS avg_rating
           FROM ratings WHERE MovieID IS NOT NULL AND Timestamp IS NOT NULL GROUP BY 1, 2)
SELECT MovieID, year, n_ratings, avg_rating,
       CAST(sum(n_ratings) OVER (PARTITION BY MovieID ORDER BY year) AS BIGINT) AS cumulative_ratings
FROM y
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT UserID, count(*) AS n_ratings, count(DISTINCT MovieID) AS n_movies,
       avg(Rating) AS avg_rating, avg(Rating) - (SELECT avg(Rating) FROM ratings) AS bias,
       make_timestamp(min(Timestamp) * 1000000) AS first_rated,
       make_timestamp(max(Timestamp) * 1000000) AS last_rated
FROM ratings WHERE UserID IS NOT NULL GROUP BY UserID
"""

MOVIE_STAR_DISTRIBUTION_SQL = """
SELECT MovieID,
       CAST(count_if(Rating = 1) AS BIGINT) AS n_1, CAST(count_if(Rating = 2) AS BIGINT) AS n_2,
       CAST(count_if(Rating = 3) AS BIGINT) AS n_3, CAST(count_if(Rating = 4) AS BIGINT) AS n_4,
       CAST(count_if(Rating = 5) AS BIGINT) AS n_5,
       CAST(count_if(Rating IS NOT NULL AND Rating NOT BETWEEN 1 AND 5) AS BIGINT) AS n_other,
       CAST(count_if(Rating IS NULL) AS BIGINT) AS n_missing
FROM ratings WHERE MovieID IS NOT NULL GROUP BY MovieID
"""

MOVIE_POPULARITY_SQL = """
WITH p AS (SELECT MovieID, count(Rating) AS n_ratings, count(DISTINCT UserID) AS n_users
           FROM ratings WHERE MovieID IS NOT NULL GROUP BY MovieID)
SELECT MovieID, n_ratings, n_users,
       CAST(dense_rank() OVER (ORDER BY n_users DESC) AS INTEGER) AS popularity_rank,
       MovieID IN (SELECT MovieId FROM movies) AS in_catalogue
FROM p
"""

ORPHAN_RATINGS_SQL = """
SELECT MovieID, count(*) AS n_ratings, count(DISTINCT UserID) AS n_users,
       min(Timestamp) AS first_ts, max(Timestamp) AS last_ts
FROM ratings WHERE MovieID IS NOT NULL AND MovieID NOT IN (SELECT MovieId FROM movies)
GROUP BY MovieID
"""

UNRATED_MOVIES_SQL = """
SELECT * FROM movies
WHERE MovieId NOT IN (SELECT MovieID FROM ratings WHERE Rating IS NOT NULL AND MovieID IS NOT NULL)
"""

TOP_MOVIES_MIN_VOTES_SQL = """
WITH s AS (SELECT MovieID, count(*) AS n, avg(Rating) AS avg_rating FROM ratings
           WHERE MovieID IS NOT NULL AND Rating BETWEEN 1 AND 5 GROUP BY MovieID HAVING count(*) >= 100),
     t AS (SELECT MovieId, min(Title) AS title FROM movies GROUP BY MovieId),
     b AS (SELECT *, row_number() OVER (ORDER BY avg_rating DESC, n DESC, MovieID ASC) AS rank FROM s)
SELECT CAST(b.rank AS INTEGER) AS rank, b.MovieID, t.title, b.n, b.avg_rating
FROM b LEFT JOIN t ON b.MovieID = t.MovieId WHERE b.rank <= 10
"""

MOST_POLARISING_MOVIES_SQL = """
WITH s AS (SELECT MovieID, count(*) AS n,
                  sqrt(CAST(count(*) * sum(Rating * Rating) - sum(Rating) * sum(Rating) AS DOUBLE)
                       / (count(*) * (count(*) - 1.0))) AS std_rating
           FROM ratings WHERE MovieID IS NOT NULL AND Rating BETWEEN 1 AND 5
           GROUP BY MovieID HAVING count(*) >= 100),
     b AS (SELECT *, row_number() OVER (ORDER BY std_rating DESC NULLS LAST, n DESC, MovieID ASC) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, MovieID, n, std_rating FROM b WHERE rank <= 10
"""

_YEAR_SQL = "CAST(NULLIF(regexp_extract(Title, '\\(([0-9]{4})\\)$', 1), '') AS INTEGER)"

RELEASE_YEAR_RATING_WEIGHTED_SQL = f"""
WITH y AS (SELECT MovieId, min(yr) AS Year FROM (SELECT MovieId, {_YEAR_SQL} AS yr FROM movies)
           WHERE yr IS NOT NULL GROUP BY MovieId HAVING min(yr) = max(yr)),
     r AS (SELECT MovieID, count(*) AS n, sum(Rating) AS total FROM ratings
           WHERE Rating IS NOT NULL AND MovieID IS NOT NULL GROUP BY MovieID)
SELECT y.Year, count(*) AS n_movies, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_ratings,
       CAST(sum(r.total) AS DOUBLE) / sum(r.n) AS avg_rating
FROM y LEFT JOIN r ON y.MovieId = r.MovieID GROUP BY y.Year
"""

BEST_MOVIE_PER_RELEASE_YEAR_SQL = f"""
WITH r AS (SELECT MovieID, count(*) AS n, sum(Rating) AS s FROM ratings
           WHERE Rating IS NOT NULL AND MovieID IS NOT NULL GROUP BY MovieID),
     m AS (SELECT MovieId, Title, {_YEAR_SQL} AS Year FROM movies),
     j AS (SELECT m.Year, m.MovieId, m.Title, r.n,
                  CAST(sign(r.s) * ((200 * abs(r.s) + r.n) // (2 * r.n)) / 100.0 AS DOUBLE) AS avg_rating
           FROM m JOIN r ON m.MovieId = r.MovieID WHERE m.Year IS NOT NULL AND r.n >= 20),
     b AS (SELECT *, row_number() OVER (PARTITION BY Year
                 ORDER BY avg_rating DESC, n DESC, MovieId ASC, Title ASC NULLS LAST) AS p FROM j)
SELECT Year, MovieId, Title, n, avg_rating FROM b WHERE p = 1
"""
