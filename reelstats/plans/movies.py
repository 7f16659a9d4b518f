"""Per-movie statistics and per-user top lists, the lake's published tables,
and the reports built on them.

Plans aggregate or cut to the top rows before any lookup join, so the joins
see one row per movie or at most three rows per user. No side is broadcast
by hint: the catalogue grows with the ratings (about one movie per 250
ratings), so Spark's size statistics and adaptive execution choose between
a broadcast and a sort-merge join at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import extract_year
from reelstats.operators.aggregates import rating_summary, value_counts
from reelstats.operators.numbering import row_number_within
from reelstats.operators.ranking import rating_order, top_k, top_n_per_group, with_row_number

STATISTICS_COLUMNS = ["MovieId", "Title", "Genres", "max_rating", "min_rating", "avg_rating"]


def movie_statistics(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalogue row with the max, min and rounded mean of its ratings.

    One output row per catalogue row, repeats included; unrated movies keep
    their row with NULL statistics, and ratings of unknown or NULL ids add
    nothing. The ratings are summarised per id before the join.
    """
    summary = rating_summary(ratings.select("MovieID", "Rating"), "MovieID", "Rating")
    summary = summary.withColumnRenamed("MovieID", "_rated_id")
    joined = movies.join(summary, movies["MovieId"] == summary["_rated_id"], "left")
    return joined.select(*STATISTICS_COLUMNS)


def top_ratings_per_user(ratings: DataFrame, n: int = 3, with_time: bool = False) -> DataFrame:
    """Each user's first ``n`` rating rows by Rating desc, MovieID asc
    (then Timestamp asc when ``with_time``), NULLs last; NULL users form one group."""
    tiebreak = ["MovieID", "Timestamp"] if with_time else ["MovieID"]
    return top_n_per_group(ratings, ["UserID"], rating_order(*tiebreak), n)


def _lookup_titles(top: DataFrame, movies: DataFrame) -> DataFrame:
    titles = movies.select(F.col("MovieId").alias("_listed_id"), "Title")
    return top.join(titles, top["MovieID"] == titles["_listed_id"], "left")


def user_top_movies(movies: DataFrame, ratings: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` best-rated movies shown by title: ``UserID, Title, Rating``.

    Ranking comes before the title lookup, so an unknown movie still takes a
    place (with a NULL title) and a movie listed twice yields two rows.
    """
    top = top_ratings_per_user(ratings.select("UserID", "MovieID", "Rating"), n)
    return _lookup_titles(top, movies).select("UserID", "Title", "Rating")


def user_top_movies_ranked(movies: DataFrame, ratings: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` best-rated movies with their place and movie id kept:
    ``UserID, place, MovieID, Title, Rating``."""
    ranked = with_row_number(
        ratings.select("UserID", "MovieID", "Rating", "Timestamp"),
        ["UserID"],
        rating_order("MovieID", "Timestamp"),
        "place",
    )
    top = ranked.filter(F.col("place") <= F.lit(n))
    return _lookup_titles(top, movies).select("UserID", "place", "MovieID", "Title", "Rating")


def rank_user_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating row with ``rank``, its distinct place in the user's list.

    Numbered over range partitions rather than a per-user window, so a bulk
    account with a large share of all ratings is ranked by many tasks.
    """
    return row_number_within(ratings, ["UserID"], rating_order("MovieID", "Timestamp"), "rank")


def release_years(movies: DataFrame) -> DataFrame:
    """``MovieId, Title, Year``: the year in parentheses ending each title."""
    return movies.select("MovieId", "Title", extract_year("Title").alias("Year"))


def rating_by_release_year(stats: DataFrame) -> DataFrame:
    """Mean of the movies' rounded mean ratings per release year.

    Each catalogue row counts once, whatever its number of ratings; years
    whose movies are all unrated stay with a NULL mean. The rounded means
    are whole hundredths, so the mean is taken over exact integer cents.
    """
    cents = F.round(F.col("avg_rating") * 100).cast("long")
    with_year = stats.select(extract_year("Title").alias("Year"), cents.alias("_cents"))
    grouped = with_year.na.drop(subset=["Year"]).groupBy("Year")
    mean = F.sum("_cents").cast("double") / (F.count("_cents").cast("double") * F.lit(100.0))
    return grouped.agg(F.when(F.count("_cents") > 0, mean).alias("avg_rating")).orderBy("Year")


def favoured_title_counts(top: DataFrame) -> DataFrame:
    """How often each non-NULL title appears in the top lists: ``Title, n``."""
    return value_counts(top, "Title", "n")


def most_favoured_titles(top: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles most often in the top lists, by count then title."""
    counts = favoured_title_counts(top)
    return top_k(counts, [F.col("n").desc(), F.col("Title").asc()], k)


# The same results stated in SQL over tables named movies
# and ratings. Means of integer ratings are rounded half away from zero with
# integer arithmetic.
ROUNDED_MEAN_SQL = (
    "CASE WHEN count(Rating) = 0 THEN NULL ELSE sign(sum(Rating)) * "
    "((200 * abs(sum(Rating)) + count(Rating)) // (2 * count(Rating))) / 100.0 END"
)

RATING_SUMMARY_SQL = f"""
SELECT MovieID, max(Rating) AS max_rating, min(Rating) AS min_rating,
       CAST({ROUNDED_MEAN_SQL} AS DOUBLE) AS avg_rating
FROM ratings GROUP BY MovieID
"""

MOVIE_STATISTICS_SQL = f"""
SELECT m.MovieId, m.Title, m.Genres, s.max_rating, s.min_rating, s.avg_rating
FROM movies m LEFT JOIN ({RATING_SUMMARY_SQL}) s ON m.MovieId = s.MovieID
"""

TOP_THREE_SQL = """
SELECT UserID, MovieID, Rating FROM (
  SELECT *, row_number() OVER (PARTITION BY UserID
           ORDER BY Rating DESC NULLS LAST, MovieID ASC NULLS LAST) AS place
  FROM ratings) WHERE place <= 3
"""

USER_TOP_MOVIES_SQL = f"""
SELECT t.UserID, m.Title, t.Rating
FROM ({TOP_THREE_SQL}) t LEFT JOIN movies m ON t.MovieID = m.MovieId
"""

USER_TOP_MOVIES_RANKED_SQL = """
SELECT t.UserID, CAST(t.place AS INTEGER) AS place, t.MovieID, m.Title, t.Rating FROM (
  SELECT *, row_number() OVER (PARTITION BY UserID
           ORDER BY Rating DESC NULLS LAST, MovieID ASC NULLS LAST, Timestamp ASC NULLS LAST) AS place
  FROM ratings) t LEFT JOIN movies m ON t.MovieID = m.MovieId
WHERE t.place <= 3
"""

TOP_THREE_RATINGS_PER_USER_SQL = """
SELECT UserID, MovieID, Rating, Timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY UserID
           ORDER BY Rating DESC NULLS LAST, MovieID ASC NULLS LAST, Timestamp ASC NULLS LAST) AS place
  FROM ratings) WHERE place <= 3
"""

RANK_USER_RATINGS_SQL = """
SELECT UserID, MovieID, Rating, Timestamp,
       CAST(row_number() OVER (PARTITION BY UserID
           ORDER BY Rating DESC NULLS LAST, MovieID ASC NULLS LAST, Timestamp ASC NULLS LAST) AS INTEGER) AS rank
FROM ratings
"""

YEAR_SQL = "CAST(NULLIF(regexp_extract(Title, '\\(([0-9]{4})\\)$', 1), '') AS INTEGER)"

MOVIE_RELEASE_YEAR_SQL = f"SELECT MovieId, Title, {YEAR_SQL} AS Year FROM movies"

RATING_BY_RELEASE_YEAR_SQL = f"""
SELECT Year, CASE WHEN count(avg_rating) = 0 THEN NULL
             ELSE CAST(sum(CAST(round(avg_rating * 100) AS BIGINT)) AS DOUBLE) / (100.0 * count(avg_rating)) END AS avg_rating
FROM (SELECT {YEAR_SQL.replace('Title', 's.Title')} AS Year, s.avg_rating
      FROM ({MOVIE_STATISTICS_SQL}) s)
WHERE Year IS NOT NULL GROUP BY Year
"""

FAVOURED_TITLE_COUNTS_SQL = f"""
SELECT Title, count(*) AS n FROM ({USER_TOP_MOVIES_SQL}) WHERE Title IS NOT NULL GROUP BY Title
"""

MOST_FAVOURED_TITLES_SQL = f"""
SELECT Title, n FROM ({FAVOURED_TITLE_COUNTS_SQL}) ORDER BY n DESC, Title ASC LIMIT 10
"""
