"""Genre views: the pipe-separated genre field split into one row per
(movie id, genre), then joined to per-movie rating totals.

Ratings are reduced to one row per movie (or per user and movie) before the
genre explosion, so the fan-out multiplies aggregated rows, not ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import exact_mean, exact_sum, genre_tokens
from reelstats.plans.reports import valid_rating_totals

#: Ratings in a task that adds them up per user and movie.
PART_ROWS = 500_000


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct ``MovieId, genre`` pairs over all listings of each id."""
    tokens = movies.select("MovieId", F.explode(genre_tokens("Genres")).alias("genre"))
    return tokens.distinct()


def genre_rating_statistics(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies carrying it and the count and mean of their ratings."""
    per_movie = (
        ratings.filter(F.col("Rating").isNotNull() & F.col("MovieID").isNotNull())
        .groupBy("MovieID")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("Rating").alias("total"))
    )
    genres = movie_genres(movies).withColumnRenamed("MovieId", "_genre_id")
    joined = genres.join(per_movie, genres["_genre_id"] == per_movie["MovieID"], "left")
    n_ratings = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        n_ratings.alias("n_ratings"),
        exact_mean(F.sum("total"), n_ratings).alias("avg_rating"),
    )


def genre_top_movies(movies: DataFrame, ratings: DataFrame, min_votes: int = 50, n: int = 3) -> DataFrame:
    """Per genre the ``n`` best mean valid ratings among ids with at least
    ``min_votes``; ties go to more votes, then the smaller id."""
    totals = valid_rating_totals(ratings).filter(F.col("n") >= min_votes)
    scored = totals.select("MovieID", "n", exact_mean(F.col("total"), F.col("n")).alias("avg_rating"))
    genres = movie_genres(movies).withColumnRenamed("MovieId", "_genre_id")
    joined = genres.join(scored, genres["_genre_id"] == scored["MovieID"], "inner")
    order = Window.partitionBy("genre").orderBy(F.col("avg_rating").desc(), F.col("n").desc(), F.col("MovieID").asc())
    ranked = joined.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "MovieID", "n", "avg_rating")


def user_genre_preferences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre: ratings, mean score and share of the user's ratings.

    Only ratings with a user, a score and a catalogued movie count; a rating
    of a two-genre movie counts in both genres but once in the user's total.
    """
    counting = ratings.filter(F.col("UserID").isNotNull() & F.col("Rating").isNotNull() & F.col("MovieID").isNotNull())
    # Few pairs repeat, so adding up before the shuffle would only hold a task's whole input in memory.
    parts = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // PART_ROWS))
    per_pair = (
        counting.select("UserID", "MovieID", "Rating")
        .repartition(parts, "UserID", "MovieID")
        .groupBy("UserID", "MovieID")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("Rating").alias("total"))
    )
    # One row per movie with all its genres, so that one join serves both counts.
    tokens = F.array_distinct(F.flatten(F.collect_list(F.coalesce(genre_tokens("Genres"), F.array().cast("array<string>")))))
    genres = movies.groupBy(F.col("MovieId").alias("_genre_id")).agg(tokens.alias("genres"))
    counted = per_pair.join(genres, per_pair["MovieID"] == genres["_genre_id"])
    # The NULL genre stands for all of a user's ratings.
    with_all = F.explode(F.concat("genres", F.array(F.lit(None).cast("string")))).alias("genre")
    by_genre = (
        counted.select("UserID", "n", "total", with_all)
        .groupBy("UserID", "genre")
        .agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("_total"))
    )
    user_n = F.max(F.when(F.col("genre").isNull(), F.col("n_ratings"))).over(Window.partitionBy("UserID"))
    joined = by_genre.withColumn("_user_n", user_n).filter(F.col("genre").isNotNull())
    return joined.select(
        "UserID",
        "genre",
        F.col("n_ratings").cast("long").alias("n_ratings"),
        exact_mean(F.col("_total"), F.col("n_ratings")).alias("avg_rating"),
        (F.col("n_ratings").cast("double") / F.col("_user_n").cast("double")).alias("share"),
    )


# The same results stated in SQL over tables named movies and ratings. Genre tokens are
# trimmed of ASCII white space here; the test data uses no other kind.
_GENRES_SQL = """
SELECT DISTINCT MovieId, genre FROM (
  SELECT MovieId, trim(unnest(string_split(Genres, '|')), E' \\t\\n\\r\\x0B\\x0C') AS genre FROM movies)
WHERE genre <> ''
"""

GENRE_RATING_STATISTICS_SQL = f"""
WITH g AS ({_GENRES_SQL}),
     r AS (SELECT MovieID, count(*) AS n, sum(Rating) AS total FROM ratings
           WHERE Rating IS NOT NULL AND MovieID IS NOT NULL GROUP BY MovieID)
SELECT g.genre, count(*) AS n_movies, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_ratings,
       CAST(sum(r.total) AS DOUBLE) / sum(r.n) AS avg_rating
FROM g LEFT JOIN r ON g.MovieId = r.MovieID GROUP BY g.genre
"""

GENRE_TOP_MOVIES_SQL = f"""
WITH g AS ({_GENRES_SQL}),
     s AS (SELECT MovieID, count(*) AS n, avg(Rating) AS avg_rating FROM ratings
           WHERE MovieID IS NOT NULL AND Rating BETWEEN 1 AND 5 GROUP BY MovieID HAVING count(*) >= 50),
     b AS (SELECT g.genre, s.*, row_number() OVER (PARTITION BY g.genre
                 ORDER BY s.avg_rating DESC, s.n DESC, s.MovieID ASC) AS rank
           FROM g JOIN s ON g.MovieId = s.MovieID)
SELECT genre, CAST(rank AS INTEGER) AS rank, MovieID, n, avg_rating FROM b WHERE rank <= 3
"""

USER_GENRE_PREFERENCES_SQL = f"""
WITH g AS ({_GENRES_SQL}),
     c AS (SELECT UserID, MovieID, Rating FROM ratings
           WHERE UserID IS NOT NULL AND Rating IS NOT NULL AND MovieID IN (SELECT MovieId FROM movies)),
     u AS (SELECT UserID, count(*) AS n FROM c GROUP BY UserID)
SELECT c.UserID, g.genre, count(*) AS n_ratings, avg(c.Rating) AS avg_rating,
       count(*) / any_value(u.n) AS share
FROM c JOIN g ON c.MovieID = g.MovieId JOIN u ON c.UserID = u.UserID
GROUP BY c.UserID, g.genre
"""
