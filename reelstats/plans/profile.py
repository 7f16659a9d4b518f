"""Exploratory profile of the ratings history and the catalogue: the
usual exploratory computations as distributed jobs, plus sketch-based variants for
columns too large for exact answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.aggregates import row_counts
from reelstats.operators.profiling import (
    describe_numeric,
    histogram,
    null_counts,
    outliers,
    profile_columns,
    with_zscores,
)
from reelstats.operators.ranking import preview
from reelstats.operators.sketches import frequent_items

RATING_COLUMNS = ["UserID", "MovieID", "Rating", "Timestamp"]

#: Sketches of distinct values that one task keeps at a time.
SKETCHES_PER_TASK = 5_000


def describe_ratings(ratings: DataFrame, exact: bool = True) -> DataFrame:
    """Summary statistics of every numeric ratings column, ids and epoch included."""
    return describe_numeric(ratings, RATING_COLUMNS, exact=exact)


def ratings_eda_profile(ratings: DataFrame) -> DataFrame:
    """Per ratings column: the summary statistics, missing values and
    upper-tail z-score outliers (z > 3 with the population deviation)."""
    return profile_columns(ratings, RATING_COLUMNS)


def rating_histogram(ratings: DataFrame, bins: int = 10) -> DataFrame:
    """Ratings counted in ``bins`` equal-width bins between min and max."""
    return histogram(ratings, "Rating", bins)


def catalogue_null_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Missing values per column of the catalogue and the ratings history."""
    return null_counts({"movies": movies, "ratings": ratings})


def rating_zscores(ratings: DataFrame) -> DataFrame:
    """Every ratings row with ``Rating_z`` against the whole table."""
    return with_zscores(ratings, ["Rating"])


def rating_outliers(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose Rating or Timestamp z-score is strictly above ``threshold``."""
    return outliers(ratings, ["Rating", "Timestamp"], threshold)


def preview_ratings(ratings: DataFrame, n: int = 10) -> DataFrame:
    """A repeatable preview: the first ``n`` rows by user, movie, time, rating."""
    return preview(ratings, n, ["UserID", "MovieID", "Timestamp", "Rating"])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows in each input table."""
    return row_counts(tables)


def approx_distinct_raters_per_movie(
    ratings: DataFrame, relative_error: float = 0.01, sketches_per_task: int = SKETCHES_PER_TASK
) -> DataFrame:
    """Per movie id, the HyperLogLog++ estimate of its distinct raters.

    A sketch takes some 13 kB however few ratings a movie has, and any part of
    the ratings may name all movies. So movies are dealt out first, about
    ``sketches_per_task`` to a task at most.
    """
    rated = ratings.filter(F.col("MovieID").isNotNull()).select("MovieID", "UserID")
    n_movies = rated.agg(F.approx_count_distinct("MovieID")).first()[0]
    default = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rated.repartition(max(default, -(-n_movies // sketches_per_task)), "MovieID")
    return dealt.groupBy("MovieID").agg(F.approx_count_distinct("UserID", relative_error).alias("approx_users"))


def approx_rating_quantiles_per_movie(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per movie id, the exact rating count and sketch-based median and 90th
    percentile, each an actual rating within 1/``accuracy`` in rank."""
    rated = ratings.filter(F.col("MovieID").isNotNull() & F.col("Rating").isNotNull())
    per_movie = rated.groupBy("MovieID").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("Rating", [0.5, 0.9], accuracy).alias("_q")
    )
    return per_movie.select("MovieID", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_most_rated_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movie ids with estimated counts."""
    return frequent_items(ratings, "MovieID", k).orderBy(F.col("n_est").desc(), F.col("MovieID").asc())


# The same results stated in SQL over the ratings table. Quartiles interpolate linearly
# (quantile_cont); the epoch is the raw Timestamp number.
def _describe_column_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count({column}) AS n, avg({column}) AS mean,
       stddev_samp({column}) AS std, CAST(min({column}) AS DOUBLE) AS min,
       quantile_cont({column}, 0.25) AS p25, quantile_cont({column}, 0.5) AS p50,
       quantile_cont({column}, 0.75) AS p75, CAST(max({column}) AS DOUBLE) AS max
FROM ratings"""


DESCRIBE_RATINGS_SQL = " UNION ALL ".join(_describe_column_sql(c) for c in RATING_COLUMNS)


def _profile_column_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count({column}) AS n,
       CAST(count_if({column} IS NULL) AS BIGINT) AS n_missing, avg({column}) AS mean,
       stddev_samp({column}) AS std, CAST(min({column}) AS DOUBLE) AS min,
       quantile_cont({column}, 0.25) AS p25, quantile_cont({column}, 0.5) AS p50,
       quantile_cont({column}, 0.75) AS p75, CAST(max({column}) AS DOUBLE) AS max,
       (SELECT CAST(count_if(({column} - s.m) / s.sd > 3) AS BIGINT) FROM ratings,
          (SELECT avg({column}) AS m, nullif(stddev_pop({column}), 0) AS sd FROM ratings) s) AS n_outliers
FROM ratings"""


RATINGS_EDA_PROFILE_SQL = " UNION ALL ".join(_profile_column_sql(c) for c in RATING_COLUMNS)

RATING_HISTOGRAM_SQL = """
WITH s AS (SELECT CASE WHEN min(Rating) = max(Rating) THEN min(Rating) - 0.5 ELSE CAST(min(Rating) AS DOUBLE) END AS lo,
                  CASE WHEN min(Rating) = max(Rating) THEN max(Rating) + 0.5 ELSE CAST(max(Rating) AS DOUBLE) END AS hi
           FROM ratings HAVING count(Rating) > 0),
     b AS (SELECT CAST(r.range AS INTEGER) AS bin, s.lo + r.range * (s.hi - s.lo) / 10 AS lo,
                  CASE WHEN r.range = 9 THEN s.hi ELSE s.lo + (r.range + 1) * (s.hi - s.lo) / 10 END AS hi
           FROM s, range(10) r)
SELECT b.bin, b.lo, b.hi,
       (SELECT count(*) FROM ratings WHERE Rating >= b.lo AND (Rating < b.hi OR (b.bin = 9 AND Rating <= b.hi))) AS n
FROM b
"""

NULL_COUNTS_SQL = """
SELECT 'movies' AS table_name, 'MovieId' AS column_name, CAST(count_if(MovieId IS NULL) AS BIGINT) AS n_missing FROM movies
UNION ALL SELECT 'movies', 'Title', CAST(count_if(Title IS NULL) AS BIGINT) FROM movies
UNION ALL SELECT 'movies', 'Genres', CAST(count_if(Genres IS NULL) AS BIGINT) FROM movies
UNION ALL SELECT 'ratings', 'UserID', CAST(count_if(UserID IS NULL) AS BIGINT) FROM ratings
UNION ALL SELECT 'ratings', 'MovieID', CAST(count_if(MovieID IS NULL) AS BIGINT) FROM ratings
UNION ALL SELECT 'ratings', 'Rating', CAST(count_if(Rating IS NULL) AS BIGINT) FROM ratings
UNION ALL SELECT 'ratings', 'Timestamp', CAST(count_if(Timestamp IS NULL) AS BIGINT) FROM ratings
"""

RATING_ZSCORES_SQL = """
SELECT r.*, (r.Rating - s.m) / s.sd AS Rating_z
FROM ratings r, (SELECT avg(Rating) AS m, nullif(stddev_pop(Rating), 0) AS sd FROM ratings) s
"""

RATING_OUTLIERS_SQL = """
SELECT r.UserID, r.MovieID, r.Rating, r.Timestamp
FROM ratings r,
     (SELECT avg(Rating) AS mr, nullif(stddev_pop(Rating), 0) AS sr,
             avg(Timestamp) AS mt, nullif(stddev_pop(Timestamp), 0) AS st FROM ratings) s
WHERE (r.Rating - s.mr) / s.sr > 3 OR (r.Timestamp - s.mt) / s.st > 3
"""

PREVIEW_RATINGS_SQL = """
SELECT * FROM ratings
ORDER BY UserID ASC NULLS LAST, MovieID ASC NULLS LAST, Timestamp ASC NULLS LAST, Rating ASC NULLS LAST
LIMIT 10
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'movies' AS table_name, count(*) AS n_rows FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'movie_lines', count(*) FROM movie_lines
UNION ALL SELECT 'rating_lines', count(*) FROM rating_lines
"""

SCAN_RATINGS_SQL = "SELECT UserID, MovieID, Rating, Timestamp FROM ratings"

SCAN_MOVIES_SQL = "SELECT MovieId, Title, Genres FROM movies"

MEAN_RATING_PER_MOVIE_SQL = "SELECT MovieID, avg(Rating) AS avg_rating FROM ratings WHERE MovieID IS NOT NULL GROUP BY MovieID"

RATING_VALUE_COUNTS_SQL = "SELECT Rating, count(*) AS n FROM ratings WHERE Rating IS NOT NULL GROUP BY Rating"

RATING_INSTANTS_SQL = "SELECT UserID, MovieID, Timestamp, make_timestamp(Timestamp * 1000000) AS rated_at FROM ratings"

RATING_DAYS_SQL = """
SELECT UserID, MovieID, Timestamp,
       CASE WHEN Timestamp IS NULL THEN NULL
            ELSE CAST(DATE '1970-01-01' + CAST(floor(Timestamp / 86400.0) AS INTEGER) AS DATE) END AS rated_on
FROM ratings
"""
