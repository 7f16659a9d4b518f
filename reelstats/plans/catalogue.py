"""Catalogue maintenance: repeated ids and shared titles, merging delivered
corrections and new movies, the change log of corrections, and movies that
were rated before they were listed.

The latest delivered line per movie id is picked with ``max_by`` over the
line's (received_at, source_file, line_no) key: an aggregate that combines
partially on the map side, so a movie corrected in every file does not
gather all its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.operators.asof import as_of_join
from reelstats.session import checkpoint_root
from reelstats.sources.lines import parse_movie_lines
from reelstats.sources.tables import write_table

def _line_order():
    """Delivery order of a line: arrival time, then file name, then line number."""
    return F.struct("received_at", "source_file", "line_no")


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Ids listed more than once, with their distinct non-NULL titles sorted."""
    per_id = movies.groupBy("MovieId").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("Title")).alias("titles")
    )
    repeated = per_id.filter(F.col("n_rows") >= 2)
    return repeated.select("MovieId", "n_rows", F.size("titles").cast("long").alias("n_titles"), "titles")


def shared_title_movies(movies: DataFrame) -> DataFrame:
    """Non-NULL titles used by two or more distinct ids, with the sorted ids.

    Pairs are made distinct before collecting, so each list holds distinct ids.
    """
    pairs = movies.filter(F.col("Title").isNotNull()).select("Title", "MovieId").distinct()
    per_title = pairs.groupBy("Title").agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("MovieId")).alias("ids"))
    return per_title.filter(F.col("n_ids") >= 2)


def parsed_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Delivered catalogue lines with a valid id, parsed and kept with their
    line metadata; ``MovieId`` widened to BIGINT to match the catalogue."""
    parsed = parse_movie_lines(lines, keep=("source_file", "received_at", "line_no"))
    return parsed.filter(F.col("MovieId").isNotNull()).withColumn("MovieId", F.col("MovieId").cast("long"))


def latest_listings(lines: DataFrame) -> DataFrame:
    """Per delivered id the fields of its latest line: ``MovieId, Title,
    Genres, first_listed``."""
    parsed = parsed_catalogue_lines(lines)
    per_id = parsed.groupBy("MovieId").agg(
        F.max_by(F.struct("Title", "Genres"), _line_order()).alias("_latest"),
        F.min("received_at").alias("first_listed"),
    )
    return per_id.select("MovieId", "_latest.Title", "_latest.Genres", "first_listed")


def merge_movie_catalogue(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert delivered lines into the catalogue; the latest line wins per id.

    Every delivered id gets exactly one row from its latest line; catalogue
    rows of ids no line mentions stay as they are, repeats included. Merging
    the same lines again changes nothing.
    """
    latest = latest_listings(lines).select("MovieId", "Title", "Genres")
    ids = latest.select(F.col("MovieId").alias("_delivered_id"))
    untouched = movies.join(ids, movies["MovieId"] == ids["_delivered_id"], "left_anti")
    return untouched.select("MovieId", "Title", "Genres").unionByName(latest)


def merge_catalogue_table(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """Merge delivered lines into the stored catalogue table at ``path`` in place.

    The merged rows are checkpointed to the shared checkpoint folder first,
    which cuts their lineage from the table about to be replaced; the table
    is then overwritten. Rerunning with the same lines leaves it unchanged.
    """
    checkpoint_root(spark)
    merged = merge_movie_catalogue(spark.read.parquet(path), lines).checkpoint(eager=True)
    write_table(merged, path)
    return spark.read.parquet(path)


def movie_title_changes(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delivered line and listed row of its id whose title or
    genres differ; NULL equals NULL and differs from any text."""
    parsed = parsed_catalogue_lines(lines).select(
        F.col("MovieId").alias("_line_id"),
        F.col("Title").alias("new_title"),
        F.col("Genres").alias("new_genres"),
        "source_file",
        "line_no",
    )
    listed = movies.select("MovieId", F.col("Title").alias("old_title"), F.col("Genres").alias("old_genres"))
    joined = parsed.join(listed, parsed["_line_id"] == listed["MovieId"], "inner")
    changed = ~(F.col("old_title").eqNullSafe(F.col("new_title")) & F.col("old_genres").eqNullSafe(F.col("new_genres")))
    return joined.filter(changed).select(
        "MovieId", "old_title", "old_genres", "new_title", "new_genres", "source_file", "line_no"
    )


def movie_catalogue_history(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of every movie with the period in which it was current.

    The catalogue's row is the first version, since always; of several rows
    the smallest title, then genres, counts. A delivery starts a version where
    it changes title or genres; of lines that arrive together the last counts.
    The current version has no ``valid_to``.
    """
    # NULL sorts last, hence the flags in front.
    smallest = F.min(F.struct(F.col("Title").isNull(), "Title", F.col("Genres").isNull(), "Genres")).alias("_fields")
    listed = movies.groupBy("MovieId").agg(smallest)
    listed = listed.select("MovieId", F.lit(None).cast("timestamp").alias("valid_from"), "_fields.Title", "_fields.Genres")
    delivered = parsed_catalogue_lines(lines).groupBy("MovieId", F.col("received_at").alias("valid_from"))
    delivered = delivered.agg(F.max_by(F.struct("Title", "Genres"), F.struct("source_file", "line_no")).alias("_fields"))
    states = listed.unionByName(delivered.select("MovieId", "valid_from", "_fields.Title", "_fields.Genres"))
    in_order = Window.partitionBy("MovieId").orderBy(F.col("valid_from").asc_nulls_first())
    fields = F.struct("Title", "Genres")
    begins = (F.row_number().over(in_order) == 1) | ~fields.eqNullSafe(F.lag(fields).over(in_order))
    versions = states.withColumn("_begins", begins).filter("_begins")
    return versions.select(
        "MovieId",
        F.row_number().over(in_order).alias("version"),
        "Title",
        "Genres",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def rating_titles_at_time(ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Cleaned ratings with ``version``, ``Title`` and ``Genres`` of their movie when they were made.

    ``history`` is that of ``movie_catalogue_history``. A rating made at the
    instant in which a version began gets that version; without a movie, a time
    or a version by then, all three are NULL.
    """
    versions = history.select(F.col("MovieId").alias("MovieID"), "valid_from", "version", "Title", "Genres")
    return as_of_join(ratings, versions, "MovieID", "Timestamp", "valid_from")


def late_catalogued_movies(ratings: DataFrame, movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids added by deliveries, absent from the catalogue, already rated:
    ``MovieId, Title, n_ratings, first_listed``."""
    latest = latest_listings(lines)
    listed = movies.select(F.col("MovieId").alias("_listed_id")).distinct()
    new_ids = latest.join(listed, latest["MovieId"] == listed["_listed_id"], "left_anti")
    rated = (
        ratings.filter(F.col("MovieID").isNotNull())
        .groupBy(F.col("MovieID").alias("_rated_id"))
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    joined = new_ids.join(rated, new_ids["MovieId"] == rated["_rated_id"], "inner")
    return joined.select("MovieId", "Title", "n_ratings", "first_listed")


# The same results stated in SQL over tables named movies, ratings and movie_lines. The
# parsed-lines view is built in the test with the same parsing rules.
DUPLICATE_MOVIE_IDS_SQL = """
SELECT MovieId, count(*) AS n_rows, CAST(len(list_sort(list_distinct(list(Title)))) AS BIGINT) AS n_titles,
       list_sort(list_distinct(list(Title))) AS titles
FROM movies GROUP BY MovieId HAVING count(*) >= 2
"""

SHARED_TITLE_MOVIES_SQL = """
SELECT Title, count(DISTINCT MovieId) AS n_ids, list_sort(list_distinct(list(MovieId))) AS ids
FROM movies WHERE Title IS NOT NULL GROUP BY Title HAVING count(DISTINCT MovieId) >= 2
"""
