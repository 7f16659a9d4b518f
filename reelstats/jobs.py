"""Runnable jobs over a folder of tables.

Each function takes a session and a folder holding ``<name>.parquet``
tables (``movies``, ``ratings``, ``movie_lines``, ``rating_lines``), runs
one job end to end and returns its result as a DataFrame. Jobs that publish
a table keep it in the lake folder (``reelstats.session.lake_dir``), where each
run replaces the one before, and return the table as written.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.columns import epoch_to_date, epoch_to_timestamp
from reelstats.operators import aggregates
from reelstats.plans import catalogue as catalogue_plans
from reelstats.plans import concerted as concerted_plans
from reelstats.plans import factors as factor_plans
from reelstats.plans import genres as genre_plans
from reelstats.plans import lake as lake_plans
from reelstats.plans import models as model_plans
from reelstats.plans import movies as movie_plans
from reelstats.plans import periods as period_plans
from reelstats.plans import profile as profile_plans
from reelstats.plans import quality as quality_plans
from reelstats.plans import reception as reception_plans
from reelstats.plans import reports as report_plans
from reelstats.plans import retention as retention_plans
from reelstats.plans import same_film as same_film_plans
from reelstats.plans import sequences as sequence_plans
from reelstats.plans import sessions as session_plans
from reelstats.plans import similar as similar_plans
from reelstats.plans import strengths as strength_plans
from reelstats.schemas import RATINGS_SCHEMA
from reelstats.session import lake_dir, load, scratch_dir, table_path
from reelstats.sources.lines import parse_rating_lines
from reelstats.sources.tables import read_table, row_count_frame, write_table

log = logging.getLogger(__name__)


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "movies")


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "ratings")


def _publish(spark: SparkSession, tables_dir: str, df: DataFrame, name: str) -> DataFrame:
    path = f"{lake_dir(spark, tables_dir, name)}/{name}.parquet"
    n = write_table(df, path)
    log.info("wrote %d rows to %s", n, path)
    return spark.read.parquet(path)


def movie_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``movies_statistics``: every listing with max, min and rounded mean rating."""
    path = f"{lake_dir(spark, tables_dir, 'movies_statistics')}/movies_statistics.parquet"
    lake_plans.publish_movie_statistics(_movies(spark, tables_dir), _ratings(spark, tables_dir), path)
    return spark.read.parquet(path)


def user_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``users_top_three_movies``: each user's three best-rated titles."""
    top = movie_plans.user_top_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir))
    return _publish(spark, tables_dir, top, "users_top_three_movies")


def user_top_movies_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three best-rated movies with place and movie id."""
    return movie_plans.user_top_movies_ranked(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie id: max, min and rounded mean rating."""
    return aggregates.rating_summary(_ratings(spark, tables_dir).select("MovieID", "Rating"))


def top_three_ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three best rating rows with all their columns."""
    return movie_plans.top_ratings_per_user(_ratings(spark, tables_dir), 3, with_time=True)


def rank_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with its distinct place in the user's list."""
    return movie_plans.rank_user_ratings(_ratings(spark, tables_dir))


def movie_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release year at the end of every catalogue title."""
    return movie_plans.release_years(_movies(spark, tables_dir))


def rating_by_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the movies' rounded mean ratings per release year."""
    stats = movie_plans.movie_statistics(_movies(spark, tables_dir), _ratings(spark, tables_dir))
    return movie_plans.rating_by_release_year(stats)


def _top_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_plans.user_top_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def favoured_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every title appears in users' top-three lists."""
    return movie_plans.favoured_title_counts(_top_lists(spark, tables_dir))


def most_favoured_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten titles most often in users' top-three lists."""
    return movie_plans.most_favoured_titles(_top_lists(spark, tables_dir))


def _movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "movie_lines")


def _rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "rating_lines")


# Lake jobs.


def clean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw catalogue deliveries into ``movies_cleaned``."""
    path = f"{lake_dir(spark, tables_dir, 'clean_movies')}/movies_cleaned.parquet"
    lake_plans.clean_movies(_movie_lines(spark, tables_dir), path)
    return spark.read.parquet(path)


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw rating feed into ``ratings_cleaned``."""
    path = f"{lake_dir(spark, tables_dir, 'clean_ratings')}/ratings_cleaned.parquet"
    lake_plans.clean_ratings(_rating_lines(spark, tables_dir), path)
    return spark.read.parquet(path)


def lake_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the four lake tables from the raw deliveries; rows per table."""
    counts = lake_plans.refresh_lake(
        spark,
        table_path(tables_dir, "movie_lines"),
        table_path(tables_dir, "rating_lines"),
        lake_dir(spark, tables_dir, "lake_refresh"),
    )
    return row_count_frame(spark, counts)


def single_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the catalogue as exactly one Parquet part file."""
    path = f"{lake_dir(spark, tables_dir, 'export')}/movies.parquet"
    n = lake_plans.export_single_file(_movies(spark, tables_dir), path)
    log.info("exported %d catalogue rows to one file", n)
    return spark.read.parquet(path)


def scan_lines_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw feeds split into fields with types inferred from the data."""
    return lake_plans.infer_feeds(_movie_lines(spark, tables_dir), _rating_lines(spark, tables_dir), ("source_file", "line_no"))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each input table."""
    names = ["movies", "ratings", "movie_lines", "rating_lines"]
    return profile_plans.table_row_counts({n: load(spark, tables_dir, n) for n in names})


# Catalogue maintenance.


def merge_movie_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert delivered catalogue lines into a lake copy of the catalogue."""
    path = f"{scratch_dir(spark, 'catalogue')}/movies.parquet"
    write_table(_movies(spark, tables_dir), path)
    return catalogue_plans.merge_catalogue_table(spark, path, _movie_lines(spark, tables_dir))


def movie_title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines that change the title or genres of a listed movie."""
    return catalogue_plans.movie_title_changes(_movies(spark, tables_dir), _movie_lines(spark, tables_dir))


def movie_catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every movie's title and genres, with its period."""
    return catalogue_plans.movie_catalogue_history(_movies(spark, tables_dir), _movie_lines(spark, tables_dir))


def late_catalogued_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movies that only later deliveries add to the catalogue."""
    return catalogue_plans.late_catalogued_movies(
        _ratings(spark, tables_dir), _movies(spark, tables_dir), _movie_lines(spark, tables_dir)
    )


def duplicate_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids listed more than once, with their titles."""
    return catalogue_plans.duplicate_movie_ids(_movies(spark, tables_dir))


def shared_title_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles shared by several movie ids."""
    return catalogue_plans.shared_title_movies(_movies(spark, tables_dir))


# Data quality.


def validate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with the first failed check; valid rows and a quarantine written."""
    validated = quality_plans.validate_ratings(_ratings(spark, tables_dir), _movies(spark, tables_dir))
    return _split_valid(spark, validated, "ratings")


def validate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with the first failed check; valid rows and a quarantine written."""
    validated = quality_plans.validate_movies(_movies(spark, tables_dir))
    return _split_valid(spark, validated, "movies")


def _split_valid(spark: SparkSession, validated: DataFrame, name: str) -> DataFrame:
    """Write two tables, ``<name>_valid`` and ``<name>_quarantine``, and return both together."""
    root = scratch_dir(spark, f"validated_{name}")
    validated = validated.checkpoint()
    parts = {"valid": validated.filter("reason is null"), "quarantine": validated.filter("reason is not null")}
    for part, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{root}/{name}_{part}.parquet")
    stored = spark.read.schema(validated.schema).parquet(*[f"{root}/{name}_{part}.parquet" for part in parts])
    for row in quality_plans.reason_counts(stored).collect():
        log.info("%s %s: %d rows", name, row["reason"] or "valid", row["n_rows"])
    return stored.select(*validated.columns)


def rating_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered rating file: blank, malformed and good lines."""
    return quality_plans.rating_line_errors(_rating_lines(spark, tables_dir))


def feed_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered rating file: how late or early its events are."""
    return quality_plans.feed_latency_report(_rating_lines(spark, tables_dir))


def duplicate_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of repetition in the ratings history."""
    return quality_plans.duplicate_rating_report(_ratings(spark, tables_dir))


def latest_rating_per_user_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rating of every user for every movie."""
    return quality_plans.latest_rating_per_user_movie(_ratings(spark, tables_dir))


# Reports.


def ratings_per_utc_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and mean score per UTC day."""
    return report_plans.ratings_per_utc_day(_ratings(spark, tables_dir))


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, raters and mean valid score per UTC month."""
    return report_plans.monthly_rating_trend(_ratings(spark, tables_dir))


def ratings_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating activity per UTC hour of the day."""
    return report_plans.ratings_by_hour_of_day(_ratings(spark, tables_dir))


def movie_rating_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie and year: ratings, mean and running total."""
    return report_plans.movie_rating_timeline(_ratings(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: volume, generosity, bias and active period."""
    return report_plans.user_activity_summary(_ratings(spark, tables_dir))


def user_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month in which users began: the share still rating in every later month."""
    return retention_plans.user_cohort_retention(_ratings(spark, tables_dir))


def movie_star_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: counts of each star value."""
    return report_plans.movie_star_distribution(_ratings(spark, tables_dir))


def movie_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated movie: ratings, raters, popularity rank, catalogue presence."""
    return report_plans.movie_popularity(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalogue."""
    return report_plans.orphan_ratings(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue listings without any rating."""
    return report_plans.unrated_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def top_movies_min_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-rated movies with at least 100 valid ratings."""
    return report_plans.top_movies_min_votes(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def most_polarising_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies with the widest spread of valid ratings."""
    return report_plans.most_polarising_movies(_ratings(spark, tables_dir))


def release_year_rating_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of all ratings per release year."""
    return report_plans.release_year_rating_weighted(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def best_movie_per_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-rated listing per release year."""
    return report_plans.best_movie_per_release_year(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def genre_rating_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: movies, ratings and mean rating."""
    return genre_plans.genre_rating_statistics(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def genre_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best-rated movies per genre."""
    return genre_plans.genre_top_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def user_genre_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and genre: ratings, mean and share."""
    return genre_plans.user_genre_preferences(_ratings(spark, tables_dir), _movies(spark, tables_dir))


# Profiling and sketches.


def describe_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the ratings columns with exact quartiles."""
    return profile_plans.describe_ratings(_ratings(spark, tables_dir))


def approx_describe_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the ratings columns with sketch quartiles."""
    return profile_plans.describe_ratings(_ratings(spark, tables_dir), exact=False)


def ratings_eda_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics, missing values and outlier counts per ratings column."""
    return profile_plans.ratings_eda_profile(_ratings(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings in ten equal-width bins."""
    return profile_plans.rating_histogram(_ratings(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the catalogue and the ratings."""
    return profile_plans.catalogue_null_counts(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def rating_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with its whole-table z-score."""
    return profile_plans.rating_zscores(_ratings(spark, tables_dir))


def rating_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows more than three deviations above the mean in score or time."""
    return profile_plans.rating_outliers(_ratings(spark, tables_dir))


def preview_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable ten-row preview of the ratings."""
    return profile_plans.preview_ratings(_ratings(spark, tables_dir))


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return profile_plans.approx_distinct_raters_per_movie(_ratings(spark, tables_dir))


def approx_rating_quantiles_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median and 90th percentile rating per movie."""
    return profile_plans.approx_rating_quantiles_per_movie(_ratings(spark, tables_dir))


def approx_most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most-rated movies from a one-pass frequent-items sketch."""
    return profile_plans.approx_most_rated_movies(_ratings(spark, tables_dir))


# Rating models.


def rating_model_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each user's latest valid rating from a model of the earlier ones."""
    predictions, mean = model_plans.holdout_predictions(_ratings(spark, tables_dir))
    path = f"{scratch_dir(spark, 'holdout')}/predictions.parquet"
    write_table(predictions, path)
    stored = spark.read.parquet(path)
    errors = model_plans.errors_beside_mean(stored, mean).first()
    log.info("held-out RMSE %.4f against %.4f for the mean (ratio %.3f)", errors[0], errors[1], errors[2])
    return stored


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated catalogue movies per user with the highest predicted rating."""
    return model_plans.movie_recommendations(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def rating_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: held-out RMSE of the rating model, of the training mean, and their ratio."""
    predictions, mean = model_plans.holdout_predictions(_ratings(spark, tables_dir))
    return model_plans.errors_beside_mean(predictions, mean)


# Building blocks run on their own over the tables.


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue read with its stored schema."""
    return read_table(spark, table_path(tables_dir, "movies"))


def scan_parquet_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings read against the declared ratings schema."""
    return read_table(spark, table_path(tables_dir, "ratings"), RATINGS_SCHEMA)


def sink_parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings written twice to one lake path; the second write replaces the first."""
    path = f"{scratch_dir(spark, 'sink')}/ratings.parquet"
    for _ in range(2):
        n = write_table(_ratings(spark, tables_dir), path)
    log.info("ratings table holds %d rows", n)
    return spark.read.parquet(path)


def mean_rating_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean rating per movie id, NULL ids dropped."""
    return aggregates.group_mean(_ratings(spark, tables_dir), "MovieID", "Rating", "avg_rating")


def rating_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per distinct non-NULL score."""
    return aggregates.value_counts(_ratings(spark, tables_dir), "Rating", "n")


def rating_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with its epoch as a UTC instant."""
    r = _ratings(spark, tables_dir)
    return r.select("UserID", "MovieID", "Timestamp", epoch_to_timestamp("Timestamp").alias("rated_at"))


def rating_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with the UTC calendar day of its epoch."""
    r = _ratings(spark, tables_dir)
    return r.select("UserID", "MovieID", "Timestamp", epoch_to_date("Timestamp").alias("rated_on"))


def user_rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's rating sessions: bursts with no pause over 30 minutes."""
    return session_plans.user_rating_sessions(_ratings(spark, tables_dir))


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, the ten others whose admirers overlap most with its own."""
    return similar_plans.similar_movies(_ratings(spark, tables_dir))


def personal_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated catalogue movies per user that fit the user's own taste."""
    return factor_plans.personal_recommendations(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def factor_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: held-out error of the personal rating model, of its biases alone, and their ratio."""
    return factor_plans.factor_model_evaluation(_ratings(spark, tables_dir))


def rating_titles_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating of the feed with its movie's title and genres at the time of rating."""
    history = catalogue_plans.movie_catalogue_history(_movies(spark, tables_dir), _movie_lines(spark, tables_dir))
    return catalogue_plans.rating_titles_at_time(parse_rating_lines(_rating_lines(spark, tables_dir)), history)


def same_film_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of movie ids that are probably one film listed twice."""
    return same_film_plans.same_film_candidates(_movies(spark, tables_dir))


def movie_reception_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie's history cut into phases of steady reception."""
    return reception_plans.movie_reception_changes(_ratings(spark, tables_dir))


def concerted_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who keep giving the same movies the same score in the same hour as others."""
    return concerted_plans.concerted_raters(_ratings(spark, tables_dir))


def movie_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie's strength by how users place it against the others they rated."""
    return strength_plans.movie_strengths(_ratings(spark, tables_dir))


def liked_movie_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in which at least a tenth of the users come to like the same movies."""
    return sequence_plans.liked_movie_sequences(_ratings(spark, tables_dir))


def movie_summary_any_period(
    spark: SparkSession, tables_dir: str, first_day: date = date(2001, 1, 1), last_day: date = date(2001, 12, 31)
) -> DataFrame:
    """Store a summary per movie and day, and answer for a range of days from them."""
    path = f"{scratch_dir(spark, 'daily_summaries')}/movie_days.parquet"
    period_plans.store_daily_summaries(_ratings(spark, tables_dir), path)
    return period_plans.movie_summary(spark, path, first_day, last_day)
