"""Declared schemas of the lake, each written once.

The raw layer is headerless ``::``-delimited text; the cleaned layer binds
these schemas by position. The bulk tables (``movies``, ``ratings``) carry
64-bit ids, the cleaned tables 32-bit ids as the text format defines them.
"""

from pyspark.sql import types as T

# Raw catalogue text: MovieId::Title::Genres
MOVIE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("MovieId", T.IntegerType()),
        T.StructField("Title", T.StringType()),
        T.StructField("Genres", T.StringType()),
    ]
)

# Raw rating text: UserID::MovieID::Rating::Timestamp (epoch seconds)
RATING_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("UserID", T.IntegerType()),
        T.StructField("MovieID", T.IntegerType()),
        T.StructField("Rating", T.IntegerType()),
        T.StructField("Timestamp", T.LongType()),
    ]
)

# Cleaned layer: the rating time is stored as a timestamp, not an epoch.
MOVIES_CLEANED_SCHEMA = MOVIE_TEXT_SCHEMA
RATINGS_CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("UserID", T.IntegerType()),
        T.StructField("MovieID", T.IntegerType()),
        T.StructField("Rating", T.IntegerType()),
        T.StructField("Timestamp", T.TimestampType()),
    ]
)

# Bulk tables as delivered.
MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("MovieId", T.LongType()),
        T.StructField("Title", T.StringType()),
        T.StructField("Genres", T.StringType()),
    ]
)
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("UserID", T.LongType()),
        T.StructField("MovieID", T.LongType()),
        T.StructField("Rating", T.IntegerType()),
        T.StructField("Timestamp", T.LongType()),
    ]
)

# Raw deliveries, one row per text line of a delivered file.
MOVIE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
    ]
)
RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
