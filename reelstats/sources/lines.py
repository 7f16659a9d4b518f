"""Parsing raw ``::``-delimited deliveries held one text line per row.

Both feeds share the rules: drop one trailing carriage return and one
leading byte-order mark, skip lines that are then blank, split at every
``::`` from the left with no quoting, bind fields by position, turn empty
or missing fields into NULL and ignore extra fields. An integer field is
read only when it is an optional '-' and digits that fit the type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.columns import epoch_to_timestamp, is_blank, strict_int
from reelstats.schemas import MOVIE_TEXT_SCHEMA, RATING_TEXT_SCHEMA
from reelstats.sources.files import read_lines

FIELD_SEPARATOR = "::"
CATALOGUE_CHARSET = "ISO-8859-1"

# Line metadata carried next to the parsed fields when asked for.
LINE_METADATA = ("source_file", "received_at", "line_no")


def strip_line(text: Column | str) -> Column:
    """Remove one leading U+FEFF and one trailing carriage return."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, r"\A\x{FEFF}|\r\z", "")


def _field(fields: Column, position: int) -> Column:
    """Field at a 0-based position; missing or empty fields are NULL."""
    return F.nullif(F.get(fields, position), F.lit(""))


def parse_delimited(
    lines: DataFrame, schema: T.StructType, separator: str = FIELD_SEPARATOR, charset: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per non-blank line of ``lines``, its fields bound to ``schema`` by position.

    Repeated lines stay. ``line`` is text, or bytes in ``charset`` (UTF-8 if
    none is given); ``keep`` names columns of ``lines`` to carry in front of
    the fields. A field that doesn't fit its type is NULL.
    """
    text = F.decode("line", charset) if charset else F.col("line").cast("string")
    stripped = lines.select(*keep, strip_line(text).alias("_text")).filter(~is_blank("_text"))
    # One more element than there are fields holds whatever follows.
    fields = F.split("_text", rf"\Q{separator}\E", len(schema) + 1)

    def typed(position: int, dtype: T.DataType) -> Column:
        field = _field(fields, position)
        if isinstance(dtype, T.IntegralType):
            return strict_int(field, dtype.simpleString())
        return field if isinstance(dtype, T.StringType) else field.try_cast(dtype)

    return stripped.select(*keep, *[typed(i, f.dataType).alias(f.name) for i, f in enumerate(schema)])


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, separator: str = FIELD_SEPARATOR, charset: str | None = None
) -> DataFrame:
    """The text files at ``path`` as a table with ``schema``, by the rules of ``parse_delimited``."""
    return parse_delimited(read_lines(spark, path), schema, separator, charset)


def parse_movie_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Catalogue lines (bytes, ISO-8859-1) to ``MovieId INT, Title, Genres``."""
    return parse_delimited(lines, MOVIE_TEXT_SCHEMA, charset=CATALOGUE_CHARSET, keep=keep)


def parse_rating_fields(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rating lines to ``UserID, MovieID, Rating INT`` and the ``epoch`` BIGINT."""
    return parse_delimited(lines, RATING_TEXT_SCHEMA, keep=keep).withColumnRenamed("Timestamp", "epoch")


def parse_rating_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rating lines to the cleaned schema: ``UserID, MovieID, Rating INT,
    Timestamp TIMESTAMP`` (the UTC instant of the epoch seconds)."""
    fields = parse_rating_fields(lines, keep)
    return fields.select(
        *keep,
        "UserID",
        "MovieID",
        "Rating",
        epoch_to_timestamp("epoch").alias("Timestamp"),
    )


def rating_line_status(lines: DataFrame) -> DataFrame:
    """Classify every rating line as ``blank``, ``bad`` or ``ok``.

    A line is ok when it has exactly four fields, each an optional '-' and
    digits, the first three within 32 bits and the fourth within 64 bits.
    """
    text = strip_line(F.col("line"))
    # A fifth element means more than four fields, which is malformed.
    fields = F.split(text, FIELD_SEPARATOR, 5)
    well_formed = (
        (F.size(fields) == 4)
        & strict_int(F.get(fields, 0), "int").isNotNull()
        & strict_int(F.get(fields, 1), "int").isNotNull()
        & strict_int(F.get(fields, 2), "int").isNotNull()
        & strict_int(F.get(fields, 3), "long").isNotNull()
    )
    status = F.when(is_blank(text), "blank").when(well_formed, "ok").otherwise("bad")
    return lines.withColumn("status", status)
