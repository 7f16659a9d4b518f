"""Text expressions and small helpers shared by the operators of this package."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space separates words; every other character belongs to one.
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Number of words in the text, 0 for NULL."""
    return F.regexp_count(or_empty(text), F.lit(WORD)).cast("long")


def partitions_for(rows: int, per_partition: int, df: DataFrame) -> int:
    """Partitions so that each holds about ``per_partition`` rows, at least the session's number."""
    return max(-(-rows // per_partition), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def row_key(docs: DataFrame) -> Column:
    """A key that rows of ``docs`` share only if they are copies of each other, whatever their ids; it sorts by id."""
    comparable = [name for name, kind in docs.dtypes if "map<" not in kind]
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*comparable).alias("content"))
