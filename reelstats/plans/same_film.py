"""Movie ids that are probably one film listed twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import WHITESPACE_CLASS
from reelstats.operators.setjoin import similar_sets

MIN_SIMILARITY = 0.6
_YEAR = r"\(([0-9]{4})\)\z"


def _pieces(text: Column) -> Column:
    """The different three-character pieces of a text; a shorter text is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def same_film_candidates(movies: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of movie ids with nearly equal titles of the same year, or both without one.

    Titles are compared in lower case with white space evened out, by the share
    of three-character pieces that they have in common. A pair has one row,
    ``id_a`` below ``id_b``, with its most similar titles; of equally similar
    ones the smallest ``title_a``, then ``title_b``.
    """
    even = F.trim(F.regexp_replace(F.lower("Title"), f"{WHITESPACE_CLASS}+", " "))
    named = movies.filter(F.col("MovieId").isNotNull()).select("MovieId", "Title", even.alias("text"))
    named = named.select("MovieId", "Title", F.regexp_extract("text", _YEAR, 1).alias("year"), F.trim(F.regexp_replace("text", _YEAR, "")).alias("text"))
    # Of an id's titles that compare alike only the smallest can be shown.
    listed = named.filter("text != ''").groupBy("MovieId", "year", "text").agg(F.min("Title").alias("title")).checkpoint()
    texts = listed.select("year", "text").distinct().select(F.struct("year", "text").alias("id"), "year", _pieces(F.col("text")).alias("elements"))
    near = similar_sets(texts, min_similarity, within="year")
    both_ways = F.inline(F.array(*[F.struct(F.col(x).alias("of_a"), F.col(y).alias("of_b"), "similarity") for x, y in ("ab", "ba")]))
    equal = texts.select(F.col("id").alias("of_a"), F.col("id").alias("of_b"), F.lit(1.0).alias("similarity"))
    sides = [listed.select(F.col("MovieId").alias(f"id_{s}"), F.struct("year", "text").alias(f"of_{s}"), F.col("title").alias(f"title_{s}")) for s in "ab"]
    pairs = near.select(both_ways).unionByName(equal).join(sides[0], "of_a").join(sides[1], "of_b").filter("id_a < id_b")
    best = F.min(F.struct((-F.col("similarity")).alias("less"), "title_a", "title_b")).alias("best")
    return pairs.groupBy("id_a", "id_b").agg(best).select("id_a", "id_b", "best.title_a", "best.title_b", (-F.col("best.less")).alias("similarity"))
