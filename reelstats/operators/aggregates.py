"""Grouped aggregations.

All of them are plain ``groupBy().agg()`` plans, so Spark aggregates
partially on the map side before shuffling on the key: a hot key (a
blockbuster movie, a bulk-import account) is reduced to one partial row per
input partition before it reaches a single reducer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.columns import exact_mean, exact_rounded_mean, exact_sum


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.IntegralType)


def rating_totals(df: DataFrame, key: str = "MovieID", value: str = "Rating") -> DataFrame:
    """Mergeable per-key totals: ``n, total, max_value, min_value``.

    Totals of two disjoint inputs combine by adding ``n`` and ``total`` and
    taking the max of maxima and min of minima, which lets incremental jobs
    fold new data into a history without rereading it.
    """
    v = F.col(value)
    total = F.sum(v.cast("long")) if _is_integral(df, value) else F.sum(v)
    return df.groupBy(key).agg(
        F.count(v).alias("n"),
        total.alias("total"),
        F.max(v).alias("max_value"),
        F.min(v).alias("min_value"),
    )


def summary_from_totals(n: Column, total: Column, integral: bool = True, scale: int = 2) -> Column:
    """Mean rounded half away from zero from mergeable totals."""
    if integral:
        return exact_rounded_mean(total, n, scale)
    return F.round(F.when(n > 0, total / n), scale).cast("double")


def rating_summary(df: DataFrame, key: str = "MovieID", value: str = "Rating", scale: int = 2) -> DataFrame:
    """Per key: ``max_rating, min_rating, avg_rating``.

    NULL values are ignored and a NULL key is a group of its own. The maximum
    and minimum keep the input type; the mean is exact and rounded half away
    from zero to ``scale`` decimals (41/40 gives 1.03, 25/8 gives 3.13).
    """
    integral = _is_integral(df, value)
    totals = rating_totals(df, key, value)
    return totals.select(
        key,
        F.col("max_value").alias("max_rating"),
        F.col("min_value").alias("min_rating"),
        summary_from_totals(F.col("n"), F.col("total"), integral, scale).alias("avg_rating"),
    )


def mean_of(value: Column | str, integral: bool = True) -> Column:
    """Aggregate mean; exact for integers (decimal sum, one final division)."""
    v = F.col(value) if isinstance(value, str) else value
    if integral:
        return exact_mean(exact_sum(v), F.count(v))
    return F.avg(v)


def group_mean(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Unweighted, unrounded mean of ``value`` per ``key``.

    Rows with a missing key are dropped and missing values skipped; a group
    whose values are all missing stays, with a NULL mean. NaN counts as
    missing.
    """
    v = F.col(value)
    if isinstance(df.schema[value].dataType, T.FractionalType):
        v = F.nanvl(v, F.lit(None))
    return df.na.drop(subset=[key]).groupBy(key).agg(F.avg(v).alias(name or value))


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per distinct non-NULL value of ``column``."""
    return df.na.drop(subset=[column]).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, n_rows`` for each named table, in one job.

    Every row counts, repeated rows and rows NULL in every column included.
    """
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
