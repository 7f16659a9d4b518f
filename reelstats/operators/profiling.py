"""Profiling operators, generic over any table: summary statistics,
histograms, missing-value counts, z-scores and upper-tail outliers.

Whole-column statistics are one aggregate row joined back with a broadcast
of that single row; no unpartitioned window ever moves a column into one
task. NaN counts as missing in floating-point columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.columns import exact_mean, exact_sum
from reelstats.operators.quantiles import distinct_value_counts, quantiles_from_counts

QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_COLUMNS = ["column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max"]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _is_fractional(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.FractionalType)


def value_of(df: DataFrame, column: str) -> Column:
    """The column with NaN turned into NULL for floating-point types."""
    c = F.col(column)
    if _is_fractional(df, column):
        return F.nanvl(c, F.lit(None).cast("double"))
    return c


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_mean(df: DataFrame, column: str) -> Column:
    """Aggregate mean: exact decimal sum for integers, ``avg`` otherwise."""
    v = value_of(df, column)
    if _is_fractional(df, column):
        return F.avg(v)
    return exact_mean(exact_sum(v), F.count(v))


def _per_column_rows(one_row: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Reshape ``<field>__<column>`` columns of a one-row frame into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, c in enumerate(columns)
    ]
    return one_row.select(F.inline(F.array(*structs)))


def _column_stats(df: DataFrame, columns: Sequence[str], exact: bool, accuracy: int) -> DataFrame:
    """One pass: per column ``rows, n, mean, std, sd_pop, min, max`` (and
    sketch quartiles unless ``exact``), one row per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = value_of(df, c)
        aggs += [
            F.count(v).alias(f"n__{i}"),
            column_mean(df, c).alias(f"mean__{i}"),
            F.stddev_samp(v).alias(f"std__{i}"),
            F.stddev_pop(v).alias(f"sd_pop__{i}"),
            F.min(v).cast("double").alias(f"min__{i}"),
            F.max(v).cast("double").alias(f"max__{i}"),
        ]
        if not exact:
            approx = F.percentile_approx(v, list(QUARTILES), accuracy)
            aggs += [approx[k].cast("double").alias(f"p{int(q * 100)}__{i}") for k, q in enumerate(QUARTILES)]
    fields = ["n", "mean", "std", "sd_pop", "min", "max"] + ([] if exact else ["p25", "p50", "p75"])
    one_row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, c in enumerate(columns)
    ]
    return one_row.select(F.inline(F.array(*structs)))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    as_double = df.select(*[value_of(df, c).cast("double").alias(c) for c in columns])
    return as_double.unpivot([], list(columns), "column_name", "value")


def _exact_quartiles(counts: DataFrame) -> DataFrame:
    return quantiles_from_counts(counts, QUARTILES).select(
        "column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per column: non-NULL count, mean, sample deviation, min, quartiles, max.

    Quartiles interpolate linearly between closest ranks (1, 2, 4, 5 give
    1.75, 3 and 4.25). ``exact=False`` takes them from a mergeable
    approximate sketch instead, each within 1/``accuracy`` in rank.
    """
    columns = list(columns or numeric_columns(df))
    stats = _column_stats(df, columns, exact, accuracy)
    if exact:
        counts = distinct_value_counts(_long_values(df, columns))
        stats = stats.join(_exact_quartiles(counts), "column_name", "left")
    return stats.select(*DESCRIBE_COLUMNS)


def profile_columns(df: DataFrame, columns: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Per column: summary statistics with exact quartiles, missing values
    and upper-tail z-score outliers (z above ``threshold``, population sd).

    Two passes over ``df``: one aggregate for the moments and one for the
    distinct-value counts, from which quartiles and tail counts both follow.
    """
    columns = list(columns)
    stats = _column_stats(df, columns, True, 0)
    counts = distinct_value_counts(_long_values(df, columns))
    quartiles = _exact_quartiles(counts)
    moments = stats.select("column_name", "mean", "sd_pop")
    z = (F.col("value") - F.col("mean")) / F.col("sd_pop")
    tails = (
        counts.join(F.broadcast(moments), "column_name")
        .groupBy("column_name")
        .agg(F.sum(F.when((F.col("sd_pop") > 0) & (z > threshold), F.col("_cnt")).otherwise(F.lit(0))).alias("n_outliers"))
    )
    joined = stats.join(quartiles, "column_name", "left").join(tails, "column_name", "left")
    return joined.select(
        "column_name",
        "n",
        (F.col("rows") - F.col("n")).alias("n_missing"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
    )


def zscore_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: whole-table mean ``<c>__mean`` and population deviation ``<c>__sd``."""
    aggs = []
    for c in columns:
        aggs += [column_mean(df, c).alias(f"{c}__mean"), F.stddev_pop(value_of(df, c)).alias(f"{c}__sd")]
    return df.agg(*aggs)


def _z(df: DataFrame, column: str) -> Column:
    sd = F.col(f"{column}__sd")
    diff = value_of(df, column).cast("double") - F.col(f"{column}__mean")
    return F.when(sd > 0, diff / sd)


def with_zscores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<c>_z = (c - mean) / population sd`` for each column.

    NULL where the value is missing, and in every row when the deviation
    is zero or the column has no values.
    """
    stats = zscore_stats(df, columns)
    joined = df.crossJoin(F.broadcast(stats))
    return joined.select(*df.columns, *[_z(df, c).alias(f"{c}_z") for c in columns])


def outliers(df: DataFrame, columns: Sequence[str], threshold: float = 3.0, two_sided: bool = False) -> DataFrame:
    """Whole rows where any listed column has z strictly above ``threshold``
    (or ``|z|`` above it with ``two_sided``)."""
    stats = zscore_stats(df, columns)
    joined = df.crossJoin(F.broadcast(stats))
    condition = F.lit(False)
    for c in columns:
        z = _z(df, c)
        hit = F.abs(z) > threshold if two_sided else z > threshold
        condition = condition | F.coalesce(hit, F.lit(False))
    return joined.filter(condition).select(*df.columns)


def outlier_counts(df: DataFrame, columns: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Per column: rows whose upper-tail z is strictly above ``threshold``."""
    stats = zscore_stats(df, columns)
    joined = df.crossJoin(F.broadcast(stats))
    one_row = joined.agg(*[F.count_if(_z(df, c) > threshold).alias(f"n_outliers__{i}") for i, c in enumerate(columns)])
    return _per_column_rows(one_row, columns, ["n_outliers"])


def missing_counts(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column: rows where it is NULL (or NaN): ``[table_name,] column_name, n_missing``."""
    columns = df.columns
    one_row = df.agg(*[F.count_if(is_missing(df, c)).alias(f"n_missing__{i}") for i, c in enumerate(columns)])
    rows = _per_column_rows(one_row, columns, ["n_missing"])
    if table_name is None:
        return rows
    return rows.select(F.lit(table_name).alias("table_name"), "column_name", "n_missing")


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, n_missing`` for every column of every table."""
    frames = [missing_counts(df, name) for name, df in tables.items()]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]: ``bin, lo, hi, n``.

    Bins are half-open except the last, which also holds the maximum; empty
    bins are kept; a constant column uses [x - 0.5, x + 0.5]; no values give
    no rows. Edges are ``lo + b * w`` in double precision and each value is
    placed by its edges, not by a rounded quotient alone.
    """
    x = value_of(df, column).cast("double")
    values = df.select(x.alias("_x")).filter(F.col("_x").isNotNull())
    raw = values.agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"), F.count(F.lit(1)).alias("_count"))
    constant = F.col("_lo0") == F.col("_hi0")
    bounds = raw.filter(F.col("_count") > 0).select(
        F.when(constant, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(constant, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def edge(b: Column) -> Column:
        return F.col("_lo") + b.cast("double") * F.col("_w")

    guess = F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(bins - 1))
    placed = values.crossJoin(F.broadcast(bounds)).withColumn("_b0", guess)
    b0 = F.col("_b0")
    final = (
        F.when(F.col("_x") < edge(b0), b0 - 1)
        .when((b0 < bins - 1) & (F.col("_x") >= edge(b0 + 1)), b0 + 1)
        .otherwise(b0)
    )
    counts = placed.groupBy(final.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = bounds.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    all_bins = all_bins.select(
        "bin",
        edge(F.col("bin")).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(edge(F.col("bin") + 1)).alias("hi"),
    )
    joined = all_bins.join(F.broadcast(counts), "bin", "left")
    return joined.select(
        F.col("bin").cast("int"), "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
